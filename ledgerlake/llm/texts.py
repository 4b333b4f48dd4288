"""Convert batches of Arrow strings to NumPy arrays of bytes, characters and words. Nulls are treated as empty."""

import string
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Per-row overhead, so that chunks of very short texts are also bounded.
_BYTES_PER_ROW = 16


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return evenly sized slices of about `chunk_bytes` bytes.

    Texts are never split, so memory use scales with `chunk_bytes` or the longest text, whichever is larger.
    """
    offsets = buffers(texts)[1] + _BYTES_PER_ROW * np.arange(len(texts) + 1)
    boundaries = np.searchsorted(
        offsets,
        np.linspace(0, offsets[-1], 1 + max(1, round(offsets[-1] / chunk_bytes))),
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(boundaries.tolist())
        if start < stop
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words from adjacent texts don't merge."""
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, with a newline appended to each text."""
    terminated = _append_newlines(texts)
    characters = np.frombuffer(
        str(buffers(terminated)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return characters, lengths_to_offsets(pc.utf8_length(terminated).to_numpy())


def all_characters() -> np.ndarray:
    """Return every Unicode character in order, for building lookup tables indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def letter_codes() -> np.ndarray:
    """Return a lookup table from code point to the 16-bit code of the lowercase letter or combining mark, else 0.

    Letters outside the Basic Multilingual Plane share the 2,048 codes that Unicode reserves for surrogates.
    """
    points = np.arange(sys.maxunicode + 1)
    codes = np.where(
        np.char.isalpha(all_characters()), 0xD800 + points % 2048, 0
    ).astype(np.uint16)
    basic_plane = map(chr, range(0x10000))
    codes[:0x10000] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in basic_plane
    ]
    return codes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: concatenated word bytes, word offsets, and the word count of each text."""

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lowercase ASCII letters and split on ASCII `separators`, which must include the newline."""
        data, text_offsets = buffers(_append_newlines(texts))
        data = data.tobytes().lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            np.frombuffer(data.translate(None, separators), np.uint8),
            lengths_to_offsets(ends - starts),
            np.diff(np.searchsorted(starts, text_offsets)),
        )

    def strings(self) -> pa.Array:
        return binary_array(self.data, self.offsets).view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte block hashes, salted with their offset from the end."""
        n_blocks = (np.diff(self.offsets) + 7) >> 3
        starts = np.repeat(self.offsets[:-1], n_blocks) + 8 * concat_ranges(0, n_blocks)
        remaining = (np.repeat(self.offsets[1:], n_blocks) - starts).view(np.uint64)
        blocks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )[starts]
        blocks <<= 8 * (8 - np.minimum(remaining, 8))
        return reduce_segments(
            np.add,
            splitmix64(splitmix64(blocks) + remaining),
            lengths_to_offsets(n_blocks),
        )
