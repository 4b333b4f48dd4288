"""Byte-level BPE tokenization for batches of texts, using a published `.tiktoken` rank file."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from ledgerlake.llm.arrays import lengths_to_offsets, concat_ranges
from ledgerlake.llm.texts import binary_array, buffers, chunk_slices

# The pre-tokenization pattern used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2 << 20
# Byte lookup table: false for control characters, the space, and the UTF-8 lead bytes of all other whitespace.
_NEVER_STARTS_SPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a rank file."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """A lossless BPE tokenizer for any text. The end-of-text token uses the id after the highest rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end_of_text = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(self.end_of_text, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_of_text` after each text, and the offset of each text."""
        encoded = [
            self._encode_chunk(texts[chunk])
            for chunk in chunk_slices(texts, _CHUNK_BYTES)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
        return np.insert(ids, np.cumsum(lengths), self.end_of_text), lengths_to_offsets(
            lengths + 1
        )

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text.

        The pattern always splits before a space that precedes a visible character. Texts are pre-split at those
        boundaries and the words are deduplicated, so each distinct word is BPE-encoded only once.
        """
        data, text_offsets = buffers(texts)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx[_NEVER_STARTS_SPACE[data[space_idx + 1]]]] = True
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(data, boundaries).dictionary_encode()
        word_token_ids, word_offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[codes]
        ids = word_token_ids[concat_ranges(word_offsets[codes], lengths)]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each word.

        Words that start at a split boundary can't merge with adjacent words, so each run is encoded in one call.
        """
        data, offsets = buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        is_boundary = (data[starts] == ord(" ")) & _NEVER_STARTS_SPACE[second_bytes]
        runs = np.split(data, starts[~is_boundary])
        ids = np.concatenate(
            [
                self.encoding.encode_to_numpy(str(run, "utf-8"), disallowed_special=())
                for run in runs
            ]
        )
        return ids.astype(self.id_type), np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
