"""Vectorised word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import (
    is_run_start,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
)
from ledgerlake.llm.texts import Words

SIGNATURE_SIZE = 128

_UNSET = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's shingle set. A text with at least one word but fewer than `shingle_size` is one shingle."""
        words = Words.split(texts)
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
        word_counts = np.repeat(words.counts, counts)
        word_hashes = words.hashes()
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(shingle_size):
            hashes = splitmix64(
                hashes
                + word_hashes.take(starts + position, mode="clip")
                * (position < word_counts)
            )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = is_run_start(hashes)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def fingerprints(self) -> list[np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        return [
            reduce_segments(np.add, terms, self.offsets).view(np.int64)
            for terms in (self.hashes, splitmix64(self.hashes))
        ]

    def signatures(self) -> np.ndarray:
        """Return `SIGNATURE_SIZE` values per set. A slot's collision probability is the sets' Jaccard similarity.

        Each element permutes the slots with a Fisher-Yates shuffle and gives the slot of rank j a candidate value of
        j plus a random fraction; each slot keeps its minimum. No element has a low rank in many slots, which reduces
        the variance. Each rank is processed for all elements at once. A set stops early once all its slots are
        filled, since later values are larger.
        """
        signatures = np.full((len(self.offsets) - 1, SIGNATURE_SIZE), _UNSET)
        state = self.hashes
        set_ids = segment_ids(np.diff(self.offsets))
        # Each entry stores its slot XOR its index, so all zeros represent the identity permutation.
        permutations = np.zeros(len(state) * SIGNATURE_SIZE, np.uint8)
        row_offsets = np.arange(len(state)) * SIGNATURE_SIZE
        for rank in range(SIGNATURE_SIZE):
            state = splitmix64(state)
            swap_idx = rank + ((state >> 32) * (SIGNATURE_SIZE - rank) >> 32).view(
                np.int64
            )
            slot = permutations[row_offsets + swap_idx] ^ swap_idx
            permutations[row_offsets + swap_idx] = (
                permutations[row_offsets + rank] ^ rank ^ swap_idx
            )
            np.minimum.at(
                signatures.ravel(),
                set_ids * SIGNATURE_SIZE + slot,
                state & 0xFFFFFFFF | rank << 32,
            )
            is_active = (signatures.max(axis=1) == _UNSET)[set_ids]
            state = state[is_active]
            set_ids = set_ids[is_active]
            row_offsets = row_offsets[is_active]
            if not len(state):
                break
        return signatures


def rows_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is at most `max_miss_rate`, or 1."""
    sizes = range(1, SIGNATURE_SIZE + 1)
    return max(
        (
            size
            for size in sizes
            if (1 - similarity**size) ** (SIGNATURE_SIZE // size) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(signatures: np.ndarray, band_size: int) -> pa.Array:
    """Return each signature's LSH keys: one hash per band of `band_size` slots, salted with the band's position."""
    n_bands = SIGNATURE_SIZE // band_size
    terms = splitmix64(signatures + (np.arange(SIGNATURE_SIZE, dtype=np.uint64) << 48))
    keys = terms[:, : n_bands * band_size].reshape(-1, band_size).sum(axis=1)
    return pa.FixedSizeListArray.from_arrays(keys.view(np.int64), n_bands)
