"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored as sorted arrays of hashes.

Each n-gram is packed into one integer with 16 bits per symbol and the earliest symbol in the lowest bits. Symbols are
lowercase letters, plus 0, which replaces each run of non-letters and pads the start of the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import find_in_sorted, splitmix64
from ledgerlake.llm.texts import code_points, letter_codes

MAX_ORDER = 4
SYMBOL_BITS = 16


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and each text's offset into that array."""
    characters, offsets = code_points(texts)
    symbols = letter_codes().take(characters)
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    padded = np.pad(symbols[keep_mask].astype("<u2", copy=False), (MAX_ORDER - 1, 1))
    ngrams = np.ndarray(offsets[-1], "<u8", padded, strides=(padded.itemsize,)).copy()
    for position in range(MAX_ORDER - 1):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        bits_to_clear = SYMBOL_BITS * (MAX_ORDER - 1 - position)
        ngrams[indices] = ngrams[indices] >> bits_to_clear << bits_to_clear
    ngrams >>= SYMBOL_BITS * (MAX_ORDER - order)
    return ngrams, offsets


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


@dataclass(frozen=True)
class _Costs:
    """Lookup table of negative log2 probabilities, sorted by n-gram hash for binary search."""

    hashes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, probabilities: np.ndarray) -> "_Costs":
        hashes = splitmix64(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(
            hashes[sort_indices],
            -np.log2(probabilities[sort_indices]).astype(np.float32),
        )

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cost in bits (0 if missing) and a mask of the n-grams that were found."""
        indices, is_present = find_in_sorted(self.hashes, splitmix64(ngrams))
        return self.bits[indices] * is_present, is_present


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated costs of observed n-grams and backoff costs of observed contexts, for each order starting at 1."""

    seen: tuple[_Costs, ...]
    escapes: tuple[_Costs, ...]

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "CharacterModel":
        """Estimate a model from the counts of distinct n-grams. Lower orders use continuation counts."""
        levels = [(ngrams, counts)]
        while len(levels) < order:
            levels.insert(0, np.unique(levels[0][0] >> SYMBOL_BITS, return_counts=True))

        ngram_costs, backoff_costs = [], []
        lower_ngrams = np.zeros(1, np.uint64)
        probs = np.array([2.0**-SYMBOL_BITS])
        for length, (ngrams, counts) in enumerate(levels, 1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9)
            contexts, context_ids, n_successors = np.unique(
                _extract_contexts(ngrams, length),
                return_inverse=True,
                return_counts=True,
            )
            totals = np.bincount(context_ids, counts)
            backoff_weights = discount * n_successors / totals
            lower_probs = probs[np.searchsorted(lower_ngrams, ngrams >> SYMBOL_BITS)]
            lower_ngrams = ngrams
            probs = (counts - discount) / totals[context_ids] + backoff_weights[
                context_ids
            ] * lower_probs
            ngram_costs.append(_Costs.of(ngrams, probs))
            backoff_costs.append(_Costs.of(contexts, backoff_weights))
        return cls(tuple(ngram_costs), tuple(backoff_costs))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(len(self.seen), 0, -1):
            cost, is_seen = self.seen[length - 1].look_up(ngrams)
            bits[pending] += cost
            pending = pending[~is_seen]
            ngrams = ngrams[~is_seen]
            bits[pending] += self.escapes[length - 1].look_up(
                _extract_contexts(ngrams, length)
            )[0]
            ngrams = ngrams >> SYMBOL_BITS
        bits[pending] += SYMBOL_BITS
        return bits
