"""A support vector machine using the subsequence string kernel (Lodhi et al., 2002) with a Nystroem approximation.

The kernel counts the three-character subsequences that two words share, including word boundaries. Each occurrence is
discounted by the number of characters it skips, so inserted characters weaken a match instead of breaking it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.arrays import (
    bounded_slices,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
)
from ledgerlake.llm.texts import chunk_slices, code_points, letter_codes

DECAY_FACTOR = 0.85
MAX_SKIPPED_CHARS = 3
FEATURE_BITS = 20
# The decision value of a word that shares no features with any landmark. Values below `FLOOR` are clipped to it.
BIAS = -1.5
FLOOR = -1.0

_FEATURE_MASK = (1 << FEATURE_BITS) - 1
_EMBEDDING_BYTES = 1 << 17
_PRODUCTS_PER_STEP = 1 << 21


def _extract_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, list[np.ndarray]]]]:
    """Return the word lengths, including boundaries, and the subsequence weights and ids for each gap size.

    Weights and ids are indexed by start position. The weight is 0 if the subsequence would extend past its word.
    """
    characters, offsets = code_points(
        pc.binary_join_element_wise("", words.cast(pa.string()), "\n")
    )
    letters = letter_codes().take(characters)
    hashes = np.pad(
        splitmix64(np.where(letters, letters, characters).astype(np.uint64)),
        (0, MAX_SKIPPED_CHARS + 2),
    )
    first, second, third = (
        (hashes >> i * FEATURE_BITS).view(np.int64) & _FEATURE_MASK for i in range(3)
    )
    lengths = np.diff(offsets)
    n_chars = len(characters)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(n_chars)

    def iter_spans() -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for gap in range(MAX_SKIPPED_CHARS + 1):
            endpoint_hashes = first[:n_chars] ^ third[gap + 2 :][:n_chars]
            weights = (remaining_chars > gap + 2) * np.float32(DECAY_FACTOR**gap)
            yield weights, [
                endpoint_hashes ^ second[middle:][:n_chars]
                for middle in range(1, gap + 2)
            ]

    return lengths, iter_spans()


@dataclass(frozen=True)
class Embedding:
    """Words as sparse unit vectors over hashed subsequences, with entries sorted by word."""

    n_words: int
    words: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Embedding":
        lengths, spans = _extract_subsequences(words)
        prefixes = segment_ids(lengths) << FEATURE_BITS
        entries = [
            ((prefixes | ids)[weights > 0], weights[weights > 0])
            for weights, variants in spans
            for ids in variants
        ]
        keys, weights = map(np.concatenate, zip(*entries, strict=True))
        keys, inverse = np.unique(keys, return_inverse=True)
        word_idx = keys >> FEATURE_BITS
        values = np.bincount(inverse, weights)
        return cls(
            len(words),
            word_idx,
            keys & _FEATURE_MASK,
            values / np.sqrt(np.bincount(word_idx, values**2))[word_idx],
        )

    def kernel(self, other: "Embedding") -> np.ndarray:
        """Return the normalised kernel matrix between these words and the words in `other`."""
        order = np.argsort(other.features, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(other.features, minlength=1 << FEATURE_BITS)
        )
        n_matches = np.diff(offsets)[self.features]
        matrix = np.zeros(self.n_words * other.n_words, np.float32)
        for chunk in bounded_slices(n_matches, _PRODUCTS_PER_STEP):
            left = chunk.start + segment_ids(n_matches[chunk])
            right = order[
                concat_ranges(offsets[self.features[chunk]], n_matches[chunk])
            ]
            products = (self.values[left] * other.values[right]).astype(np.float32)
            np.add.at(
                matrix, self.words[left] * other.n_words + other.words[right], products
            )
        return matrix.reshape(self.n_words, other.n_words)


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose weighted sum over landmarks is expanded into one weight per subsequence.

    The cost of scoring a word is therefore independent of the number of landmarks.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        words: list[str],
        is_positive: np.ndarray,
        landmarks: list[str],
        cost: float,
    ) -> "KernelMachine":
        """Project the words onto the span of the landmarks (Williams and Seeger, 2001) and train a linear SVM."""
        basis = Embedding.of(pa.array(landmarks, pa.string()))
        eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
        is_significant = eigenvalues > 1e-4
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        features = Embedding.of(pa.array(words, pa.string())).kernel(basis) @ whitening
        coefficients = whitening @ _fit_linear_svm(
            features, np.where(is_positive, 1, -1).astype(np.float32), cost
        )
        weights = np.bincount(
            basis.features, basis.values * coefficients[basis.words], 1 << FEATURE_BITS
        )
        return cls(weights.astype(np.float32))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, clipped to a minimum of `FLOOR`.

        Assuming that no subsequence repeats gives a lower bound on a word's norm. The exact norm is only computed
        for words that exceed the floor with that bound.
        """
        lengths, spans = _extract_subsequences(words)
        products = sum(
            weights * sum(map(self.weights.take, variants))
            for weights, variants in spans
        )
        gaps = np.arange(MAX_SKIPPED_CHARS + 1)
        min_norms = np.sqrt(
            np.maximum(lengths[:, None] - 2 - gaps, 0)
            @ ((gaps + 1) * DECAY_FACTOR ** (2 * gaps))
        )
        candidate_idx = np.flatnonzero(
            reduce_segments(np.add, products, lengths_to_offsets(lengths))
            > (FLOOR - BIAS) * min_norms
        )

        margins = np.full(len(words), FLOOR)
        candidate_words = words.take(candidate_idx)
        for chunk in chunk_slices(candidate_words, _EMBEDDING_BYTES):
            embedding = Embedding.of(candidate_words[chunk])
            margins[candidate_idx[chunk]] = BIAS + np.bincount(
                embedding.words, embedding.values * self.weights[embedding.features]
            )
        return np.maximum(margins, FLOOR)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_iter: int = 50
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton steps on the support vectors (Keerthi and DeCoste, 2005)."""

    def compute_slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights + BIAS), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.square(compute_slacks(weights)).sum()

    weights, ridge = (
        np.zeros(features.shape[1], np.float32),
        np.eye(features.shape[1], dtype=np.float32) / cost,
    )
    for _ in range(max_iter):
        is_support = compute_slacks(weights) > 0
        support = features[is_support]
        newton_weights = np.linalg.solve(
            support.T @ support + ridge, support.T @ (labels[is_support] - BIAS)
        )
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(10)
            ),
            key=objective,
        )
        if objective(next_weights) >= 0.9999 * objective(weights):
            break
        weights = next_weights
    return weights
