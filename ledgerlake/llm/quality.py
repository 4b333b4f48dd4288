"""Classify document quality with boosted trees over character, word and line statistics."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ledgerlake.llm.arrays import (
    is_run_start,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
)
from ledgerlake.llm.boosted_trees import Forest, fit_forest
from ledgerlake.llm.frames import binary_labels, sample_ids, with_computed_columns
from ledgerlake.llm.texts import Words, all_characters, code_points

_CLASSES = (
    "symbol",
    "letter",
    "upper",
    "digit",
    "space",
    "punctuation",
    "sentence_end",
)

STATISTICS = (
    *(f"{name}_share" for name in _CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "longest_word_bytes",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


@cache
def _build_character_classes() -> np.ndarray:
    characters = all_characters()
    classes = np.zeros(len(characters), np.uint8)
    members = {
        "letter": np.char.isalpha(characters),
        "upper": np.char.isupper(characters),
        "digit": np.char.isdigit(characters),
        "space": np.char.isspace(characters),
        "punctuation": [ord(mark) for mark in ",;:'\"()-，、"],
        "sentence_end": [ord(mark) for mark in ".!?。！？"],
    }
    for name, selector in members.items():
        classes[selector] = _CLASSES.index(name)
    return classes


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_and_mode_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    keys = np.sort(segment_ids(counts) << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(is_run_start(keys))
    offsets = np.searchsorted(run_starts, lengths_to_offsets(counts))
    mode_counts = reduce_segments(
        np.maximum, np.diff(run_starts, append=len(keys)), offsets
    )
    return _safe_ratio(np.diff(offsets), counts), _safe_ratio(mode_counts, counts)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    characters, offsets = code_points(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * len(_CLASSES), np.diff(offsets))
    bin_indices += _build_character_classes().take(characters)
    counts = np.bincount(bin_indices, minlength=len(texts) * len(_CLASSES)).reshape(
        len(texts), -1
    )
    return {
        f"{name}_share": column / np.diff(offsets)
        for name, column in zip(_CLASSES, counts.T, strict=True)
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    word_lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(words.counts)
    prev_hashes = np.where(
        is_run_start(segment_ids(words.counts)), np.uint64(0), np.roll(hashes, 1)
    )

    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            reduce_segments(np.add, values.astype(np.int64), offsets), words.counts
        )

    distinct_word_ratio, top_word_ratio = _distinct_and_mode_ratios(
        hashes, words.counts
    )
    distinct_bigram_ratio, top_bigram_ratio = _distinct_and_mode_ratios(
        splitmix64(prev_hashes) + hashes, words.counts
    )
    return {
        "words": words.counts,
        "mean_word_bytes": mean(word_lengths),
        "short_word_share": mean(word_lengths <= 3),
        "longest_word_bytes": reduce_segments(np.maximum, word_lengths, offsets),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "doubled_word_share": mean(hashes == prev_hashes),
        "distinct_pair_share": distinct_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
    }


def _line_statistics(lines: Words, n_words: np.ndarray) -> dict[str, np.ndarray]:
    ends_sentence = np.isin(lines.data[lines.offsets[1:] - 1], list(b'.!?"')).astype(
        np.int64
    )
    return {
        "lines": lines.counts,
        "words_per_line": _safe_ratio(n_words, lines.counts),
        "distinct_line_share": _distinct_and_mode_ratios(lines.hashes(), lines.counts)[
            0
        ],
        "finished_line_share": _safe_ratio(
            reduce_segments(np.add, ends_sentence, lengths_to_offsets(lines.counts)),
            lines.counts,
        ),
    }


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per full text. The features use no word lists, so they work for any language."""
    words = Words.split(texts)
    lines = Words.split(texts, b"\r\n")
    features = (
        _character_statistics(texts)
        | _word_statistics(words)
        | _line_statistics(lines, words.counts)
    )
    return np.column_stack([features[name] for name in STATISTICS])


@dataclass(frozen=True)
class QualityClassifier:
    forest: Forest

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labels: int = 100_000,
        n_trees: int = 80,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> "QualityClassifier":
        """Train on at most `max_labels` documents. `labels` maps each `doc_id` to a `label` of 0 or 1.

        Features are computed on the executors, and only one feature row per ID is collected. Null IDs and labels
        are skipped, and conflicting labels resolve to 1. With no labelled documents, every score is 0.5.
        """

        def extract_features(texts: pa.Array) -> list:
            return [
                pa.FixedSizeListArray.from_arrays(
                    document_statistics(texts).ravel(), len(STATISTICS)
                )
            ]

        sample = sample_ids(binary_labels(labels), max_labels)
        labelled_df = documents.select("doc_id", "text").join(
            broadcast(sample), "doc_id"
        )
        features_df = with_computed_columns(
            labelled_df, extract_features, "statistics array<double>"
        )
        table = (
            features_df.groupBy("doc_id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
        )
        table = table.sort_by("doc_id")
        features = (
            table["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(
            fit_forest(
                features,
                table["label"].to_numpy().astype(float),
                n_trees,
                depth,
                learning_rate,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, computed from the full `text`.

        Null texts are scored as empty strings. Duplicate rows are preserved, an existing `score` is overwritten,
        and empty input produces empty output.
        """

        def score_batch(texts: pa.Array) -> list:
            return [self.forest.probabilities(document_statistics(texts))]

        return with_computed_columns(documents, score_batch, "score double")
