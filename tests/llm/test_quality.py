"""Tests for document statistics, boosted trees and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.boosted_trees import fit_forest, sigmoid
from ledgerlake.llm.quality import STATISTICS, QualityClassifier, document_statistics
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_sample_text(seed: int) -> str:
    """Return prose for an even seed, or one of three kinds of synthetic low-quality text for an odd seed."""
    text = generate_text(seed, 30 + seed % 50)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        " ".join(text.split()[:4] * 12),
    ]
    return low_quality_texts[seed % 3] if seed % 2 else text


def test_document_statistics_match_hand_computed_values():
    _, row = document_statistics(pa.array(["go", "Go go 7 élan.\nGo go 7 élan."]))
    actual = dict(zip(STATISTICS, row, strict=True))
    expected = {
        "upper_share": 2 / 28,
        "digit_share": 2 / 28,
        "words": 8,
        "longest_word_bytes": 6,
        "distinct_word_share": 3 / 8,
        "top_word_share": 4 / 8,
        "doubled_word_share": 2 / 8,
        "lines": 2,
        "distinct_line_share": 1 / 2,
        "finished_line_share": 1,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_trees_learn_xor_and_vectorised_traversal_matches_recursion():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.5)).astype(float)
    forest = fit_forest(
        rows[:2000], labels[:2000], n_trees=60, depth=3, learning_rate=0.3
    )
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    margins = [
        forest.base + sum(traverse(row, tree) for tree in range(60))
        for row in rows[:20]
    ]
    assert forest.probabilities(rows[:20]) == pytest.approx(sigmoid(np.array(margins)))


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    edge_cases = [
        (None, "no id"),
        (500, None),
        (501, ""),
        (501, ""),
        (502, generate_sample_text(2) + " | ka" * 200_000),
    ]
    documents = with_conflicting_columns(
        table(
            spark,
            [*((seed, generate_sample_text(seed)) for seed in range(400)), *edge_cases],
        )
    )
    labels = [
        *((seed, 1 - seed % 2) for seed in range(300)),
        (0, 1),
        (None, 1),
        (300, None),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    scored_df = QualityClassifier.fit(documents, labels, max_labels=250).score(
        documents
    )
    scores = collect_sorted(scored_df, "doc_id", "score")
    assert len(scores) == 405 and all(0 < score < 1 for _, score in scores)
    scores = dict(scores)
    assert [scores[seed] > 0.5 for seed in range(300, 400)] == [True, False] * 50
    assert scores[500] == scores[501] and scores[502] < 0.5
    assert_columns_preserved(scored_df, "score")


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = table(spark, [], "label int")
    classifier = QualityClassifier.fit(empty_df, empty_df)
    assert collect_sorted(
        classifier.score(table(spark, [(1, "text"), (2, None)])), "score"
    ) == [(0.5,), (0.5,)]
    assert classifier.score(empty_df).collect() == []
