"""Tests for exact top-k vector search using a pivot index."""

import numpy as np
import pytest

from ledgerlake.llm import top_k
from ledgerlake.llm.top_k import PivotTable, top_k_with_pruning
from tests.builders import collect_sorted
from tests.llm.corpora import with_conflicting_columns


@pytest.mark.parametrize("scale", [1, 10**8])
def test_search_matches_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(top_k, "QUERIES_PER_TILE", 8)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 6, (6, 4))[
        rng.integers(0, 6, 300)
    ] * scale + rng.integers(-1, 2, (300, 4))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<bigint>"
    )
    expected = []
    for query in range(0, 300, 10):
        top_matches = sorted(
            (-int(vectors[query] @ vectors[row]), row)
            for row in range(300)
            if row != query
        )[:7]
        expected += [
            (query, rank, row, -score)
            for rank, (score, row) in enumerate(top_matches, 1)
        ]
    index = PivotTable.build(vectors_df, n_pivots=5, block_rows=64)
    assert (
        collect_sorted(index.search(vectors_df.filter("vec_id % 10 = 0"), 7))
        == expected
    )


def test_blocks_with_tied_scores_emit_few_candidates(spark, monkeypatch):
    original_search_blocks = top_k._search_blocks
    candidate_counts = []

    def search_blocks_spy(*args):
        matches = original_search_blocks(*args)
        candidate_counts.append(matches.count())
        return matches

    monkeypatch.setattr(top_k, "_search_blocks", search_blocks_spy)
    duplicates = spark.range(4096).selectExpr(
        "id as vec_id", "array(3, 4) as embedding"
    )
    matches = PivotTable.build(duplicates, block_rows=64).search(
        duplicates.filter("vec_id = 2"), 5
    )
    assert collect_sorted(matches) == [
        (2, rank, vec_id, 25) for rank, vec_id in enumerate([0, 1, 3, 4, 5], 1)
    ]
    # Each of the 64 blocks could emit five candidates tied for the top score.
    assert sum(candidate_counts) < 64 * 5 / 2


def test_prunes_rows_with_low_upper_bounds():
    vectors = np.arange(1000.0)[:, None]
    bounds = np.arange(1000.0)[None, :]
    # These rows exceed their upper bounds, so they would rank first if they were scored.
    vectors[:800] = 5000
    _, rows, scores = top_k_with_pruning(
        np.ones((1, 1)), vectors, bounds, np.array([-np.inf]), 2
    )
    assert (rows.tolist(), scores.tolist()) == ([999, 998], [999, 998])


def test_search_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        *[(2, [0.5])] * 2,
        (3, []),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    )
    assert collect_sorted(
        PivotTable.build(vectors).search(vectors.filter("vec_id != 3"), 5)
    ) == [
        (1, 1, 2, 0.5),
        (1, 2, 2, 0.5),
        (1, 3, 3, 0.0),
        (2, 1, 1, 0.5),
        (2, 2, 3, 0.0),
    ]
    assert PivotTable.build(vectors.limit(0)).search(vectors, 5).collect() == []
    assert PivotTable.build(vectors).search(vectors.limit(0), 5).collect() == []
