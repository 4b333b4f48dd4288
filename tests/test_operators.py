"""Tests for generic DataFrame operators, validated against brute-force reference implementations."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from ledgerlake.operators import graph, joins
from ledgerlake.operators.compare import symmetric_difference
from ledgerlake.operators.ranking import rank_descending
from ledgerlake.operators.sequences import (
    as_spans,
    expand_range,
    merge_spans,
    gaps_within,
    missing_ranges,
    sequence_gaps,
)
from tests import brute_force
from tests.builders import collect_sorted


def test_sequence_gaps_are_detected_across_bucket_boundaries_at_all_levels(spark):
    rng = random.Random(1)
    boundaries = [0, 2**10, 5 * 2**10, 2**32, 7 * 2**32, 2**62, -(2**10), -(2**40)]
    values = [
        boundary + offset
        for boundary in boundaries
        for offset in rng.choices(range(-3, 4), k=6)
    ]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "n bigint")
    expected = [
        (low, high, high - low - 1)
        for low, high in pairwise(sorted(values))
        if high - low != 1
    ]
    assert collect_sorted(sequence_gaps(df, "n")) == expected


def test_gaps_within_reports_duplicates_and_does_not_overflow(spark):
    df = spark.createDataFrame(
        [(1, 4), (1, 4), (1, 4), (1, 5), (2, -(2**31)), (2, 2**31 - 1), (2, None)],
        "g int, n int",
    )
    assert collect_sorted(gaps_within(df, "g", "n"), "g", "gap") == [
        (1, -1),
        (1, -1),
        (2, 2**32 - 2),
    ]


@pytest.mark.parametrize(
    "present, up_to, expected",
    [
        ([], None, []),
        ([], 0, [(0, 0, 1)]),
        ([2, 3, 9], None, [(0, 1, 2), (4, 8, 5)]),
        ([0, 3, 9], 3, [(1, 2, 2)]),
        ([0], 10**15, [(1, 10**15, 10**15)]),
        ([0], 2**63 - 1, [(1, 2**63 - 1, 2**63 - 1)]),
    ],
)
def test_missing_ranges(spark, present, up_to, expected):
    spans_df = as_spans(
        spark.createDataFrame([(value,) for value in present], "n bigint"), "n"
    )
    assert collect_sorted(missing_ranges(spans_df, up_to)) == expected


def test_merges_adjacent_and_nested_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 2),
        (1, 4, 4),
        (1, 10, 10),
        (1, 12, 12),
        (1, 12, 12),
        (2, 11, 11),
    ]
    assert collect_sorted(
        merge_spans(
            spark.createDataFrame(spans, "g int, first bigint, last bigint"), "g"
        )
    ) == [
        (1, 0, 10),
        (1, 12, 12),
        (2, 11, 11),
    ]


def test_large_range_is_fully_expanded_across_multiple_partitions(spark):
    expanded_df = expand_range(spark.sql("select 5L as a, 100005L as b"), "a", "b", "n")
    summary_df = expanded_df.selectExpr("n", "spark_partition_id() as task").selectExpr(
        "count(*)", "count(distinct n)", "min(n)", "max(n)", "count(distinct task) > 1"
    )
    assert collect_sorted(summary_df) == [(100_001, 100_001, 5, 100_005, True)]


def test_rank_descending_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.randrange(3),
            rng.choice([-1, 1]) * (10 ** rng.randrange(19) + rng.randrange(-1, 3)),
        )
        for _ in range(400)
    ]
    expected = [
        (g, v, 1 + sum(other_g == g and other_v > v for other_g, other_v in rows))
        for g, v in rows
    ]
    assert collect_sorted(
        rank_descending(
            spark.createDataFrame(rows, "g int, v bigint"), "g", "v", "rank"
        )
    ) == sorted(expected)


def test_symmetric_difference_is_null_safe_and_ignores_duplicates(spark):
    actual_df = spark.createDataFrame(
        [(1, None), (2, "a"), (2, "a"), (9, "z")], "id int, text string"
    )
    expected_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "A")], "id int, text string"
    )
    assert collect_sorted(
        symmetric_difference(actual_df, expected_df, ["id", "text"], where="id < 9")
    ) == [
        ("in_actual_not_in_expected", 2, "a"),
        ("in_expected_not_in_actual", 2, "A"),
    ]


def test_prefilter_falls_back_to_ranges_above_pushdown_limit(spark):
    df = spark.range(2 * joins.MAX_PUSHED_VALUES)
    assert joins.prefilter(df, "id", spark.range(0)).count() == 0
    assert joins.prefilter(df, "id", spark.range(3)).count() == 3
    assert (
        joins.prefilter(df, "id", spark.range(joins.MAX_PUSHED_VALUES + 1)).count()
        == joins.MAX_PUSHED_VALUES + 1
    )


def test_connected_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(450, node) for node in range(400, 500)],
        (600, 600),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges * 2, "source int, target int")
    )
    assert collect_sorted(components_df) == brute_force.components(edges)


def test_earliest_arrivals_match_brute_force(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(25), rng.randrange(25), rng.randrange(12)) for _ in range(110)
    ]
    edges += [
        (0, 100, 0),
        *[(100 + step, 101 + step, step + 1) for step in range(11)],
        (1, 111, 50),
        (111, 112, 20),
    ]
    expected = brute_force.arrivals(edges, origins=(0, 1))
    origins_df = spark.createDataFrame([(0,), (1,)], "node int")
    arrivals_df = graph.earliest_arrivals(
        spark.createDataFrame(edges, "source int, target int, time int"), origins_df
    )
    assert collect_sorted(arrivals_df) == expected
    assert (111, 11, 1) in expected and (112, 20, 13) in expected


def test_page_rank_matches_brute_force_when_high_degree_node_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 4)
    rng = random.Random(6)
    edges = sorted(
        {(rng.randrange(15), rng.randrange(25)) for _ in range(40)}
        | {(3, node) for node in range(25)}
    )
    edges.append((99, 3))
    ranks_df = graph.page_rank(spark.createDataFrame(edges, "source int, target int"))
    assert dict(collect_sorted(ranks_df, "node", "score")) == pytest.approx(
        brute_force.page_rank(edges), rel=1e-12
    )
    assert collect_sorted(
        ranks_df.filter(col("node") == 99), "in_degree", "out_degree"
    ) == [(0, 1)]
