"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerlake.llm.mixing import mix_sources, explode_copies
from tests.builders import get_physical_plan, collect_sorted
from tests.llm.corpora import assert_columns_preserved, table, with_conflicting_columns


def weights(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight int")


def test_nested_budgets_are_met_within_half_a_document_for_skewed_sources(spark):
    documents = spark.range(60_000).selectExpr(
        "id as doc_id", "'' as text", "if(id % 20 = 0, 'rare', 'hot') as source"
    )
    budgets = (0.01, 0.1, 1.0)
    mixed = mix_sources(
        documents,
        weights(spark, ("hot", 1), ("rare", 1)),
        budgets,
        size=expr("doc_id % 7 + 1"),
    )
    totals = (
        mixed.groupBy("budget", "source", "source_size", "target")
        .agg(F.sum(expr("size * copies")))
        .collect()
    )
    assert len(totals) == 6 and all(
        abs(sampled_size - target) <= 4 for *_, target, sampled_size in totals
    )
    sizes = {row.source: row.source_size for row in totals}
    full_budget_targets = {row.source: row.target for row in totals if row.budget == 1}
    assert full_budget_targets == pytest.approx(
        {"rare": 3 * sizes["rare"], "hot": sizes["hot"] - 2 * sizes["rare"]}
    )
    by_budget = (
        mixed.groupBy("doc_id")
        .pivot("budget", budgets)
        .max("copies")
        .toDF("id", "small", "middle", "large")
    )
    assert by_budget.filter("small > middle or middle > large or large > 3").isEmpty()
    assert "Sort" not in get_physical_plan(mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b\tc\n", None),
        (1, "a b\tc\n", None),
        (None, "word " * 200_000, "long"),
        (2, None, "blank"),
        (3, "", "blank"),
        (4, "no weight", "unlisted"),
    ]
    documents = with_conflicting_columns(table(spark, rows, "source string"))
    mixed = mix_sources(documents, weights(spark, (None, 1), ("long", 1), ("blank", 1)))
    assert collect_sorted(
        mixed, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 200_000, 200_000, 199_990.0, 1),
        (1, 3, 6, 18.0, 3),
        (1, 3, 6, 18.0, 3),
        (2, 0, 0, 0.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 2, 2, 0.0, 0),
    ]
    assert Counter(
        row.doc_id for row in explode_copies(mixed).select("doc_id").collect()
    ) == {None: 1, 1: 6}
    assert_columns_preserved(mixed, "size", "copies", "budget", "target")


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(table(spark, [], "source string"), weights(spark)).collect() == []
    )
