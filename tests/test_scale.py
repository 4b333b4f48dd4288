"""Tests for physical plan properties that matter at scale but do not show in results on small data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from ledgerlake.operators.dedupe import first_by
from ledgerlake.operators.joins import join_dimension, prefilter, prefilter_near
from ledgerlake.operators.periods import filter_since
from ledgerlake.plans import headers
from ledgerlake.plans.deliveries import (
    block_documents,
    join_responses_to_files,
    latest_registrations,
)
from ledgerlake.plans.metrics import block_metrics_hourly
from ledgerlake.plans.worklist import blocks_complete
from ledgerlake.queries import analytics, ingest
from ledgerlake.runs import Run
from ledgerlake.sources.scratch import materialize
from ledgerlake.warehouse import Warehouse
from tests.builders import (
    make_block,
    delivery,
    march,
    get_physical_plan,
    collect_sorted,
)

# These thresholds make Spark plan a few megabytes as it would plan terabytes on a cluster.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def unstored(spark, sample_folder):
    return Warehouse.temporary(spark, sample_folder)


@pytest.fixture(scope="module")
def stored(spark, sample_folder):
    warehouse = Warehouse.temporary(spark, sample_folder)
    for name in (
        "silver_blocks",
        "silver_transactions",
        "silver_transitions",
        "transitions_fee",
    ):
        warehouse.rebuild(name, Run.at(march(22)))
    return warehouse


@pytest.fixture
def crowded(spark, settings):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    settings(LARGE_SCALE_CONF)
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "md5(string(id)) as text"
    )


@pytest.mark.parametrize(
    "name, parses",
    [
        ("silver_blocks", 1),
        ("fact_block_solutions", 2),
        ("fact_block_round_batches", 2),
        ("fact_transfers", 2),
        ("transaction_outcomes", 2),
    ],
)
def test_documents_are_not_reparsed_for_filters_or_projections(unstored, name, parses):
    assert get_physical_plan(unstored.rows(name)).count("from_json(") == parses


@pytest.mark.parametrize(
    "name",
    [
        "silver_transactions",
        "silver_transitions",
        "transitions_fee",
        "native_transfers",
        "fact_block_solutions",
        "fact_blocks",
    ],
)
def test_unnesting_materialized_parent_requires_no_shuffle(stored, name):
    assert "Exchange" not in get_physical_plan(stored.derive(name))


@pytest.mark.parametrize(
    "query", [analytics.token_volume_daily, analytics.program_usage_daily]
)
def test_query_branches_reuse_single_document_shuffle(spark, sample_folder, query):
    result_df = query(spark, sample_folder)
    result_df.collect()
    assert (
        len(
            set(
                re.findall(
                    r"Exchange hashpartitioning\(block_id#.*plan_id=(\d+)",
                    get_physical_plan(result_df),
                )
            )
        )
        == 1
    )


def test_input_with_enough_splits_is_not_repartitioned_for_parsing(unstored, settings):
    settings({"spark.sql.files.maxPartitionBytes": "256"})
    assert "Exchange" not in get_physical_plan(unstored.inputs.read_for_parsing())


def test_ledger_does_not_shuffle_payloads(unstored, settings):
    settings(LARGE_SCALE_CONF)
    plan = get_physical_plan(
        blocks_complete(
            block_documents(
                unstored.inputs.read("raw_blocks"), unstored.rows("block_files")
            )
        )
    )
    pre_parse_plan = plan[plan.index("Generate") : plan.index("FileScan")]
    assert (
        "payload" not in plan[: plan.index("Generate")]
        and "Exchange" not in pre_parse_plan
    )


def exchanges_with_documents(df) -> int:
    """Count the shuffles in the DataFrame's physical plan that include a payload or document column."""

    def count_exchanges(node) -> int:
        shuffles_documents = node.nodeName() == "Exchange" and re.search(
            r"\b(payload|document):", node.schema().catalogString()
        )
        children = node.children()
        return bool(shuffles_documents) + sum(
            count_exchanges(children.apply(index)) for index in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return count_exchanges(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.mark.parametrize("ties", [0, 1])
def test_documents_are_shuffled_once_for_write_and_otherwise_only_to_break_ties(
    warehouse_of, settings, monkeypatch, ties
):
    settings(
        LARGE_SCALE_CONF
        | {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    candidates = [
        delivery(make_block(1, march(1), block_hash=block_hash), march(3))
        for block_hash in "ba"[: 1 + ties]
    ]
    superseded = delivery(make_block(1, march(1), block_hash="z"), march(2))
    warehouse = warehouse_of(
        superseded, delivery(make_block(2, march(2))), *candidates, *candidates
    )
    materialized_dfs = []
    monkeypatch.setattr(
        headers,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    facts_df = warehouse.rows("fact_blocks")
    for narrow_df in (
        facts_df,
        block_metrics_hourly(facts_df, march(9)),
        warehouse.rows("max_block_by_date"),
    ):
        assert exchanges_with_documents(narrow_df) == 2 * ties
        assert (
            not ties
            or f"EqualTo(file_name,{candidates[0]['file_name']})"
            in get_physical_plan(narrow_df)
        )
    blocks_df = headers.clustered_blocks(
        warehouse.rows("raw_blocks"), warehouse.rows("block_files")
    )
    assert exchanges_with_documents(blocks_df) == 1 + 2 * ties and not any(
        map(exchanges_with_documents, materialized_dfs)
    )
    assert collect_sorted(blocks_df) == collect_sorted(warehouse.rows("silver_blocks"))
    assert collect_sorted(facts_df, "block_hash") == [("b",), ("hash2",)]


def test_wide_transaction_rows_are_shuffled_once(stored, settings):
    settings(LARGE_SCALE_CONF)
    plan = get_physical_plan(stored.derive("fact_transactions"))
    transaction_side = plan[: plan.index("FileScan")]
    assert (
        "SortMergeJoin" in transaction_side and transaction_side.count("Exchange") == 1
    )


def test_recent_blocks_scan_prunes_document_column_and_older_partitions(
    stored, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        filter_since(stored.rows("silver_blocks"), march(20)).select(
            "block_id", "tx_count"
        )
    )
    assert (
        re.search(r"PartitionFilters: \[[^\]]*block_date#\d+ >= 2025-03-20", plan)
        and "document" not in plan
    )


@pytest.mark.parametrize("narrow", [prefilter, prefilter_near])
def test_prefilter_pushes_down_predicates_for_large_key_sets(
    spark, settings, tmp_path, narrow
):
    settings({"spark.sql.maxMetadataStringLength": "20000"})
    spark.range(0, 3_000_000, 500).write.parquet(str(tmp_path / "numbers"))
    keys_df = spark.range(1_000_000, 2_200_000, 2000)
    filtered_df = narrow(spark.read.parquet(str(tmp_path / "numbers")), "id", keys_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,1000000\)",
        get_physical_plan(filtered_df),
    )
    assert filtered_df.join(keys_df, "id").count() == 600 and filtered_df.count() < 2400


def test_recent_responses_scan_filters_on_partition_key(spark, sample_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert re.search(
        r"(In|EqualTo)\(partition_key",
        get_physical_plan(ingest.bronze_blocks_recent(spark, sample_folder)),
    )


def test_asset_filter_is_pushed_down_to_price_scan(unstored, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = [
        line
        for line in get_physical_plan(unstored.rows("silver_token_prices")).splitlines()
        if ",price:double" in line
    ]
    assert "EqualTo(asset_id,kelm)" in scan


def test_skewed_key_is_partially_deduplicated_before_shuffle(crowded):
    plan = get_physical_plan(first_by(crowded, ["key"], ["text"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_dimension_join_splits_skewed_partitions(crowded, how):
    joined_df = join_dimension(crowded, crowded.groupBy("key").count(), "key", how).agg(
        F.max(struct("*"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_key_is_partially_deduplicated_after_skew_join(crowded):
    deduped_df = first_by(
        join_dimension(crowded, crowded.select("key").distinct(), "key", "left_semi"),
        ["key"],
        ["text"],
    )
    assert len(deduped_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(deduped_df) and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(deduped_df)
    )


def test_file_registration_join_splits_skewed_partitions(crowded):
    raw_df = crowded.selectExpr(
        "key as partition_key",
        "'a/b/c/' || key as file_name",
        "text",
        "key as registered_on",
    )
    joined_df = join_responses_to_files(
        raw_df.drop("registered_on"), latest_registrations(raw_df)
    ).agg(F.max("text"), count("*"))
    assert joined_df.collect()[0][1] == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
