"""Tests for daily marts and hash link checks, using small synthetic inputs and hand-computed results."""

from datetime import date

import pytest

from ledgerlake.analytics import activity, ingestion
from ledgerlake.quality.reconcile import broken_hash_links
from ledgerlake.queries.prices import provider_candles_daily
from tests.builders import march, collect_sorted, write_inputs

pytestmark = pytest.mark.usefixtures("without_codegen")

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
BLOCK_TIMESTAMP_DDL = "block_timestamp timestamp_ntz"


def test_retention_assigns_cohort_by_first_active_day(spark):
    payments = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "a"),
        (2, "c"),
        (4, "a"),
        (4, "b"),
        (4, "c"),
    ]
    rows = [*((march(day), payer) for day, payer in payments), (None, "d")]
    retention = activity.fee_payer_retention(
        spark.createDataFrame(rows, f"{BLOCK_TIMESTAMP_DDL}, fee_payer string")
    )
    assert collect_sorted(
        retention,
        "cohort_date",
        "days_since",
        "active_payers",
        "cohort_size",
        "retention",
    ) == [
        (FIRST, 0, 2, 2, 1.0),
        (FIRST, 1, 1, 2, 0.5),
        (FIRST, 3, 2, 2, 1.0),
        (SECOND, 0, 1, 1, 1.0),
        (SECOND, 2, 1, 1, 1.0),
    ]


def test_provers_with_equal_work_share_a_rank(spark):
    solution_rows = [
        (1, "a", 4, 1.0),
        (1, "a", 2, 0.5),
        (2, "a", None, None),
        (2, "b", 6, 3.0),
        (2, "c", 1, 0.5),
    ]
    rows = [
        *((march(1), *row) for row in solution_rows),
        (march(1), 2, None, 9, 9.0),
        (march(2), 3, "c", 1, 2.0),
    ]
    solutions = spark.createDataFrame(
        rows,
        f"{BLOCK_TIMESTAMP_DDL}, block_id long, address string, target long, reward double",
    )
    labels = spark.createDataFrame(
        [("b", "pool")], "address string, project_name string"
    )
    assert collect_sorted(activity.prover_rewards_daily(solutions, labels)) == [
        (FIRST, "a", None, 3, 2, 6, 1.5, 1),
        (FIRST, "b", "pool", 1, 1, 6, 3.0, 1),
        (FIRST, "c", None, 1, 1, 1, 0.5, 3),
        (SECOND, "c", None, 1, 1, 1, 2.0, 1),
    ]


def test_participation_denominator_includes_rounds_with_null_author(spark):
    batch_rows = [
        ("a", 1, ["x", "y"]),
        ("a", 1, None),
        ("a", 2, ["z"]),
        ("b", 3, []),
        (None, 4, ["w"]),
    ]
    schema = f"{BLOCK_TIMESTAMP_DDL}, author string, round long, transmission_ids array<string>"
    batches = spark.createDataFrame([(march(1), *row) for row in batch_rows], schema)
    daily_df = activity.validator_participation_daily(batches)
    assert collect_sorted(
        daily_df,
        "author",
        "batch_count",
        "round_count",
        "transmission_count",
        "participation",
    ) == [
        ("a", 3, 2, 3, 0.5),
        ("b", 1, 1, 0, 0.25),
    ]


def test_program_usage_counts_distinct_transactions_and_payers(spark):
    call_rows = [
        ("p", "f", "t1", True),
        ("p", "g", "t1", True),
        ("p", "f", "t2", False),
        ("q", "f", "t3", None),
    ]
    schema = f"{BLOCK_TIMESTAMP_DDL}, program_id string, function string, tx_id string, succeeded boolean"
    calls = spark.createDataFrame(
        [(march(1), *row) for row in [*call_rows, (None, "f", "t1", True)]], schema
    )
    transactions = spark.createDataFrame(
        [("t1", "a"), ("t2", "a")], "tx_id string, fee_payer string"
    )
    programs = spark.createDataFrame(
        [("p", 0), ("p", 2)], "program_id string, edition int"
    )
    assert collect_sorted(
        activity.program_usage_daily(calls, transactions, programs)
    ) == [
        (FIRST, "p", 3, 1, 2, 2, 1, 2),
        (FIRST, "q", 1, 0, 1, 1, 0, None),
    ]


def test_ingest_latency_uses_earliest_registration_per_block(spark):
    deliveries = [
        (1, march(1), "early"),
        (1, march(1), "late"),
        (2, march(1, 2), "late"),
        (3, march(1, 3), "late"),
    ]
    versions = spark.createDataFrame(
        [*deliveries, (4, None, "late")],
        f"block_id long, {BLOCK_TIMESTAMP_DDL}, file_name string",
    )
    registrations = [
        ("early", march(1, 2)),
        ("early", march(1, 9)),
        ("late", march(1, 6)),
    ]
    files = spark.createDataFrame(
        registrations, "file_name string, registered_on timestamp_ntz"
    )
    # The latencies are 2, 4 and 3 hours; only the second exceeds the target.
    assert collect_sorted(ingestion.ingest_latency_daily(versions, files)) == [
        (FIRST, 3, 3 * 3600, 4 * 3600, 1)
    ]


def test_only_heights_with_multiple_distinct_hashes_are_forks(spark):
    deliveries = [
        (1, "x", 1, 2),
        (1, "x", 3, 2),
        (1, "y", 2, 5),
        (2, "z", 1, 0),
        (2, "z", 2, 0),
        (2, None, 3, 0),
    ]
    rows = [
        (height, block_hash, f"file {day}", march(day), count)
        for height, block_hash, day, count in deliveries
    ]
    schema = "block_id long, block_hash string, file_name string, delivered_at timestamp_ntz, tx_count int"
    assert collect_sorted(
        ingestion.forked_blocks(spark.createDataFrame(rows, schema))
    ) == [
        (1, "x", 2, march(3), 2, 2),
        (1, "y", 1, march(2), 5, 2),
    ]


def test_broken_hash_links_flags_mismatched_or_null_hashes_but_not_gaps(spark):
    block_rows = [
        (0, "a", None),
        (1, "b", "a"),
        (2, None, "other"),
        (3, "d", None),
        (5, "f", "e"),
    ]
    schema = (
        f"{BLOCK_TIMESTAMP_DDL}, block_id long, block_hash string, previous_hash string"
    )
    broken_links = broken_hash_links(
        spark.createDataFrame([(march(1), *row) for row in block_rows], schema)
    )
    assert collect_sorted(broken_links, "block_id", "previous_hash", "parent_hash") == [
        (2, "other", "b"),
        (3, None, None),
    ]


def test_daily_candle_uses_latest_version_of_each_valid_hourly_candle(spark, tmp_path):
    def make_candle(hour: int, prices: tuple, modified_day: int = 2) -> dict:
        key_fields = {
            "complete_provider_prices_id": str(hour),
            "asset_id": "coin",
            "provider": "vendor",
        }
        timestamps = dict.fromkeys(
            ("inserted_timestamp", "modified_timestamp", "landed_at"),
            march(modified_day),
        )
        price_fields = zip(
            ("open_price", "high_price", "low_price", "close_price"),
            prices,
            strict=True,
        )
        return {
            "recorded_hour": march(1, hour),
            **key_fields,
            **timestamps,
            **dict(price_fields),
        }

    valid_rows = [
        make_candle(1, (2, 5, 1, 3)),
        make_candle(2, (3, 9, 3, 9)),
        make_candle(2, (3, 6, 2, 4), modified_day=3),
    ]
    invalid_rows = [
        make_candle(0, (1, 2, 0, 1)),
        make_candle(3, (4, 7, 3, 400)),
        make_candle(4, (4, None, 3, 4)),
    ]
    daily_df = provider_candles_daily(
        spark, write_inputs(tmp_path, provider_prices=valid_rows + invalid_rows)
    )
    assert collect_sorted(daily_df) == [
        ("coin", "vendor", FIRST, 2.0, 6.0, 1.0, 4.0, 2, 3)
    ]
