"""Test how often jobs shuffle block documents and message parts when automatic broadcast joins are disabled."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgerlake.jobs import audit, core, forks
from ledgerlake.jobs.checks import get_failures_table, run_suite
from ledgerlake.plans import headers
from ledgerlake.quality.checks import Unique
from ledgerlake.quality.suites import Suite
from ledgerlake.queries import incremental, quality, runs
from ledgerlake.runs import Run
from ledgerlake.streaming.blocks import stream_blocks, replace_transfers
from tests.builders import (
    make_block,
    delivery,
    march,
    make_transfer_call,
    collect_sorted,
    transaction,
)
from tests.traffic import (
    NO_BROADCAST_CONF,
    measure_shuffle_write_bytes,
    generate_incompressible_text,
)

pytestmark = pytest.mark.usefixtures("without_codegen")

PADDING_LENGTH = 50_000
FIRST, SECOND = Run.at(march(4)), Run.at(march(6))
RUN_TIMES = (FIRST.time, SECOND.time)
LAYERS = (
    ["silver_blocks"],
    ["silver_transactions"],
    ["transitions_fee"],
    ["fact_transactions"],
)


def make_large_delivery(height, registered_on, tx_id=None, **columns):
    """Build a delivery whose size is dominated by the padded sender address of a single transfer."""
    transfer_tx = transaction(
        tx_id or f"tx{height}",
        make_transfer_call(
            f"call{height}", generate_incompressible_text(height, PADDING_LENGTH), "bob"
        ),
        fee=1,
    )
    return delivery(
        make_block(height, march(1, 0, height), transfer_tx),
        registered_on,
        block_number=height,
        **columns,
    )


INITIAL_DELIVERIES = [make_large_delivery(height, march(3)) for height in range(30)]
INCREMENTAL_DELIVERIES = [
    make_large_delivery(height, march(5)) for height in range(30, 40)
]


@pytest.fixture
def blocks_shuffled(spark, settings):
    """Return a helper that calls a function and reports its shuffle write size in units of one padded block."""
    settings(NO_BROADCAST_CONF | {"spark.sql.files.openCostInBytes": "16k"})
    return (
        lambda func, *args: measure_shuffle_write_bytes(spark, lambda: func(*args))
        / PADDING_LENGTH
    )


def test_rollback_shuffles_new_documents_once_and_skips_stored_documents(
    warehouse_of, blocks_shuffled
):
    core.rebuild_layers(warehouse_of(*INITIAL_DELIVERIES), FIRST, LAYERS)
    warehouse = warehouse_of(
        *INITIAL_DELIVERIES,
        *INCREMENTAL_DELIVERIES,
        make_large_delivery(7, march(5), "successor"),
    )
    assert 11 < blocks_shuffled(forks.roll_back_forks, warehouse, SECOND) < 20
    expected = [
        (height, "successor" if height == 7 else f"tx{height}") for height in range(40)
    ]
    assert (
        collect_sorted(warehouse.rows("fact_transactions"), "block_id", "tx_id")
        == expected
    )


def test_incremental_load_shuffles_only_new_documents_once(
    warehouse_of, blocks_shuffled
):
    warehouse = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES)
    core.rebuild_layers(warehouse.as_of(FIRST.time), FIRST, LAYERS)
    assert blocks_shuffled(core.load_blocks, warehouse, SECOND) < 15
    assert all(
        blocks_shuffled(warehouse.upsert, table_name, SECOND) < 1
        for (table_name,) in LAYERS[1:]
    )
    assert warehouse.rows("fact_transactions").count() == 40


def test_first_delivered_blocks_picks_earliest_then_min_document_in_one_shuffle(
    warehouse_of, blocks_shuffled
):
    tied_deliveries = [
        delivery(make_block(50, None, block_hash=block_hash), march(2))
        for block_hash in "bac"
    ]
    deliveries = [
        *INITIAL_DELIVERIES,
        *tied_deliveries,
        delivery(make_block(7, None, block_hash="successor"), march(5)),
    ]
    warehouse = warehouse_of(
        *deliveries,
        block_files=[*deliveries, INITIAL_DELIVERIES[0] | {"registered_on": march(9)}],
    )

    def check_first_delivered_blocks():
        blocks_df = headers.first_delivered_blocks(
            warehouse.rows("raw_blocks"), warehouse.rows("block_files")
        )
        hashes = [
            row[1]
            for row in collect_sorted(blocks_df, "block_id", "block_hash", "document")
        ]
        assert hashes == [*(f"hash{height}" for height in range(30)), "a"]

    assert blocks_shuffled(check_first_delivered_blocks) < 40


def test_ids_with_unchanged_height_are_compared_by_digest(spark, blocks_shuffled):
    def make_heights_df(*rows):
        unchanged_rows = [
            ("facts", generate_incompressible_text(height, PADDING_LENGTH), height)
            for height in range(10)
        ]
        return spark.createDataFrame(
            [*unchanged_rows, *rows],
            "table_name string, row_id string, block_id bigint",
        )

    before_df = make_heights_df(("facts", "a", 1), ("facts", "b", 1))
    after_df = make_heights_df(("facts", "b", 2), ("facts", "c", 2))
    diff_df = forks.diff_gold_heights(before_df, after_df)
    assert blocks_shuffled(diff_df.collect) < 1
    assert collect_sorted(diff_df, "row_id", "action") == [
        ("a", "withdrawn"),
        ("b", "moved"),
        ("c", "inserted"),
    ]


def test_stream_shuffles_new_documents_once_and_skips_stored_documents(
    warehouse_of, blocks_shuffled
):
    warehouse_of(*INITIAL_DELIVERIES).rebuild("silver_blocks", FIRST)
    warehouse = warehouse_of(*INCREMENTAL_DELIVERIES)
    responses_df = warehouse.inputs.stream("raw_blocks")
    assert (
        blocks_shuffled(
            lambda: stream_blocks(warehouse, responses_df).awaitTermination()
        )
        < 15
    )
    assert warehouse.rows("silver_blocks").count() == 40


def test_live_transfers_are_written_without_being_shuffled(
    warehouse_of, blocks_shuffled
):
    warehouse = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES)
    for run in (FIRST, SECOND):
        core.load_blocks(warehouse, run)
        assert blocks_shuffled(replace_transfers, warehouse, run) < 1
    assert warehouse.rows("live_transfers").count() == 40


def test_stored_documents_use_zstd_compression(warehouse_of):
    warehouse = warehouse_of(*INCREMENTAL_DELIVERIES)
    warehouse.rebuild("silver_blocks", SECOND)
    footers = [
        pq.read_metadata(urlparse(url).path)
        for url in warehouse.rows("silver_blocks").inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_late_fee_merge_shuffles_only_affected_transaction(
    warehouse_of, blocks_shuffled
):
    warehouse = warehouse_of(*INITIAL_DELIVERIES)
    core.rebuild_layers(warehouse, Run.at(march(3)), LAYERS[:2])
    table = warehouse.table("fact_transactions")
    fees_df = warehouse.rows("transitions_fee")
    on_time_df = Run.at(march(3)).stamp(fees_df.filter("block_id != 7"))
    late_df = SECOND.stamp(fees_df.filter("block_id = 7"))
    for run, loaded_fees_df, expected_fee in (
        (FIRST, on_time_df, 0),
        (SECOND, on_time_df.union(late_df), 1),
    ):
        assert (
            blocks_shuffled(
                core.merge_late_fees,
                table,
                warehouse.rows("silver_transactions"),
                loaded_fees_df,
                run,
            )
            < 10
        )
        assert collect_sorted(table.read(), "block_id", "fee_raw") == [
            (n, expected_fee if n == 7 else 1) for n in range(30)
        ]


def test_successive_audits_shuffle_each_document_once(warehouse_of, blocks_shuffled):
    inputs = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES).inputs
    assert (
        40
        < blocks_shuffled(
            quality.completeness_history_run, inputs.spark, inputs.folder, RUN_TIMES
        )
        < 50
    )


def test_full_refresh_shuffles_each_document_once_and_no_message_parts(
    warehouse_of, blocks_shuffled
):
    inputs = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES).inputs
    assert (
        40
        < blocks_shuffled(
            runs.core_full_refresh, inputs.spark, inputs.folder, SECOND.time
        )
        < 50
    )


def test_audit_findings_run_shuffles_each_document_once(warehouse_of, blocks_shuffled):
    inputs = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES).inputs
    assert (
        40
        < blocks_shuffled(
            quality.audit_findings_run, inputs.spark, inputs.folder, RUN_TIMES
        )
        < 50
    )


def test_late_files_repair_shuffles_only_missed_documents(
    spark, warehouse_of, blocks_shuffled
):
    missed_delivery = make_large_delivery(50, march(5, 1), last_modified=march(2))
    repair_results = []
    input_dir = warehouse_of(*INITIAL_DELIVERIES, missed_delivery).inputs.folder
    assert (
        blocks_shuffled(
            lambda: repair_results.append(
                incremental.late_files_repair(spark, input_dir, RUN_TIMES)
            )
        )
        < 40
    )
    assert collect_sorted(*repair_results, "block_id") == [(50,)]


@pytest.mark.parametrize("column, most", [("block_hash", 40), ("document", 130)])
def test_comparison_fetches_documents_only_when_comparing_them(
    spark, warehouse_of, blocks_shuffled, column, most
):
    input_dir = warehouse_of(
        *INITIAL_DELIVERIES, make_large_delivery(50, march(5))
    ).inputs.folder

    def check_comparison():
        diff_df = incremental.compare_incremental_to_full(
            spark, input_dir, [FIRST.time], ["block_id", column]
        )
        assert collect_sorted(diff_df, "which_diff", "block_id") == [
            ("in_expected_not_in_actual", 50)
        ]

    assert blocks_shuffled(check_comparison) < most


def test_high_water_mark_load_shuffles_each_document_once(
    warehouse_of, blocks_shuffled
):
    inputs = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES).inputs
    assert (
        40
        < blocks_shuffled(
            incremental.blocks_incremental, inputs.spark, inputs.folder, RUN_TIMES
        )
        < 50
    )


def test_noncore_run_builds_core_tables_with_one_document_shuffle(
    warehouse_of, blocks_shuffled
):
    inputs = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES).inputs
    assert (
        40
        < blocks_shuffled(runs.noncore_run, inputs.spark, inputs.folder, SECOND.time)
        < 50
    )


def test_stream_skips_documents_superseded_by_stored_deliveries(
    warehouse_of, blocks_shuffled
):
    warehouse_of(*INCREMENTAL_DELIVERIES).rebuild("silver_blocks", SECOND)
    warehouse = warehouse_of(
        *(make_large_delivery(height, march(3), "outdated") for height in range(29, 40))
    )
    responses_df = warehouse.inputs.stream("raw_blocks")
    assert (
        blocks_shuffled(
            lambda: stream_blocks(warehouse, responses_df).awaitTermination()
        )
        < 2
    )
    expected = [(29, march(3)), *((height, march(5)) for height in range(30, 40))]
    assert (
        collect_sorted(warehouse.rows("silver_blocks"), "block_id", "delivered_at")
        == expected
    )


def test_uniqueness_checks_shuffle_only_candidate_duplicates(
    spark, warehouse_of, blocks_shuffled
):
    warehouse = warehouse_of()
    ids = [
        *(generate_incompressible_text(i, PADDING_LENGTH) for i in range(20)),
        "twice",
        "twice",
        None,
        None,
    ]
    warehouse.table("ids").replace(
        spark.createDataFrame([(row_id, 1) for row_id in ids], "id string, part int")
    )
    suite = Suite("repeats", {"ids": [Unique("id"), Unique("id", "part")]})
    assert blocks_shuffled(run_suite, warehouse, FIRST, suite) < 1
    assert collect_sorted(
        get_failures_table(warehouse, suite.name).read(), "failing_row"
    ) == [
        ('{"id":"twice","part":1,"row_count":2}',),
        ('{"id":"twice","row_count":2}',),
        ('{"id":null,"part":1,"row_count":2}',),
    ]


def test_rebuild_does_not_shuffle_superseded_documents(warehouse_of, blocks_shuffled):
    warehouse = warehouse_of(
        *INITIAL_DELIVERIES,
        *(make_large_delivery(height, march(2), "superseded") for height in range(30)),
    )
    assert 30 < blocks_shuffled(warehouse.rebuild, "silver_blocks", FIRST) < 35
    assert collect_sorted(
        warehouse.rows("silver_blocks"), "block_id", "delivered_at"
    ) == [(n, march(3)) for n in range(30)]


def test_transitions_audit_shuffles_only_candidate_duplicate_ids(
    warehouse_of, blocks_shuffled
):
    duplicate_tx = transaction("repeated", make_transfer_call("call", "ann", "bob"))
    unique_txs = [
        transaction(
            f"tx{i}",
            make_transfer_call(
                generate_incompressible_text(i, PADDING_LENGTH), "ann", "bob"
            ),
        )
        for i in range(10)
    ]
    blocks = [
        make_block(height, march(1, 0, height), tx)
        for height, tx in enumerate([*unique_txs, duplicate_tx, duplicate_tx])
    ]
    warehouse = warehouse_of(*(delivery(block, march(3)) for block in blocks))
    core.rebuild_layers(warehouse, FIRST, LAYERS[:2])
    assert blocks_shuffled(audit.run_audit, warehouse, FIRST, "transitions") < 1
    failures_df = warehouse.rows(audit.failures_table_name("transitions"))
    assert collect_sorted(failures_df, "block_id", "tx_id", "difference") == [
        (10, "repeated", -1)
    ]


def test_partition_count_scales_with_input_size_beyond_session_setting(
    warehouse_of, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(headers, "BYTES_PER_TASK", 2 * PADDING_LENGTH, raising=False)
    warehouse = warehouse_of(*INITIAL_DELIVERIES, *INCREMENTAL_DELIVERIES)
    blocks_df = headers.clustered_blocks(
        warehouse.rows("raw_blocks"), warehouse.rows("block_files")
    )
    heights, partition_ids = zip(
        *collect_sorted(blocks_df.selectExpr("block_id", "spark_partition_id()"))
    )
    assert (
        heights == tuple(range(40))
        and max(map(partition_ids.count, partition_ids)) < 10
    )
