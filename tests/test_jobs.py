"""Tests for scheduled jobs on a persistent warehouse: incremental loads, interruptions and reruns."""

import json
import os
from datetime import UTC

import pytest

from ledgerlake import chain
from ledgerlake.cli import main
from ledgerlake.jobs import backfill, core, ingest, metrics, noncore
from ledgerlake.models import MODELS
from ledgerlake.runs import Run
from ledgerlake.sources.inputs import Inputs
from ledgerlake.warehouse import Warehouse
from tests.builders import (
    make_block,
    make_call,
    delivery,
    march,
    encode_u128,
    make_transfer_call,
    collect_sorted,
    transaction,
)

pytestmark = pytest.mark.usefixtures("without_codegen")


def make_daily_trade_delivery(day: int) -> dict:
    report_inputs = ["7field", "7field", chain.COIN_TOKEN_ID, "gold", "5u128", "6u128"]
    calls = [
        make_transfer_call(f"pay{day}", "alice", "bob"),
        make_call(f"swap{day}", "vorn_pool.kelm", "swap"),
        make_call(
            f"report{day}", chain.EXCHANGE_REPORT_PROGRAM, "report", report_inputs
        ),
    ]
    document = make_block(
        day, march(day, 1), transaction(f"tx{day}", *calls, fee=2_000_000)
    )
    return delivery(document, march(day, 2), last_modified=march(day, 2))


def make_coin_price(hour, price, modified_at, **columns) -> dict:
    identifiers = {
        "complete_native_prices_id": str(hour),
        "symbol": chain.COIN_SYMBOL,
        "blockchain": chain.NAME,
    }
    timestamps = {
        "price_hour": hour,
        "modified_timestamp": modified_at,
        "landed_at": modified_at,
    }
    return {**identifiers, **timestamps, "price": price, **columns}


def test_incremental_runs_preserve_insert_timestamps_and_stale_rows_until_full_refresh(
    warehouse_of,
):
    fork_delivery = delivery(
        make_block(1, march(1, 1), transaction("other"), block_hash="fork"), march(3, 2)
    )
    warehouse = warehouse_of(
        make_daily_trade_delivery(1), make_daily_trade_delivery(2), fork_delivery
    )
    for day in (3, 4):
        core.incremental_run(warehouse, Run.at(march(day)))
    assert collect_sorted(
        warehouse.rows("fact_blocks"),
        "block_hash",
        "inserted_timestamp",
        "modified_timestamp",
    ) == [
        ("fork", march(3), march(4)),
        ("hash2", march(3), march(3)),
    ]
    assert collect_sorted(warehouse.rows("fact_transactions"), "tx_id") == [
        ("other",),
        ("tx1",),
        ("tx2",),
    ]
    core.full_refresh(warehouse, Run.at(march(5)))
    assert collect_sorted(warehouse.rows("fact_transactions"), "tx_id") == [
        ("other",),
        ("tx2",),
    ]


def test_late_registered_file_is_skipped_until_recovered_from_ledger(warehouse_of):
    warehouse = warehouse_of(
        make_daily_trade_delivery(2),
        make_daily_trade_delivery(1) | {"registered_on": march(3, 5)},
    )
    core.incremental_run(warehouse, Run.at(march(3)))
    core.load_blocks(warehouse, Run.at(march(4)))
    assert collect_sorted(warehouse.rows("silver_blocks"), "block_id") == [(2,)]
    for job in (ingest.update_ledger, core.load_missed_blocks, core.incremental_run):
        job(warehouse, Run.at(march(5)))
    assert collect_sorted(warehouse.rows("fact_transfers"), "transition_id") == [
        ("pay1",),
        ("pay2",),
    ]


def test_loading_missed_blocks_does_not_overwrite_facts_from_higher_blocks(
    warehouse_of,
):
    duplicate_tx = transaction("tx", make_transfer_call("pay", "alice", "bob"))
    late_delivery = delivery(
        make_block(1, march(1), duplicate_tx), march(3, 5), last_modified=march(1)
    )
    warehouse = warehouse_of(
        delivery(make_block(2, march(2), duplicate_tx), march(2, 2)), late_delivery
    )
    core.incremental_run(warehouse, Run.at(march(3)))
    for job in (ingest.update_ledger, core.load_missed_blocks, core.incremental_run):
        job(warehouse, Run.at(march(5)))
    assert collect_sorted(warehouse.rows("silver_transactions"), "block_id") == [
        (1,),
        (2,),
    ]
    assert [
        collect_sorted(warehouse.rows(name), "block_id")
        for name in core.FACT_ID_COLUMNS
    ] == [[(2,)]] * 3


def test_stale_ledger_does_not_reload_superseded_block(warehouse_of):
    warehouse = warehouse_of(
        make_daily_trade_delivery(1),
        delivery(make_block(1, march(1, 1), block_hash="fork"), march(3)),
    )
    ingest.update_ledger(warehouse.as_of(march(2)), Run.at(march(2)))
    core.load_blocks(warehouse, Run.at(march(4)))
    assert core.load_missed_blocks(warehouse, Run.at(march(5))).isEmpty()


def test_loads_blocks_directly_from_landing_folder(spark, tmp_path):
    warehouse = Warehouse(
        Inputs(spark, "no tables", str(tmp_path / "landing area")),
        str(tmp_path / "warehouse"),
    )
    for day, folder in enumerate(
        ["partition_key=0", "partition_key=10000", "by hand"], start=1
    ):
        path = tmp_path / "landing area" / folder / "responses.json"
        path.parent.mkdir(parents=True)
        path.write_text(
            json.dumps(
                {
                    "block_number": day,
                    "payload": make_daily_trade_delivery(day)["payload"],
                }
            )
        )
        os.utime(path, (0, march(day, 2).replace(tzinfo=UTC).timestamp()))
        core.load_blocks(warehouse, Run.at(march(day, 3)))
    assert collect_sorted(
        warehouse.rows("silver_blocks"), "block_id", "modified_timestamp"
    ) == [(1, march(1, 3)), (2, march(2, 3))]


def test_model_shortcuts_match_tables_built_from_materialized_parents(
    spark, unruly_folder, tmp_path
):
    materialized, unmaterialized = (
        Warehouse.open(spark, unruly_folder, str(tmp_path / name)) for name in "ab"
    )
    core.full_refresh(materialized, Run.at(march(22)))
    for name in [name for name, model in MODELS.items() if model.shortcut]:
        shortcut_df = unmaterialized.rows(name)
        expected = materialized.rows(name).select(shortcut_df.columns).collect()
        assert expected and sorted(map(str, expected)) == sorted(
            map(str, shortcut_df.collect())
        ), name


def test_late_token_registration_updates_existing_swap(warehouse_of):
    inputs = [
        "gold",
        encode_u128("Gold"),
        encode_u128("AU"),
        "1u8",
        "9u128",
        "false",
        "nobody",
    ]
    registration = transaction(
        "late", make_call("register", chain.TOKEN_PROGRAM, "register_token", inputs)
    )
    warehouse = warehouse_of(
        make_daily_trade_delivery(1),
        delivery(make_block(3, march(3), registration), march(3, 2)),
    )
    for run in (Run.at(march(2)), Run.at(march(4))):
        core.load_blocks(warehouse, run)
        for name in ("fact_transitions", "dim_token_registrations"):
            warehouse.upsert(name, run)
        noncore.update_exchange(warehouse, run)
    swaps_table = warehouse.table("fact_swaps")
    columns = ("to_symbol", "to_amount", "inserted_timestamp", "modified_timestamp")
    assert collect_sorted(swaps_table.read(), *columns) == [
        ("AU", 0.6, march(2), march(4))
    ]
    noncore.update_exchange(warehouse, Run.at(march(5)))
    assert warehouse.table("fact_swaps").version == swaps_table.version


def test_address_sketches_are_recomputed_only_for_changed_dates(warehouse_of):
    warehouse = warehouse_of(make_daily_trade_delivery(1), make_daily_trade_delivery(2))
    for run in (Run.at(march(2)), Run.at(march(3))):
        core.load_blocks(warehouse, run)
        for name in ("fact_transactions", "fact_transfers", "address_sketches"):
            warehouse.upsert(name, run)
    assert collect_sorted(warehouse.rows("address_sketches"), "modified_timestamp") == [
        (march(2),),
        (march(3),),
    ]
    assert (
        collect_sorted(
            warehouse.rows("approx_active_addresses"), "active_day", "active_total"
        )
        == [(3, 3)] * 2
    )


def test_metrics_drop_stale_hour_when_transaction_moves_to_later_block(warehouse_of):
    duplicate_tx_delivery = delivery(
        make_block(3, march(3, 1), transaction("tx1")), march(3, 2)
    )
    warehouse = warehouse_of(
        make_daily_trade_delivery(1),
        make_daily_trade_delivery(2),
        duplicate_tx_delivery,
    )
    warehouse.rebuild("silver_native_prices", Run.at(march(1)))
    for run in (Run.at(march(3)), Run.at(march(4))):
        core.incremental_run(warehouse, run)
        metrics.refresh_from_facts(warehouse, run)
    assert collect_sorted(
        warehouse.rows(metrics.METRICS_TABLE), "block_timestamp_hour"
    ) == [(march(2, 1),), (march(3, 1),)]


def test_backfill_rerun_applies_only_new_batches(spark, warehouse_of):
    def make_batch(*rows):
        return spark.createDataFrame(
            list(rows), "tx_id string, block_id bigint, block_timestamp timestamp_ntz"
        )

    warehouse = warehouse_of()
    batches = [
        make_batch(("old", 1, march(1)), ("edge", 2, march(2))),
        make_batch(("edge", 3, march(2)), ("old", 4, march(3))),
    ]
    for batch_count in (1, 2, 2):
        result_df = backfill.backfill_transactions(warehouse, batches[:batch_count])
    assert collect_sorted(
        result_df, "tx_id", "block_id", "inserted_batch", "modified_batch"
    ) == [("edge", 3, 1, 2), ("old", 1, 1, 1), ("old", 4, 2, 2)]


def test_label_backfill_supports_schema_evolution(spark, warehouse_of):
    rows = [
        ("kelm", "a", march(2), "first"),
        ("kelm", "b", march(2), "first"),
        ("kelm", "b", march(1), "second"),
    ]
    labels_df = spark.createDataFrame(
        rows,
        "blockchain string, address string, modified_timestamp timestamp_ntz, note string",
    )
    loads = [
        labels_df.filter("note = 'first'").drop("note"),
        labels_df.filter("note = 'second'"),
    ]
    result_df = backfill.backfill_labels(warehouse_of(), loads)
    assert collect_sorted(result_df, "address", "note", "last_load") == [
        ("a", None, 1),
        ("b", "second", 2),
    ]


def test_ingest_requests_lowest_missing_heights_and_skips_fetched_blocks(warehouse_of):
    heads = [{"polled_at": march(1), "response": '{"data": 1000000000000}'}]
    fetched = [delivery(make_block(height, None), march(1)) for height in (0, 2)]
    requests = collect_sorted(
        ingest.run_ingest(warehouse_of(*fetched, chain_heads=heads), Run.at(march(2)))
    )
    assert [row[0] for row in requests] == [1, *range(3, 16_002)]
    assert requests[4998][:3] == (5000, 10_000, "{Service}/block/5000")

    warehouse = warehouse_of(
        *fetched,
        *[delivery(make_block(height, None), march(3)) for height in (1, 2)],
        chain_heads=heads,
    )
    for day in (4, 5):
        requests = ingest.run_ingest(warehouse, Run.at(march(day)), limit=801)
        assert collect_sorted(
            requests, "block_number", "producer_batch", "worker_batch"
        )[-2:] == [(802, 0, 3), (803, 1, 4)]
    assert collect_sorted(
        warehouse.rows("blocks_complete"),
        "block_number",
        "inserted_timestamp",
        "modified_timestamp",
    ) == [
        (0, march(2), march(2)),
        (1, march(4), march(4)),
        (2, march(2), march(4)),
    ]


def test_cli_runs_jobs_and_exits_nonzero_on_failed_checks(spark, warehouse_of, capsys):
    warehouse = warehouse_of(make_daily_trade_delivery(1))
    path_args = ["--input", warehouse.inputs.folder, "--warehouse", warehouse.folder]
    assert (
        main(
            [
                "core",
                *path_args,
                "--run-time",
                "2025-03-02T01:00+01:00",
                "--run-id",
                "nightly",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(
        warehouse.table("fact_transfers").read(), "modified_timestamp", "run_id"
    ) == [(march(2), "nightly")]
    assert main(["check", "schema", *path_args], spark) == 0
    assert main(["check", "recent", *path_args], spark) == 1
    assert "1 record failure(s) in fact_blocks.recency" in capsys.readouterr().err
    assert main(["rebuild", "address_net_flows_daily", *path_args], spark) == 0
    assert warehouse.table("address_net_flows_daily").exists
    assert (
        main(
            [
                "sql",
                "select address || running_net from address_net_flows_daily",
                *path_args,
            ],
            spark,
        )
        == 0
    )
    assert "alice-1.000000" in capsys.readouterr().out
