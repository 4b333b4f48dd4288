"""Test tables and marts on small synthetic datasets against hand-calculated results."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from ledgerlake import chain
from ledgerlake.analytics import fee_estimates
from ledgerlake.functions.times import timestamp
from ledgerlake.jobs import core, feeds, ingest
from ledgerlake.plans.deliveries import partition_report
from ledgerlake.queries.ingest import bronze_blocks_recent
from ledgerlake.runs import Run
from ledgerlake.search import Search, search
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

COIN = chain.COIN_TOKEN_ID
REGISTER_GOLD_CALL = make_call(
    "register",
    chain.TOKEN_PROGRAM,
    "register_token",
    ["gold", encode_u128("Gold"), encode_u128("AU"), "2u8", "9u128"],
)
DAY = {day: date(2025, 3, day) for day in range(1, 10)}


def make_block_delivery(day: int, *transactions: dict, hour: int = 0, **fields) -> dict:
    return delivery(
        make_block(day * 100 + hour, march(day, hour), *transactions, **fields)
    )


def make_liquidity_transaction(
    tx_id: str, function: str, coin_amount: int, gold_amount: int
) -> dict:
    inputs = [
        "unused",
        "alice",
        COIN,
        "gold",
        f"{coin_amount * 1_000_000}u128",
        f"{gold_amount * 100}u64",
    ]
    root_call = make_call(f"root-{tx_id}", "vorn_pool.kelm", function)
    report_call = make_call(tx_id, "vorn_log.kelm", "report", inputs)
    return transaction(tx_id, root_call, report_call)


def make_swap_transaction(tx_id: str, coin_amount: int, gold_amount: int) -> dict:
    inputs = [
        "7field",
        "unused",
        COIN,
        "gold",
        f"{coin_amount * 1_000_000}u128",
        f"{gold_amount * 100}u128",
    ]
    report_call = make_call(tx_id, chain.EXCHANGE_REPORT_PROGRAM, "report", inputs)
    return transaction(
        tx_id, make_call(f"root-{tx_id}", "vorn_pool.kelm", "swap"), report_call
    )


def version(modified: int, landed: int | None = None, **columns) -> dict:
    return {
        "modified_timestamp": march(modified),
        "landed_at": march(landed or modified),
        **columns,
    }


def make_coin_price(hour, price: float | None) -> dict:
    id_columns = {
        "complete_native_prices_id": str(hour),
        "symbol": chain.COIN_SYMBOL,
        "blockchain": chain.NAME,
    }
    return version(1, price_hour=hour, price=price, **id_columns)


def test_liquidity_actions_and_positions(warehouse_of):
    actions = [
        make_liquidity_transaction("a", "add_liquidity", 10, 4),
        make_liquidity_transaction("b", "Remove_LIQ", 3, 1),
        make_liquidity_transaction("c", "move_liq", 1, 1),
        make_liquidity_transaction("d", "add_liq_credits", 1, 1),
        transaction("e", make_call("no-report", "vorn_pool.kelm", "add_liquidity")),
    ]
    warehouse = warehouse_of(
        make_block_delivery(1, transaction("token", REGISTER_GOLD_CALL), *actions)
    )
    columns = (
        "tx_id",
        "liquidity_action",
        "liquidity_provider",
        "token1_amount",
        "token2_symbol",
        "token2_amount",
    )
    assert collect_sorted(warehouse.rows("fact_liquidity_actions"), *columns) == [
        ("a", "Add", "alice", 10.0, "AU", 4.0),
        ("b", "Remove", "alice", 3.0, "AU", 1.0),
        ("c", "OTHER", "alice", 1.0, "AU", 1.0),
    ]
    assert collect_sorted(warehouse.rows("liquidity_positions")) == [
        ("alice", COIN, "gold", 1, 1, 10.0, 4.0, 3.0, 1.0, 100)
    ]


def test_swaps_are_aggregated_by_pair_and_valued_at_median_rate(warehouse_of):
    early_swap = make_swap_transaction("early", 1, 0)
    priced_swaps = [make_swap_transaction("a", 2, 1), make_swap_transaction("b", 8, 2)]
    zero_input_swap = make_swap_transaction("free", 0, 5)
    deliveries = (
        make_block_delivery(1, transaction("token", REGISTER_GOLD_CALL), early_swap),
        make_block_delivery(2, *priced_swaps),
        make_block_delivery(3, zero_input_swap),
    )
    warehouse = warehouse_of(
        *deliveries,
        native_prices=[
            make_coin_price(march(1), 10.0),
            make_coin_price(march(3), None),
        ],
    )
    warehouse = warehouse.holding("market_calls", "silver_swaps")
    assert collect_sorted(
        warehouse.rows("ez_swaps_usd"),
        "transition_id",
        "from_amount_usd",
        "to_amount_usd",
    ) == [
        ("a", 20.0, 30.0),
        ("b", 80.0, 60.0),
        ("early", 10.0, None),
        ("free", 0.0, 150.0),
    ]
    volumes_df = warehouse.rows("swap_pair_volume_daily")
    assert collect_sorted(
        volumes_df, "block_date", "swap_count", "from_volume", "average_rate"
    ) == [(DAY[2], 2, 10.0, 0.3)]


def test_validator_stake_accumulates_successful_calls_in_height_order(warehouse_of):
    def make_staking_call(call_id: str, function: str, *arguments: str) -> dict:
        return make_call(
            call_id, chain.COIN_PROGRAM, function, arguments=["alice", *arguments]
        )

    initial_calls = [
        make_staking_call("a", "stake_public", "val", "5000000u64"),
        make_staking_call("b", "unstake_public", "val", "1u64"),
    ]
    malformed_calls = [
        make_staking_call("d", "stake_public", "val", "9" * 21),
        make_staking_call("e", "stake_public"),
    ]
    later_calls = [
        make_staking_call("c", "claim_stake", "val", "7u64"),
        *malformed_calls,
    ]
    rejected = {
        "execution": {
            "transitions": [make_staking_call("f", "stake_public", "val", "3u64")]
        }
    }
    warehouse = warehouse_of(
        delivery(make_block(1, march(2), transaction("one", *initial_calls))),
        delivery(
            make_block(
                250_000, march(1), transaction("two", *later_calls, rejected=rejected)
            )
        ),
    )
    stake = Decimal("4.999999")
    base_unit = Decimal("0.000001")
    assert collect_sorted(
        warehouse.rows("fact_staking_actions"),
        "transition_id",
        "amount",
        "validator_stake",
    ) == [
        ("a", 5, stake),
        ("b", base_unit, stake),
        ("c", 7 * base_unit, stake),
        ("d", None, stake),
        ("e", None, None),
        ("f", 3 * base_unit, stake),
    ]


def test_late_arriving_fee_updates_stored_transaction(warehouse_of):
    warehouse = warehouse_of(
        make_block_delivery(1, transaction("late", fee=3_000_000)),
        make_block_delivery(2, transaction("free")),
    )

    def read_with_modified_timestamp(table_name: str, day: int):
        return warehouse.rows(table_name).withColumn(
            "modified_timestamp", timestamp(march(day))
        )

    table = warehouse.table("fact_transactions")
    transactions_df = read_with_modified_timestamp("silver_transactions", 3)
    core.merge_late_fees(
        table,
        transactions_df,
        read_with_modified_timestamp("transitions_fee", 3).limit(0),
        Run.at(march(4)),
    )
    assert collect_sorted(table.read(), "fee") == [(0.0,), (0.0,)]
    core.merge_late_fees(
        table,
        transactions_df,
        read_with_modified_timestamp("transitions_fee", 5),
        Run.at(march(6)),
    )
    assert collect_sorted(
        table.read(),
        "tx_id",
        "fee",
        "fee_payer",
        "inserted_timestamp",
        "modified_timestamp",
    ) == [
        ("free", 0.0, None, march(4), march(4)),
        ("late", 3.0, "payer", march(4), march(6)),
    ]


def test_partition_report_counts_lines_documents_heights_and_bytes(spark):
    low_block_json, high_block_json = (
        json.dumps(make_block(height, None)) for height in (3, 8)
    )
    rows = [
        (0, low_block_json),
        (0, low_block_json),
        (0, high_block_json),
        (0, '{"error":1}'),
        (None, "é"),
        (None, None),
    ]
    report_df = partition_report(
        spark.createDataFrame(rows, "partition_key bigint, payload string")
    )
    assert collect_sorted(report_df) == [
        (None, 2, 0, 0, None, None, 2),
        (0, 4, 3, 2, 3, 8, 3 * len(low_block_json) + 11),
    ]


def test_lookback_window_includes_both_bounds_and_every_registration(
    spark, warehouse_of
):
    responses = [
        delivery(make_block(day, None), march(day), block_number=day)
        for day in (1, 2, 5, 6)
    ]
    files = [*responses, responses[1] | {"registered_on": march(3)}]
    recent_df = bronze_blocks_recent(
        spark, warehouse_of(*responses, block_files=files).inputs.folder, march(5)
    )
    assert collect_sorted(recent_df, "block_number") == [(2,), (2,), (5,)]


def test_max_block_by_date_includes_only_completed_days(warehouse_of):
    warehouse = warehouse_of(
        make_block_delivery(1),
        make_block_delivery(1, hour=23),
        make_block_delivery(3),
        make_block_delivery(4),
        delivery(make_block(999, None)),
    )
    assert collect_sorted(warehouse.rows("max_block_by_date")) == [
        (DAY[1], 123),
        (DAY[3], 300),
    ]


def test_documents_with_trailing_text_are_quarantined_as_unreadable(warehouse_of):
    # These suffixes mimic the end of the JSON array that wraps each document during parsing.
    suffixes = [
        ',{"_end_of_text":true}]} junk',
        ',{"_end_of_text":true}] junk',
        ",{}]}",
    ]
    warehouse = warehouse_of(
        *[delivery(json.dumps(make_block(1, march(1))) + suffix) for suffix in suffixes]
    )
    assert warehouse.rows("silver_blocks").isEmpty()
    report_df = ingest.quarantine_invalid_responses(warehouse, Run.at(march(11)))
    assert collect_sorted(report_df, "reason", "row_count") == [("unreadable", 3)]


def test_message_parts_preserve_numeric_precision(warehouse_of):
    numbers_json = (
        r'[0.12345678901234567890123,1e400,-2.5E-7,12,true,"a\",1.5",{"b\\":-0.0}]'
    )
    tx = transaction(
        "tx",
        make_call("call", "p", "f") | {"inputs": [{"extra": "NUMBERS"}]},
        finalize=["NUMBERS"],
    )
    program_source = 'program p; "x", 1.5' * 5000
    tx["transaction"]["deployment"] = {
        "edition": 1,
        "program": program_source,
        "verifying_keys": "NUMBERS",
    }
    warehouse = warehouse_of(
        delivery(
            json.dumps(make_block(1, march(1), tx)).replace('"NUMBERS"', numbers_json)
        )
    )
    assert collect_sorted(warehouse.rows("silver_transactions"), "finalize_msg") == [
        (f"[{numbers_json}]",)
    ]
    assert collect_sorted(warehouse.rows("fact_transitions"), "inputs") == [
        (f'[{{"extra":{numbers_json}}}]',)
    ]
    assert collect_sorted(
        warehouse.rows("silver_programs"), "verifying_keys", "program"
    ) == [(numbers_json, program_source)]


def test_flows_aggregate_by_label_and_net_flows_are_null_on_overflow(warehouse_of):
    def make_transfer_delivery(day: int, *amounts: int) -> dict:
        calls = [
            make_transfer_call(f"{day}-{amount}", "alice", "bob", amount)
            for amount in amounts
        ]
        return make_block_delivery(day, transaction(f"tx{day}", *calls))

    labels = [version(1, address="bob", blockchain=chain.NAME, label_type="cex")]
    deliveries = (
        make_transfer_delivery(1, 2_000_000),
        make_transfer_delivery(2, 10**38, 5),
        make_transfer_delivery(3, 1_000_000),
    )
    warehouse = warehouse_of(
        *deliveries,
        address_labels=labels,
        native_prices=[make_coin_price(march(1), 1.5)],
    )
    assert collect_sorted(
        warehouse.rows("address_net_flows_daily")
        .filter("address = 'bob'")
        .drop("address")
    ) == [
        (DAY[1], 2, 0, 2),
        (DAY[2], None, 0, None),
        (DAY[3], 1, 0, None),
    ]
    first_row, _, last_row = collect_sorted(warehouse.rows("labelled_flows_daily"))
    assert first_row == (DAY[1], "unlabelled", "cex", 1, 2.0, 3.0, 0)
    assert last_row == (DAY[3], "unlabelled", "cex", 1, 1.0, None, 1)


def test_label_upsert_preserves_inserted_timestamp_and_misses_versions_before_high_water_mark(
    warehouse_of,
):
    def make_label(address: str, name: str, modified: int, landed: int) -> dict:
        return version(
            modified, landed, address=address, blockchain=chain.NAME, address_name=name
        )

    labels = [
        make_label("a", "old", 2, 2),
        make_label("a", "new", 4, 4),
        make_label("b", "late", 1, 4),
    ]
    warehouse = warehouse_of(address_labels=labels)
    for day in (3, 5):
        core.load_labels(warehouse, Run.at(march(day)))
    columns = ("address_name", "inserted_timestamp", "modified_timestamp")
    assert collect_sorted(warehouse.rows("dim_labels"), *columns) == [
        ("new", march(3), march(4))
    ]


def test_candle_mirror_keeps_last_landed_and_token_mirror_keeps_last_modified(
    warehouse_of,
):
    versions = [(2, 2, 1.0), (1, 4, 2.0)]
    candle = {"complete_provider_prices_id": "a", "recorded_hour": march(1)}
    token = {
        "complete_token_prices_id": "a",
        "price_hour": march(1),
        "token_address": "0xAB",
    }
    warehouse = warehouse_of(
        provider_prices=[
            version(*days, close_price=price, **candle) for *days, price in versions
        ],
        token_prices=[
            version(*days, price=price, **token) for *days, price in versions
        ],
    )
    for run in (Run.at(march(3)), Run.at(march(5))):
        feeds.mirror_candles(warehouse, run)
        feeds.mirror_token_prices(warehouse, run)
    candles_df, token_prices_df = map(
        warehouse.rows, (feeds.CANDLE_MIRROR, feeds.TOKEN_PRICE_MIRROR)
    )
    assert collect_sorted(candles_df, "close_price", "first_run", "last_run") == [
        (2.0, march(3), march(5))
    ]
    assert collect_sorted(token_prices_df, "token_address", "price", "loaded_at") == [
        ("0xab", 1.0, march(5))
    ]


def test_asset_metadata_uses_latest_version_and_is_searchable(warehouse_of):
    def make_asset_metadata(
        record_id: str, modified: int, asset_id: str | None, symbol: str
    ) -> dict:
        return version(
            modified,
            complete_provider_asset_metadata_id=record_id,
            asset_id=asset_id,
            symbol=symbol,
        )

    delisted = [
        make_asset_metadata("left", 1, "kelm", "KELM"),
        make_asset_metadata("left", 2, None, "KELM"),
    ]
    relisted = [
        make_asset_metadata("back", 1, "kelm", "OLD"),
        make_asset_metadata("back", 2, "other", "X"),
        make_asset_metadata("back", 3, "kelm", "K_LM"),
    ]
    warehouse = warehouse_of(provider_asset_metadata=delisted + relisted)
    warehouse.rebuild("silver_provider_asset_metadata", Run.at(march(4)))
    assert collect_sorted(
        warehouse.rows("dim_asset_metadata"), "dim_asset_metadata_id", "symbol"
    ) == [("back", "K_LM")]
    searches = [
        Search("dim_asset_metadata", "symbol", term, substring=True)
        for term in ("_L", "_l", "%", None)
    ]
    assert collect_sorted(search(warehouse, searches)) == [
        ("dim_asset_metadata", "symbol", "back", "K_LM", march(3))
    ]
    with pytest.raises(ValueError, match="can be searched by"):
        search(warehouse, [Search("dim_asset_metadata", "provider", "p")])


def test_fee_model_fits_many_programs_despite_outliers(spark):
    rng = random.Random(5)
    base_fees = [rng.uniform(0.01, 1) for _ in range(1000)] + [50.0]
    programs = [*rng.choices(range(1000), k=15_000), 1000, 1000, *range(1001)]
    outlier_indices = range(7, 15_000, 200)
    rows = [
        (
            str(i),
            base_fees[program] + 500 * (i in outlier_indices),
            [f"p{program}/", f"p{program}/f"],
        )
        for i, program in enumerate(programs)
    ]
    executions_df = spark.createDataFrame(
        rows, "tx_id string, fee double, terms array<string>"
    ).coalesce(2)
    executions_df = executions_df.withColumns(
        {"transition_count": lit(1), "is_training": expr("int(tx_id) < 15002")}
    )
    estimates_df = fee_estimates.estimate(
        fee_estimates.fit(executions_df), executions_df
    )
    metrics = fee_estimates.evaluate(estimates_df, executions_df).first()
    assert metrics.model_value < 0.1 * metrics.baseline_value
    assert estimates_df.filter("fee = 50").first().predicted_fee == pytest.approx(
        50, rel=0.05
    )
