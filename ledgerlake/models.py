"""Warehouse model registry: the transformation, upstream dependencies and storage layout of each table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.analytics import (
    activity,
    estimates,
    flows,
    ingestion,
    markets,
    network,
    valuation,
)
from ledgerlake.operators.dedupe import first_in_place
from ledgerlake.plans import (
    blocks,
    deliveries,
    dimensions,
    exchange,
    headers,
    prices,
    staking,
    transactions,
    transfers,
    transitions,
    worklist,
)
from ledgerlake.sources.layouts import Layout, by_block_date, by_date, by_height_range


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table or view.

    Attributes:
        build: Transformation that takes the `parents` followed by the `lookups`.
        parents: Upstream tables from which an incremental run reads only the changed rows.
        layout: Storage layout. A model without one is a view.
        lookups: Upstream tables that are always read in full.
        row_local: Whether `build` is shuffle-free and so preserves the clustering of a materialized parent.
        shortcut: Equivalent model that needs fewer passes when the parents aren't materialized.
        for_storage: Like `shortcut`, but with the output clustered for writing.
        in_place: Equivalent of `build` for when all parents are materialized. It preserves their clustering by
            shuffling only a few rows.
        rank: Precedence columns. An upsert never replaces a row with one that ranks lower on them.
        per_date: Whether the output for a date depends only on the parents' rows for that date.
    """

    build: Callable[..., DataFrame]
    parents: tuple[str, ...]
    layout: Layout | None = None
    lookups: tuple[str, ...] = ()
    row_local: bool = False
    shortcut: "Model | None" = None
    for_storage: "Model | None" = None
    in_place: Callable[..., DataFrame] | None = None
    rank: tuple[str, ...] = ()
    per_date: bool = False


_CALL_KEY = ("block_id", "tx_id", "succeeded", "index")
_TRANSFER_KEY = ("block_id", "tx_id", "tx_succeeded", "index")

_INGEST = {
    "block_documents": Model(deliveries.block_documents, ("raw_blocks", "block_files")),
    "block_versions": Model(blocks.block_versions, ("block_documents",)),
    "blocks_complete": Model(
        worklist.blocks_complete, ("block_documents",), by_height_range("block_number")
    ),
    "expected_heights": Model(worklist.expected_heights, ("chain_heads",), Layout()),
}

_SILVER_CHAIN = {
    "silver_blocks": Model(
        blocks.silver_blocks,
        ("block_documents",),
        by_block_date("block_id"),
        for_storage=Model(headers.clustered_blocks, ("raw_blocks", "block_files")),
    ),
    "block_headers": Model(
        headers.without_documents,
        ("silver_blocks",),
        row_local=True,
        shortcut=Model(headers.block_headers, ("raw_blocks", "block_files")),
    ),
    "silver_block_solutions": Model(
        blocks.silver_block_solutions, ("silver_blocks",), row_local=True
    ),
    "silver_block_round_batches": Model(
        blocks.silver_block_round_batches, ("silver_blocks",), row_local=True
    ),
    "max_block_by_date": Model(blocks.max_block_by_date, ("block_headers",)),
    "silver_transactions": Model(
        transactions.silver_transactions,
        ("silver_blocks",),
        by_block_date("block_id", "tx_id"),
        row_local=True,
    ),
    "silver_transitions": Model(
        transitions.silver_transitions,
        ("silver_transactions",),
        by_block_date(*_CALL_KEY),
        row_local=True,
    ),
    "transitions_fee": Model(
        transactions.transitions_fee,
        ("silver_transactions",),
        by_block_date("block_id", "tx_id"),
        row_local=True,
    ),
    "silver_programs": Model(dimensions.silver_programs, ("silver_transactions",)),
    "native_transfers": Model(
        transfers.native_transfers,
        ("decoded_transitions",),
        by_block_date(*_TRANSFER_KEY),
        row_local=True,
    ),
    "nonnative_transfers": Model(
        transfers.nonnative_transfers,
        ("decoded_transitions",),
        by_block_date(*_TRANSFER_KEY),
        row_local=True,
    ),
    "token_registrations": Model(dimensions.token_registrations, ("market_calls",)),
}

# Typed views for tables and marts that don't need JSON text.
_DECODED = {
    "inclusions": Model(transactions.inclusions, ("silver_blocks",), row_local=True),
    "transaction_outcomes": Model(
        transactions.without_messages,
        ("fact_transactions",),
        shortcut=Model(transactions.transaction_outcomes, ("inclusions",)),
    ),
    "decoded_transitions": Model(
        transitions.decode,
        ("silver_transitions",),
        row_local=True,
        shortcut=Model(
            transitions.decoded_from_blocks, ("silver_blocks",), row_local=True
        ),
    ),
    "decoded_calls": Model(
        transitions.decode,
        ("fact_transitions",),
        shortcut=Model(transitions.fact_transitions, ("decoded_transitions",)),
    ),
    "all_transfers": Model(
        transfers.all_transfers, ("decoded_transitions",), row_local=True
    ),
    "market_calls": Model(exchange.market_calls, ("decoded_calls",)),
    "staking_calls": Model(staking.staking_calls, ("decoded_calls",)),
}

# Where an id hashes the block height with other values, the key also includes the height so scans can filter on it.
_GOLD_CHAIN = {
    "fact_blocks": Model(
        blocks.fact_blocks,
        ("block_headers",),
        by_block_date("fact_blocks_id", "block_id"),
        row_local=True,
    ),
    "fact_block_solutions": Model(
        blocks.fact_block_solutions,
        ("silver_block_solutions",),
        by_block_date(
            "fact_block_solutions_id",
            "block_id",
            lookup_columns=("solution_id", "address"),
        ),
        row_local=True,
    ),
    "fact_block_round_batches": Model(
        blocks.fact_block_round_batches,
        ("silver_block_round_batches",),
        by_block_date(
            "fact_block_round_batches_id",
            "block_id",
            lookup_columns=("batch_id", "author", "committee_id"),
        ),
        row_local=True,
    ),
    "fact_transactions": Model(
        transactions.fact_transactions,
        ("silver_transactions", "transitions_fee"),
        by_block_date("fact_transactions_id", lookup_columns=("tx_id", "fee_payer")),
        shortcut=Model(transactions.fact_transactions, ("silver_transactions",)),
        in_place=transactions.fact_transactions_in_place,
        rank=("block_id",),
    ),
    "fact_transitions": Model(
        transitions.fact_transitions,
        ("silver_transitions",),
        by_block_date(
            "fact_transitions_id",
            lookup_columns=("tx_id", "transition_id", "program_id", "function"),
        ),
        in_place=partial(transitions.fact_transitions, first=first_in_place),
        rank=("block_id",),
    ),
    "fact_transfers": Model(
        transfers.fact_transfers,
        ("native_transfers", "nonnative_transfers"),
        by_block_date("transition_id", lookup_columns=("tx_id", "sender", "receiver")),
        shortcut=Model(transfers.fact_transfers, ("all_transfers",)),
        in_place=partial(transfers.fact_transfers, first=first_in_place),
        rank=("block_id",),
    ),
    "dim_programs": Model(
        dimensions.dim_programs,
        ("silver_programs",),
        Layout(("dim_program_id",)),
        rank=("deployment_block_id",),
    ),
    "dim_token_registrations": Model(
        dimensions.dim_token_registrations,
        ("token_registrations",),
        Layout(("token_id",)),
        rank=("block_id_created",),
    ),
    "dim_labels": Model(
        dimensions.dim_labels, ("address_labels",), Layout(("dim_labels_id",))
    ),
}

_EXCHANGE = {
    "silver_swaps": Model(
        exchange.silver_swaps,
        ("market_calls",),
        by_block_date("transition_id"),
        lookups=("dim_token_registrations",),
    ),
    "fact_swaps": Model(
        exchange.fact_swaps,
        ("silver_swaps",),
        by_block_date(
            "fact_swaps_id", lookup_columns=("swapper", "from_symbol", "to_symbol")
        ),
    ),
    "silver_liquidity_actions": Model(
        exchange.silver_liquidity_actions,
        ("market_calls",),
        lookups=("dim_token_registrations",),
    ),
    "fact_liquidity_actions": Model(
        exchange.fact_liquidity_actions,
        ("silver_liquidity_actions",),
        by_block_date(
            "fact_liquidity_pool_actions_id",
            lookup_columns=("liquidity_provider", "token1_symbol", "token2_symbol"),
        ),
    ),
}

_BY_ASSET = ("asset_id", "symbol", "asset_name")

_PRICES = {
    "silver_native_prices": Model(
        prices.silver_native_prices,
        ("native_prices",),
        by_date(
            "price_date",
            "price_hour",
            "complete_native_prices_id",
            lookup_columns=_BY_ASSET,
        ),
    ),
    "silver_token_prices": Model(
        prices.silver_token_prices,
        ("token_prices",),
        by_date(
            "price_date",
            "price_hour",
            "complete_token_prices_id",
            lookup_columns=_BY_ASSET,
        ),
    ),
    "silver_provider_prices": Model(
        prices.silver_provider_prices,
        ("provider_prices",),
        # Provider names may not be path-safe, so keep `provider` as a column and partition by a sanitized copy.
        Layout(
            prices.CANDLE_KEY,
            {
                "price_date": "to_date(recorded_hour)",
                "provider_folder": "left(regexp_replace(provider, '[^A-Za-z0-9]', '_'), 64)",
            },
            key_fixes_partition=True,
            lookup_columns=("asset_id",),
        ),
        lookups=("silver_provider_asset_metadata",),
    ),
    "silver_native_asset_metadata": Model(
        prices.silver_native_asset_metadata,
        ("native_asset_metadata",),
        Layout(("complete_native_asset_metadata_id",), lookup_columns=_BY_ASSET),
    ),
    "silver_token_asset_metadata": Model(
        prices.silver_token_asset_metadata,
        ("token_asset_metadata",),
        Layout(("complete_token_asset_metadata_id",), lookup_columns=_BY_ASSET),
    ),
    "silver_provider_asset_metadata": Model(
        prices.silver_provider_asset_metadata,
        ("provider_asset_metadata",),
        Layout(("complete_provider_asset_metadata_id",), lookup_columns=_BY_ASSET),
    ),
    "ez_prices_hourly": Model(
        prices.ez_prices_hourly, ("silver_token_prices", "silver_native_prices")
    ),
    "fact_prices_ohlc_hourly": Model(
        prices.fact_prices_ohlc_hourly, ("silver_provider_prices",)
    ),
    "dim_asset_metadata": Model(
        prices.dim_asset_metadata, ("silver_provider_asset_metadata",)
    ),
    "ez_asset_metadata": Model(
        prices.ez_asset_metadata,
        ("silver_token_asset_metadata", "silver_native_asset_metadata"),
    ),
}


def _mart(build: Callable[..., DataFrame], *parents: str) -> Model:
    """Define a mart: an unkeyed table that is computed on demand or materialized in full."""
    return Model(build, parents, Layout())


_MARTS = {
    "ingest_latency_daily": _mart(
        ingestion.ingest_latency_daily, "block_versions", "block_files"
    ),
    "forked_blocks": _mart(ingestion.forked_blocks, "block_versions"),
    "labelled_flows_daily": _mart(
        flows.labelled_flows_daily,
        "fact_transfers",
        "dim_labels",
        "silver_native_prices",
    ),
    "address_net_flows_daily": _mart(flows.address_net_flows_daily, "fact_transfers"),
    "token_volume_daily": _mart(
        flows.token_volume_daily, "fact_transfers", "dim_token_registrations"
    ),
    "fee_payer_retention": _mart(activity.fee_payer_retention, "transaction_outcomes"),
    "prover_rewards_daily": _mart(
        activity.prover_rewards_daily, "fact_block_solutions", "dim_labels"
    ),
    "validator_participation_daily": _mart(
        activity.validator_participation_daily, "fact_block_round_batches"
    ),
    "program_usage_daily": _mart(
        activity.program_usage_daily,
        "decoded_calls",
        "transaction_outcomes",
        "dim_programs",
    ),
    "swap_pair_volume_daily": _mart(markets.swap_pair_volume_daily, "silver_swaps"),
    "ez_swaps_usd": _mart(
        valuation.swaps_in_usd, "silver_swaps", "silver_native_prices"
    ),
    "fact_staking_actions": Model(
        staking.fact_staking_actions,
        ("staking_calls",),
        by_block_date(lookup_columns=("staker", "validator")),
    ),
    "liquidity_positions": _mart(markets.liquidity_positions, "fact_liquidity_actions"),
    "token_prices_per_hour": _mart(markets.token_prices_per_hour, "token_prices"),
    "token_prices_gap_filled": _mart(markets.token_prices_gap_filled, "token_prices"),
    "provider_candles_daily": _mart(markets.provider_candles_daily, "provider_prices"),
    "address_clusters": _mart(network.address_clusters, "fact_transfers", "dim_labels"),
    "bridge_fund_tracing": _mart(
        network.bridge_fund_tracing, "fact_transfers", "dim_labels"
    ),
    "address_rank": _mart(network.address_rank, "fact_transfers"),
    "address_sketches": Model(
        estimates.daily_address_sketches,
        ("transaction_outcomes", "fact_transfers"),
        by_date("block_date", "block_date", "block_date"),
        per_date=True,
    ),
    "approx_active_addresses": _mart(estimates.active_addresses, "address_sketches"),
    "approx_fee_quantiles": _mart(estimates.fee_quantiles, "transaction_outcomes"),
}

MODELS: dict[str, Model] = (
    _INGEST | _SILVER_CHAIN | _DECODED | _GOLD_CHAIN | _EXCHANGE | _PRICES | _MARTS
)
