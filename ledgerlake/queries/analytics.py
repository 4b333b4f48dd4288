"""Queries for fund flows, activity, the address graph and the two ML models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.analytics import flows, network
from ledgerlake.jobs import learning
from ledgerlake.queries.common import AS_OF, prepare_warehouse
from ledgerlake.runs import Run
from ledgerlake.search import Search, search

TRAIN_BEFORE = datetime(2025, 3, 17)
SEARCHES = (
    Search("fact_transitions", "program_id", "pool_payout_v1.kelm"),
    Search("fact_transitions", "function", "register_token"),
    Search("fact_swaps", "from_symbol", "MOSSL"),
    Search("fact_swaps", "to_symbol", "bBRO"),
    Search("fact_liquidity_actions", "token1_symbol", "HMK"),
    Search("silver_native_prices", "symbol", "PKELM"),
    Search("silver_native_prices", "asset_id", "preview", substring=True),
    Search("dim_asset_metadata", "symbol", "ELM", substring=True),
)


def labelled_flows_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily native coin flows between address types, in coins and in USD."""
    return prepare_warehouse(spark, folder).rows("labelled_flows_daily")


def address_net_flows_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each address's daily public inflow, outflow and running net position."""
    return prepare_warehouse(spark, folder).rows("address_net_flows_daily")


def token_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily transfer volume per token, scaled by the token's decimals."""
    return prepare_warehouse(spark, folder).rows("token_volume_daily")


def transfer_lookup(
    spark: SparkSession, folder: str, label_type: str = "bridge"
) -> DataFrame:
    """Look up the full transfer history of all addresses with `label_type` in the materialized transfers table."""
    warehouse = prepare_warehouse(spark, folder, ["fact_transfers", "dim_labels"])
    addresses = network.get_addresses_by_label_type(
        warehouse.rows("dim_labels"), label_type
    )
    return flows.get_transfer_history(warehouse.rows("fact_transfers"), addresses)


def warehouse_search(
    spark: SparkSession, folder: str, searches: Sequence[Search] = SEARCHES
) -> DataFrame:
    """Run `searches` on materialized tables, plus searches for batches with the minimum `author` or `committee_id`."""
    warehouse = prepare_warehouse(
        spark,
        folder,
        ["silver_blocks", "silver_native_prices", "silver_provider_asset_metadata"],
        ["fact_transitions", "fact_block_round_batches"],
        ["dim_token_registrations"],
        ["fact_swaps", "fact_liquidity_actions"],
    )
    batches_table = "fact_block_round_batches"
    min_values = (
        warehouse.rows(batches_table)
        .agg(*(F.min(name).alias(name) for name in ("author", "committee_id")))
        .first()
    )
    return search(
        warehouse,
        [
            *searches,
            *(
                Search(batches_table, *criterion)
                for criterion in min_values.asDict().items()
            ),
        ],
    )


def fee_payer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention for daily cohorts of new fee payers."""
    return prepare_warehouse(spark, folder).rows("fee_payer_retention")


def prover_rewards_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return provers ranked by daily work, with their rewards and labels."""
    return prepare_warehouse(spark, folder).rows("prover_rewards_daily")


def validator_participation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each day's consensus rounds in which each validator proposed a batch."""
    return prepare_warehouse(spark, folder).rows("validator_participation_daily")


def program_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily usage, failures and distinct payers for every called program."""
    return prepare_warehouse(spark, folder).rows("program_usage_daily")


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of the public transfer graph, excluding exchange and bridge wallets."""
    return prepare_warehouse(spark, folder).rows("address_clusters")


def bridge_fund_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of transfer hops for coins leaving a bridge to reach each address."""
    return prepare_warehouse(spark, folder).rows("bridge_fund_tracing")


def address_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each address's centrality in the public transfer graph."""
    return prepare_warehouse(spark, folder).rows("address_rank")


def approx_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and all-time active address counts from one stored sketch per date."""
    return prepare_warehouse(spark, folder, ["address_sketches"]).rows(
        "approx_active_addresses"
    )


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate median and tail fee quantiles per day and transaction type."""
    return prepare_warehouse(spark, folder).rows("approx_fee_quantiles")


def address_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a type for every address with a model trained on the behaviour of labelled addresses."""
    return learning.predict_address_types(
        prepare_warehouse(spark, folder), Run.at(AS_OF)
    )


def fee_estimate_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict fees for later transactions with a model trained on the calls and fees before `train_before`."""
    return learning.estimate_fees(
        prepare_warehouse(spark, folder), Run.at(AS_OF), train_before
    )
