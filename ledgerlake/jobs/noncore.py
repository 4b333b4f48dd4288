"""Non-core job: build prices, asset metadata, exchange marts and hourly metrics on top of the core tables.

Only rows that may have changed are recomputed, but each table matches a full rebuild from the core tables and feeds.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlake.jobs import metrics
from ledgerlake.jobs.ingest import read_incremental_input
from ledgerlake.models import MODELS
from ledgerlake.operators.compare import symmetric_difference
from ledgerlake.operators.joins import join_dimension, union_all
from ledgerlake.operators.upsert import PRESERVED_ON_UPDATE, synchronize
from ledgerlake.plans.exchange import market_calls
from ledgerlake.plans.transitions import decode
from ledgerlake.runs import AUDIT_COLUMNS, Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.layouts import by_block_date
from ledgerlake.sources.scratch import staged, staging
from ledgerlake.warehouse import Warehouse

CORE_PARENTS = (
    "fact_blocks",
    "fact_transactions",
    "fact_transitions",
    "dim_token_registrations",
)
PRICE_VIEWS = (
    "ez_prices_hourly",
    "fact_prices_ohlc_hourly",
    "dim_asset_metadata",
    "ez_asset_metadata",
)

# Tables in build order. Tables within a layer are built concurrently.
EXCHANGE_LAYERS = (("silver_swaps", "fact_liquidity_actions"), ("fact_swaps",))
PRICE_LAYERS = (
    (
        "silver_native_prices",
        "silver_native_asset_metadata",
        "silver_provider_asset_metadata",
    ),
    ("silver_token_prices", "silver_token_asset_metadata", "silver_provider_prices"),
)
# These tables hold only the coin's top-ranked record, so any new version may replace it.
SINGLE_ROW_TABLES = ("silver_token_prices", "silver_token_asset_metadata")


def run_noncore(warehouse: Warehouse, run: Run, full: bool = False) -> None:
    """Incrementally update the non-core tables, or rebuild them if `full`, and publish the price views.

    Core tables are not modified. If a run is interrupted, any later run recovers from it.
    """

    def update_prices_and_metrics(warehouse: Warehouse, run: Run, full: bool) -> None:
        for layer in PRICE_LAYERS:
            run_concurrently(
                warehouse.spark,
                lambda name: replace_by_id(warehouse, name, run, full),
                layer,
            )
        metrics.refresh_from_facts(warehouse, run, full)

    warehouse.require(*CORE_PARENTS)
    run_concurrently(
        warehouse.spark,
        lambda job: job(warehouse, run, full),
        [update_exchange, update_prices_and_metrics],
    )
    for view in PRICE_VIEWS:
        warehouse.publish(view)


def replace_by_id(
    warehouse: Warehouse, name: str, run: Run, full: bool = False
) -> None:
    """Insert, update or delete the records of a price or metadata table that have a new version in the feed.

    Progress is tracked by arrival time rather than event time, so late-arriving versions aren't lost. All versions
    of an affected record are compared, so an older version never overwrites a newer one.
    """
    table, model = warehouse.table(name), MODELS[name]
    (feed,), lookups = model.parents, [
        warehouse.table(parent) for parent in model.lookups
    ]
    incoming, progress = read_incremental_input(table, warehouse.inputs, feed)
    options = {
        "ignore": ["run_id"],
        "run_id": run.id,
        "absorbing": [progress, *lookups],
    }
    if (
        full
        or not table.exists
        or name in SINGLE_ROW_TABLES
        or not all(lookup.is_absorbed_by(table) for lookup in lookups)
    ):
        synchronize(table, run.stamp(warehouse.derive(name)), **options)
        return
    with staged(incoming.select(*table.layout.key).distinct()) as keys:
        scoped_warehouse = replace(
            warehouse,
            held={
                feed: join_dimension(
                    warehouse.rows(feed), keys, keys.columns, "left_semi"
                )
            },
        )
        synchronize(
            table, run.stamp(scoped_warehouse.derive(name)), among=keys, **options
        )


def update_exchange(warehouse: Warehouse, run: Run, full: bool = False) -> None:
    """Recompute trades that have a call in a changed core date partition or that reference a changed token.

    Two small state tables track the calls and tokens the marts were built from. They are committed last, so a
    retry after an interruption detects the same affected trades.
    """
    source = warehouse.table("fact_transitions")
    tokens = warehouse.table("dim_token_registrations")
    known_calls = warehouse.table("exchange_calls", by_block_date())
    known_tokens = warehouse.table("exchange_tokens")
    needs_rebuild = full or not known_calls.exists
    if (
        not needs_rebuild
        and source.is_absorbed_by(known_calls)
        and tokens.is_absorbed_by(known_tokens)
    ):
        return
    dates = None if needs_rebuild else source.partitions_unseen_by(known_calls)
    metadata = tokens.read().select("token_id", "symbol", "decimals")

    with staging(dense=True) as stage:
        calls = new_calls = stage(market_calls(decode(source.read(dates))))
        if not needs_rebuild:
            changed_tokens = symmetric_difference(
                known_tokens.read(), metadata, metadata.columns
            ).select("token_id")
            affected_calls = [
                new_calls,
                known_calls.read(dates),
                _find_calls_with_tokens(known_calls.read(), stage(changed_tokens)),
            ]
            affected_tx_ids = stage(
                union_all(df.select("tx_id") for df in affected_calls).distinct()
            )
            unchanged_calls = known_calls.read(known_calls.partitions - dates).drop(
                "block_date"
            )
            calls = stage(
                unchanged_calls.join(affected_tx_ids, "tx_id", "left_semi").unionByName(
                    new_calls
                )
            )
        scoped_warehouse = replace(warehouse, held={"market_calls": calls})

        def update_table(name: str) -> None:
            if needs_rebuild:
                scoped_warehouse.rebuild(name, run)
                return
            new_rows = run.stamp(
                scoped_warehouse.derive(name).join(
                    affected_tx_ids, "tx_id", "left_semi"
                )
            )
            options = {
                "ignore": AUDIT_COLUMNS,
                "keep": PRESERVED_ON_UPDATE,
                "run_id": run.id,
            }
            synchronize(
                warehouse.table(name), new_rows, among=affected_tx_ids, **options
            )

        for layer in EXCHANGE_LAYERS:
            run_concurrently(warehouse.spark, update_table, layer)
        known_tokens.replace(metadata, run.id, [tokens])
        load = known_calls.write_load(new_calls, clustered=True)
        known_calls.commit([load], replacing=dates, run_id=run.id, absorbing=[source])


def _find_calls_with_tokens(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the `tx_id` of calls whose inputs reference any of `tokens`."""
    return join_dimension(
        calls.selectExpr("tx_id", "explode(inputs.value) as token_id"),
        tokens,
        "token_id",
        "left_semi",
    )
