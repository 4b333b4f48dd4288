"""Search stored tables by the lookup columns declared in their layouts."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.operators.joins import union_all
from ledgerlake.warehouse import Warehouse


@dataclass(frozen=True)
class SearchableTable:
    """A searchable table's ID and timestamp columns and, for a view, its underlying stored table."""

    row_id: str
    row_time: str = "block_timestamp"
    stored_as: str | None = None


SEARCHABLE = {
    "fact_transactions": SearchableTable("fact_transactions_id"),
    "fact_transitions": SearchableTable("fact_transitions_id"),
    "fact_transfers": SearchableTable("fact_transfers_id"),
    "fact_block_solutions": SearchableTable("fact_block_solutions_id"),
    "fact_block_round_batches": SearchableTable("fact_block_round_batches_id"),
    "fact_swaps": SearchableTable("fact_swaps_id"),
    "fact_liquidity_actions": SearchableTable("fact_liquidity_pool_actions_id"),
    "silver_native_prices": SearchableTable("complete_native_prices_id", "price_hour"),
    "dim_asset_metadata": SearchableTable(
        "dim_asset_metadata_id", "modified_timestamp", "silver_provider_asset_metadata"
    ),
}


@dataclass(frozen=True)
class Search:
    """An exact-match or `substring` search on one column. `text` is matched literally; None matches nothing."""

    table: str
    column: str
    text: str | None
    substring: bool = False


def search(warehouse: Warehouse, searches: Iterable[Search]) -> DataFrame:
    """Return one row per search and match. Row groups are pruned by bloom filter (exact) or dictionary (substring)."""
    return union_all(_find_matches(warehouse, query) for query in searches)


def _find_matches(warehouse: Warehouse, query: Search) -> DataFrame:
    table_spec = SEARCHABLE[query.table]
    stored_table = warehouse.table(table_spec.stored_as or query.table)
    warehouse.require(stored_table.name)
    if query.column not in stored_table.layout.lookup_columns:
        raise ValueError(
            f"{query.table} can be searched by {', '.join(stored_table.layout.lookup_columns)}."
        )
    column = col(query.column)
    search_text = lit(query.text).cast("string")
    matches_df = warehouse.rows(query.table).filter(
        column.contains(search_text) if query.substring else column == search_text
    )
    return matches_df.select(
        lit(query.table).alias("table_name"),
        lit(query.column).alias("column_name"),
        col(table_spec.row_id).alias("row_id"),
        column.alias("matched_value"),
        col(table_spec.row_time).alias("row_time"),
    )
