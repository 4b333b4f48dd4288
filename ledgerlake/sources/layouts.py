"""Keys, partitioning and sort order for stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

HEIGHTS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Layout:
    """A table's physical layout and upsert `key`.

    `partition_by` maps partition columns to their SQL expressions. The first is used for partition pruning
    and for downstream change tracking. `key_fixes_partition` means that a key never moves to another
    partition, so upserts need not scan other partitions for it. Files are sorted by the integer column `sort_by`,
    and `lookup_columns` get Parquet bloom filters.
    """

    key: tuple[str, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    key_fixes_partition: bool = False
    sort_by: str | None = None
    lookup_columns: tuple[str, ...] = ()

    @property
    def partition_column(self) -> str | None:
        return next(iter(self.partition_by), None)

    def with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(sql) for name, sql in self.partition_by.items()}
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, which `df` must have, so each task handles only a few partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


def by_date(date_column: str, time_column: str, *key_columns: str, **options) -> Layout:
    """Return a layout partitioned by `date_column`, which is derived from `time_column`."""
    return Layout(
        key_columns,
        {date_column: f"to_date({time_column})"},
        time_column in key_columns,
        **options,
    )


def by_block_date(*key_columns: str, lookup_columns: tuple[str, ...] = ()) -> Layout:
    """Return the chain table layout: partitioned by date and sorted by height, so height filters skip Parquet pages."""
    return by_date(
        "block_date",
        "block_timestamp",
        *key_columns,
        sort_by="block_id",
        lookup_columns=lookup_columns,
    )


def by_height_range(height_column: str) -> Layout:
    """Return a layout keyed by block height (one or more rows each), with one partition per million heights."""
    range_start_expr = (
        f"{height_column} div {HEIGHTS_PER_PARTITION} * {HEIGHTS_PER_PARTITION}"
    )
    return Layout(
        (height_column,),
        {"height_range": range_start_expr},
        key_fixes_partition=True,
        sort_by=height_column,
    )
