"""Default run times and warehouse helpers shared by the predefined queries."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerlake.operators.joins import union_all
from ledgerlake.runs import AUDIT_COLUMNS, Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.constants import constant_rows
from ledgerlake.warehouse import Warehouse

# Default query timestamps: three successive runs, the last of which is treated as the current time.
RUN_TIMES = (
    datetime(2025, 3, 17, 0, 20),
    datetime(2025, 3, 19, 8, 20),
    datetime(2025, 3, 21, 12, 20),
)
AS_OF = RUN_TIMES[-1]


def prepare_warehouse(
    spark: SparkSession, folder: str, *layers: Sequence[str], as_of: datetime = AS_OF
) -> Warehouse:
    """Create a temporary warehouse and materialize the given tables layer by layer. All other tables are views."""
    warehouse = Warehouse.temporary(spark, folder)
    for layer in layers:
        run_concurrently(
            spark, lambda table_name: warehouse.upsert(table_name, Run.at(as_of)), layer
        )
    return warehouse


def upsert_and_read(
    warehouse: Warehouse, table_name: str, hidden: Iterable[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Upsert a table and read it back, dropping its partition columns and the `hidden` columns."""
    warehouse.upsert(table_name, Run.at(AS_OF))
    table = warehouse.table(table_name)
    return table.read().drop(*table.layout.partition_by, *hidden)


def aggregate_per_table(tables: Mapping[str, DataFrame], *agg_exprs: str) -> DataFrame:
    """Compute one row of SQL aggregates per `table_name` in a single aggregation. The tables must share a schema.

    Each table gets a null placeholder row so that empty tables appear too; `count(is_row)` counts only real rows.
    """
    combined = union_all(
        df.selectExpr(f"'{name}' as table_name", "true as is_row", "*")
        for name, df in tables.items()
    )
    placeholders = constant_rows(
        combined.sparkSession,
        [{"table_name": name} for name in tables],
        combined.schema,
    )
    return combined.union(placeholders).groupBy("table_name").agg(*map(expr, agg_exprs))
