"""Set-based DataFrame comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when


def symmetric_difference(
    actual: DataFrame,
    expected: DataFrame,
    columns: Sequence[str],
    where: Column | str | None = None,
) -> DataFrame:
    """Return the distinct combinations of `columns` found on only one side, labelled in `which_diff`.

    The comparison is null-safe. `where` filters `actual` to the subset that `expected` covers. Both directions
    are computed in a single aggregation.
    """
    if where is not None:
        actual = actual.filter(where)
    tagged = actual.select(*columns, lit(True).alias("_actual")).union(
        expected.select(*columns, lit(False))
    )
    grouped = tagged.groupBy(*columns).agg(
        bool_and("_actual").alias("_always"), bool_or("_actual").alias("_ever")
    )
    label = when(col("_ever"), "in_actual_not_in_expected").otherwise(
        "in_expected_not_in_actual"
    )
    return grouped.filter("_always = _ever").select(label.alias("which_diff"), *columns)


def diff_by_key(
    before: DataFrame, after: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Diff two snapshots, returning each key with its `change`: "inserted", "deleted", "updated" or "unchanged".

    The comparison is null-safe, and doubles within the relative `tolerance` are treated as equal.
    """

    def build_equality_sql(name: str, dtype: str) -> str:
        old, new = f"old.`{name}`", f"new.`{name}`"
        is_close = (
            f"abs({old} - {new}) <= {tolerance} * greatest(abs({old}), abs({new}))"
        )
        return f"({old} <=> {new} or {is_close if dtype == 'double' else 'false'})"

    def pack_key_and_row(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*key).alias("key"), struct("*").alias(alias))

    change = f"""case
        when old is null then 'inserted'
        when new is null then 'deleted'
        when {" and ".join(build_equality_sql(*column) for column in after.dtypes)} then 'unchanged'
        else 'updated'
    end as change"""
    return (
        pack_key_and_row(before, "old")
        .join(pack_key_and_row(after, "new"), "key", "full")
        .selectExpr("key.*", change)
    )
