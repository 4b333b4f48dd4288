"""Declarative data quality checks for tables. Each check returns its failing rows and passes if there are none."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, xxhash64
from pyspark.sql.types import DataType, StructType

from ledgerlake.functions.times import seconds_between, timestamp
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.sequences import gaps_within, sequence_gaps


class Check:
    """Base class for a data quality rule on one or more columns.

    `where` is a SQL predicate that selects the rows to check; it may reference `check_time`. Up to `tolerance`
    failures produce only a warning, as does any number of failures when `severity` is "warn".
    """

    kind: str

    def __init__(
        self,
        *columns: str,
        where: str | None = None,
        severity: str = "error",
        tolerance: int = 0,
        name: str | None = None,
    ):
        if severity not in ("error", "warn"):
            raise ValueError(f"Unknown severity {severity!r}.")
        self.columns = columns
        self.where = where
        self.severity = severity
        self.tolerance = tolerance
        self.name = name or self.kind

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def mentions(self, column: str) -> bool:
        return column in self.columns or column in (self.where or "")

    def suspects(self, df: DataFrame) -> DataFrame:
        """Prefilter rows without changing the check's result. May need an extra scan, so best used on stored tables."""
        return df

    def failing_rows(self, df: DataFrame, check_time: datetime) -> DataFrame:
        if self.where:
            df = (
                df.withColumn("check_time", timestamp(check_time))
                .filter(self.where)
                .drop("check_time")
            )
        return self._find(df, check_time)

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        raise NotImplementedError

    def status(self, failure_count: int) -> str:
        if failure_count == 0:
            return "pass"
        return (
            "warn"
            if self.severity == "warn" or failure_count <= self.tolerance
            else "fail"
        )


class RowCheck(Check):
    """Base class for checks that evaluate each row independently and can therefore share a single scan."""

    @property
    def violation(self) -> str:
        """SQL predicate that is true for rows that fail the check."""
        raise NotImplementedError

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        return df.filter(self.violation)


class NotNull(RowCheck):
    """Check that a column contains no nulls."""

    kind = "not_null"

    @property
    def violation(self) -> str:
        return f"`{self.column_name}` is null"


class Between(RowCheck):
    """Check that values are within inclusive bounds. Nulls pass."""

    kind = "between"

    def __init__(
        self,
        column: str,
        minimum: float | None = None,
        maximum: float | None = None,
        **options,
    ):
        super().__init__(column, **options)
        self.minimum, self.maximum = minimum, maximum

    @property
    def violation(self) -> str:
        bounds = {"<": self.minimum, ">": self.maximum}
        predicates = [
            f"`{self.column_name}` {op} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        ]
        return " or ".join(predicates) or "false"


class Unique(Check):
    """Check that a column or composite key has no duplicates. Nulls are ignored for single-column keys.

    Each failing row contains a duplicate key, its `row_count` and any additional `measures`.
    """

    kind = "unique"

    def __init__(self, *columns: str, measures: Sequence[Column] = (), **options):
        super().__init__(*columns, **options)
        self.measures = measures

    def suspects(self, df: DataFrame) -> DataFrame:
        """Count rows by key hash first, so that only potential duplicates are shuffled in full."""
        hashed = df.withColumn("_digest", xxhash64(*self.columns))
        return (
            KeyFilter.of_groups(hashed, ["_digest"], "count(*) > 1")
            .passing(hashed)
            .drop("_digest")
        )

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        if len(self.columns) == 1:
            df = df.filter(isnotnull(self.column_name))
        return _count_by_value(df, self.columns, self.measures).filter("row_count > 1")


class AcceptedValues(Check):
    """Check that non-null values are in an allowed set. Each failing row is an invalid value with its `row_count`."""

    kind = "accepted_values"

    def __init__(self, column: str, values: Sequence[object], **options):
        super().__init__(column, **options)
        self.values = values

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        return _count_by_value(
            df.filter(~col(self.column_name).isin(*self.values)), self.columns
        )


class Recent(Check):
    """Check that the latest timestamp is no older than `limit`. An empty table fails.

    Timestamps after the check time are treated as invalid and ignored unless `trust_future` is set.
    """

    kind = "recency"

    def __init__(
        self, column: str, limit: timedelta, trust_future: bool = False, **options
    ):
        super().__init__(column, **options)
        self.limit = limit
        self.trust_future = trust_future

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        freshness_df = freshness(df, self.column_name, check_time, self.trust_future)
        latest = col("latest_timestamp")
        return freshness_df.filter(
            latest.isNull() | (latest < timestamp(check_time - self.limit))
        )


class SequenceGaps(Check):
    """Check that an integer sequence has no gaps or duplicates, across the table or `within` each small group."""

    kind = "sequence_gaps"

    def __init__(self, column: str, within: str | None = None, **options):
        super().__init__(column, **options)
        self.within = within

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        if self.within:
            return gaps_within(df, self.within, self.column_name)
        return sequence_gaps(df, self.column_name)


class HasColumn(Check):
    """Check that a column exists and has one of the given types. Only the schema is inspected."""

    kind = "column_exists"

    def __init__(self, column: str, *allowed_types: type[DataType], **options):
        super().__init__(
            column, **{"name": "column_type" if allowed_types else self.kind, **options}
        )
        self.families = allowed_types or (DataType,)

    def holds(self, schema: StructType) -> bool:
        return self.column_name in schema.names and isinstance(
            schema[self.column_name].dataType, self.families
        )

    def _find(self, df: DataFrame, check_time: datetime) -> DataFrame:
        return df.sparkSession.range(
            0 if self.holds(df.schema) else 1, numPartitions=1
        ).select(
            lit(self.column_name).alias("column_name"),
            lit(dict(df.dtypes).get(self.column_name))
            .cast("string")
            .alias("found_type"),
        )


def row_failures(
    df: DataFrame, checks: Sequence[RowCheck], check_time: datetime
) -> DataFrame:
    """Run row checks in a single scan, returning each row once per failed check with that check's `check_index`."""
    failed_index_exprs = ", ".join(
        f"if(({check.where or 'true'}) and ({check.violation}), {index}, null)"
        for index, check in enumerate(checks)
    )
    violations = df.withColumn("check_time", timestamp(check_time)).filter(
        " or ".join(f"({check.violation})" for check in checks)
    )
    return violations.selectExpr(
        "* except (check_time)",
        f"explode(array_compact(array({failed_index_exprs}))) as check_index",
    )


def freshness(
    df: DataFrame, column: str, check_time: datetime, trust_future: bool = False
) -> DataFrame:
    """Return one row with `latest_timestamp` and `age_seconds`. Both are null if there are no valid timestamps."""
    now = timestamp(check_time)
    valid_df = df if trust_future else df.filter(col(column) <= now)
    latest = valid_df.agg(F.max(column).alias("latest_timestamp"))
    return latest.withColumn(
        "age_seconds", seconds_between(col("latest_timestamp"), now)
    )


def _count_by_value(
    df: DataFrame, columns: Sequence[str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Count rows by `columns`. If `block_id` is present, add each group's block range to help locate its rows."""
    if "block_id" in df.columns:
        measures = [
            F.min("block_id").alias("first_block"),
            F.max("block_id").alias("last_block"),
            *measures,
        ]
    return df.groupBy(*columns).agg(count("*").alias("row_count"), *measures)
