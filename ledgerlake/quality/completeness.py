"""Completeness audits that detect missing block heights and reconcile declared counts with actual counts.

To allow for late-arriving data, only blocks old enough to be fully ingested are audited.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.dedupe import first_by, deduplicate_staged
from ledgerlake.operators.periods import filter_since
from ledgerlake.operators.sequences import expand_range, sequence_gaps
from ledgerlake.sources.scratch import materialize, staging

HEIGHTS_PER_CHUNK = 10_000

_MIN_MAX_EXPRS = (
    "min(block_id) as min_block",
    "max(block_id) as max_block",
    "min(block_timestamp) as min_block_timestamp",
    "max(block_timestamp) as max_block_timestamp",
)


@dataclass(frozen=True)
class AuditResult:
    """An audit's single summary row and one row per failure. A gap counts as one failure regardless of length."""

    summary: DataFrame
    failures: DataFrame


@dataclass(frozen=True)
class Audit:
    """An audit definition. `examine` takes a predicate selecting the blocks to audit, followed by the `tables`."""

    examine: Callable[..., AuditResult]
    tables: tuple[str, ...]
    settles_after: timedelta
    retest_margin: timedelta


def is_auditable(audit: Audit, as_of: datetime) -> Column:
    """Return a predicate for blocks old enough to audit. Blocks with a null timestamp never match."""
    return col("block_timestamp") < timestamp(as_of - audit.settles_after)


def retest_window(audit: Audit, history: DataFrame) -> Column:
    """Match blocks from the watermark minus the retest margin, or from just below the last run's lowest failure."""
    watermark, min_failed_block = history.agg(
        F.max("max_block_timestamp"), max_by("min_impacted_block", "test_timestamp")
    ).first()
    is_recent = col("block_timestamp") >= timestamp(
        watermark and watermark - audit.retest_margin
    )
    return is_recent | (col("block_id") >= lit(min_failed_block).cast("bigint") - 1)


def examine_blocks(chosen: Column, blocks: DataFrame) -> AuditResult:
    """Find missing heights between the lowest and highest audited blocks."""
    audited_blocks = materialize(
        blocks.filter(chosen).select("block_id", "block_timestamp")
    )
    gaps = materialize(sequence_gaps(audited_blocks, "block_id"))
    summary = audited_blocks.selectExpr(
        *_MIN_MAX_EXPRS, "count(*) as present"
    ).selectExpr(
        "* except (present)",
        "coalesce(max_block - min_block + 1, 0) as blocks_tested",
        "coalesce(max_block - min_block + 1 - present, 0) as blocks_impacted_count",
    )
    return AuditResult(
        summary.withColumn(
            "min_impacted_block", gaps.agg(F.min("prev_block_id") + 1).scalar()
        ),
        gaps,
    )


def examine_transactions(
    chosen: Column, blocks: DataFrame, transactions: DataFrame
) -> AuditResult:
    """Reconcile declared and actual transaction counts per block. A duplicate counts toward only one block."""
    start_time, end_time = _get_time_range(blocks.filter(chosen))
    order_by = [desc_nulls_first("status"), desc("block_id")]
    deduplicated = first_by(
        filter_since(transactions, start_time).filter(chosen), ["tx_id"], order_by
    )
    actual_counts = materialize(
        deduplicated.groupBy("block_id").agg(count("*").alias("found_count"))
    )
    declared_counts = filter_since(blocks, start_time).selectExpr(
        "block_id", "block_timestamp", "tx_count as declared_count"
    )
    return _reconcile_counts(
        declared_counts,
        actual_counts,
        _min_block_id(actual_counts),
        end_time,
        "transactions_impacted_count",
    )


def examine_transitions(
    chosen: Column, blocks: DataFrame, transactions: DataFrame, calls: DataFrame
) -> AuditResult:
    """Reconcile each transaction's declared transition count with its calls that have a non-null transition ID."""
    start_time, end_time = _get_time_range(blocks.filter(chosen))
    order_by = [desc("succeeded"), desc("block_id")]
    call_ids = (
        filter_since(calls, start_time)
        .filter(chosen)
        .select("block_id", "tx_id", "transition_id", "succeeded")
    )
    declared_counts = filter_since(transactions, start_time).selectExpr(
        "block_id", "tx_id", "block_timestamp", "transition_count as declared_count"
    )
    with staging(dense=True) as stage:
        deduplicated = deduplicate_staged(
            call_ids, ["tx_id", "transition_id"], order_by, stage
        )
        actual_counts = deduplicated.groupBy("block_id", "tx_id").agg(
            count("transition_id").alias("found_count")
        )
        return _reconcile_counts(
            declared_counts,
            actual_counts,
            _min_block_id(deduplicated),
            end_time,
            "transitions_impacted_count",
        )


AUDITS = {
    "blocks": Audit(
        examine_blocks, ("fact_blocks",), timedelta(hours=24), timedelta(hours=96)
    ),
    "transactions": Audit(
        examine_transactions,
        ("fact_blocks", "silver_transactions"),
        timedelta(hours=12),
        timedelta(hours=72),
    ),
    "transitions": Audit(
        examine_transitions,
        ("fact_blocks", "silver_transactions", "silver_transitions"),
        timedelta(hours=12),
        timedelta(hours=72),
    ),
}


def _get_time_range(blocks: DataFrame) -> tuple[datetime | None, datetime | None]:
    return tuple(blocks.agg(F.min("block_timestamp"), F.max("block_timestamp")).first())


def _min_block_id(df: DataFrame) -> Column:
    return lit(df.agg(F.min("block_id")).first()[0]).cast("bigint")


def _reconcile_counts(
    declared_counts: DataFrame,
    actual_counts: DataFrame,
    min_block: Column,
    end_time: datetime | None,
    total_column: str,
) -> AuditResult:
    """Compare declared and actual counts from `min_block`, the lowest block with data, through `end_time`."""
    in_range = declared_counts.filter(
        col("block_timestamp") <= timestamp(end_time)
    ).filter(col("block_id") >= min_block)
    join_keys = [name for name in actual_counts.columns if name != "found_count"]
    joined = in_range.join(actual_counts, join_keys, "left").fillna({"found_count": 0})
    differences = joined.selectExpr("*", "found_count - declared_count as difference")
    failures = materialize(differences.filter("difference != 0"))
    failure_metrics = {
        "blocks_impacted_count": failures.agg(count("*")).scalar(),
        "min_impacted_block": failures.agg(F.min("block_id")).scalar(),
        total_column: failures.agg(
            coalesce(F.sum(F.abs("difference")), lit(0))
        ).scalar(),
    }
    return AuditResult(
        in_range.selectExpr(*_MIN_MAX_EXPRS, "count(*) as blocks_tested").withColumns(
            failure_metrics
        ),
        failures,
    )


def with_failure_lists(history: DataFrame, failures: DataFrame) -> DataFrame:
    """Add each run's `blocks_impacted`, and any gaps as `failure_details`, to the history as comma-separated strings.

    For reporting only: the strings grow with the number of impacted heights, so the audit itself never builds them.
    """
    if "prev_block_id" not in failures.columns:
        return _with_concatenated_list(
            history, "blocks_impacted", failures, "block_id", col("block_id")
        )
    missing_heights = expand_range(
        failures, col("prev_block_id") + 1, col("block_id") - 1, "height"
    )
    history = _with_concatenated_list(
        history, "blocks_impacted", missing_heights, "height", col("height")
    )
    return _with_concatenated_list(
        history,
        "failure_details",
        failures,
        "block_id",
        concat_ws("-", "prev_block_id", "block_id"),
    )


def _with_concatenated_list(
    history: DataFrame,
    output_column: str,
    df: DataFrame,
    height_column: str,
    value: Column,
) -> DataFrame:
    """Add a column with each run's values as a comma-separated string, ordered by block height.

    Values are sorted and concatenated in bounded chunks, so the final task only has to concatenate the chunks.
    """
    sorted_concat = array_join(
        sort_array(collect_list(struct("place", output_column)))[output_column], ","
    ).alias(output_column)
    items = df.select(
        "test_timestamp",
        col(height_column).alias("place"),
        value.cast("string").alias(output_column),
    )
    chunks = items.groupBy(
        "test_timestamp", expr(f"place div {HEIGHTS_PER_CHUNK}").alias("piece")
    ).agg(sorted_concat)
    lists_by_run = (
        chunks.withColumnRenamed("piece", "place")
        .groupBy("test_timestamp")
        .agg(sorted_concat)
    )
    return history.join(lists_by_run, "test_timestamp", "left").fillna(
        {output_column: ""}
    )


def tracked_findings(history: DataFrame, failures: DataFrame) -> DataFrame:
    """Summarize each distinct failure across audit runs: first and last seen, latest counts and open status."""
    if "prev_block_id" in failures.columns:
        detail_exprs = (
            "prev_block_id + 1",
            "block_id - 1",
            "block_id - prev_block_id - 1",
            "0L",
        )
    else:
        detail_exprs = ("block_id", "block_id", "bigint(declared_count)", "found_count")
    tx_id_expr = "tx_id" if "tx_id" in failures.columns else "string(null)"
    occurrences = failures.selectExpr(
        "test_name", "test_timestamp", tx_id_expr, *detail_exprs
    ).toDF(
        "test_name",
        "seen",
        "tx_id",
        "first_block",
        "last_block",
        "expected_count",
        "found_count",
    )
    findings = occurrences.groupBy(
        "test_name", "first_block", "last_block", "tx_id"
    ).agg(
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        count("*").cast("int").alias("run_count"),
        *(
            max_by(name, "seen").alias(name)
            for name in ("expected_count", "found_count")
        ),
    )
    return findings.withColumn(
        "is_open", col("last_seen") == history.agg(F.max("test_timestamp")).scalar()
    )
