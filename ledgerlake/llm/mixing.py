"""Mix sources to target weights using hash-threshold sampling.

Every document has a deterministic pseudo-random hash. Each source contributes a number of full epochs plus the
documents whose hash is below a threshold. Thresholds are computed from histograms of tokens per hash bucket, refining
only the bucket where the budget is exhausted. Documents are never sorted, and the sample for a larger budget is a
superset of the sample for a smaller one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerlake.llm.frames import Stage, join_null_safe, stepwise, temp_column_name
from ledgerlake.operators.joins import union_all
from ledgerlake.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per `budget`, with its `size` and `copies` and its source's `source_size` and `target`.

    `weights` has `source` and `weight` columns. A budget is a multiple of the corpus size, allocated by weight. Each
    target is capped at `max_epochs` times the source size and the excess is redistributed. A source's total sampled
    size is within half a document of its target. `size` is a row's token count and defaults to its word count.

    A null source is treated as its own source, and sources without a positive weight get no copies. A null text or
    size counts as 0. Rows with the same `doc_id` and `text` are all counted and get equal copies, so they act as one
    document in the bound above. Existing output columns are overwritten; empty input returns an empty DataFrame.
    """
    if max_epochs < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "A mix needs at least one epoch and one budget, and no budget may be negative."
        )
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS)
    join_keys = {"source": col("source")}

    with stepwise(documents.sparkSession) as stage:
        doc_sizes = stage(
            documents.select("source", doc_hash.alias("hash"), size.alias("size"))
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        sources = stage(
            join_null_safe(source_sizes, join_keys, weights).fillna({"weight": 0.0})
        )
        targets = union_all(
            _allocate_token_targets(sources, budget, max_epochs)
            for budget in dict.fromkeys(budgets)
        )
        plan = materialize(
            _with_thresholds(targets, doc_sizes.filter("size > 0"), stage)
        )

    rule_col = temp_column_name()
    plan = plan.select(
        "source",
        "budget",
        "source_size",
        "target",
        struct("epochs", "threshold").alias(rule_col),
    )
    copies = col(rule_col)["epochs"] + (doc_hash < col(rule_col)["threshold"]).cast(
        "int"
    )
    return (
        join_null_safe(documents.withColumn("size", size), join_keys, plan)
        .withColumn("copies", copies)
        .drop(rule_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    copy_col = temp_column_name()
    return mixed.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise tokens per unit weight until uncapped sources absorb the excess."""
    cap = (max_epochs * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(level * col("weight"), cap)
    return sources.select(
        "source",
        lit(float(budget)).alias("budget"),
        "source_size",
        target.alias("target"),
    )


def _with_thresholds(
    targets: DataFrame, doc_sizes: DataFrame, stage: Stage
) -> DataFrame:
    """Add each target's number of full `epochs` and the hash `threshold` that samples the remainder."""
    targets = targets.withColumns(
        {
            "epochs": expr("int(bigint(round(target)) div greatest(source_size, 1))"),
            "remaining": expr("bigint(round(target)) % greatest(source_size, 1)"),
        }
    )
    pending = targets.selectExpr("source", "budget", "0L as parent", "remaining")
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        join_keys = {
            "source": col("source"),
            "parent": shiftright("hash", shift + BUCKET_BITS),
        }
        candidates = (
            join_null_safe(
                doc_sizes, join_keys, pending.select(*join_keys), "left_semi"
            )
            if resolved
            else doc_sizes
        )
        boundaries = stage(_find_boundary_buckets(candidates, pending, shift))
        threshold_expr = "lowest + int(2 * remaining >= size) as threshold"
        resolved.append(
            boundaries.filter("lowest = highest").selectExpr(
                "source", "budget", threshold_expr
            )
        )
        pending = boundaries.filter("lowest < highest").selectExpr(
            "source", "budget", "bucket as parent", "remaining"
        )
        if pending.isEmpty():
            break
    plan = join_null_safe(
        targets, {"source": col("source"), "budget": col("budget")}, union_all(resolved)
    )
    return plan.withColumn("threshold", expr("if(remaining = 0, 0, threshold)"))


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Find the bucket that exhausts each pending target's `remaining` tokens, and the tokens left at its start.

    Each window partition has at most 2 ** BUCKET_BITS rows, regardless of the source size.
    """
    histogram = doc_sizes.groupBy(
        "source", shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    join_keys = {"source": col("source"), "parent": shiftright("bucket", BUCKET_BITS)}
    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - col("size")
    buckets = join_null_safe(histogram, join_keys, pending, "inner").withColumn(
        "remaining", col("remaining") - preceding_size
    )
    return buckets.filter("remaining >= 0 and remaining < size")
