"""Reconciliation checks across tables and within a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def transaction_count_gaps(
    blocks: DataFrame, transactions: DataFrame, include_missing: bool = False
) -> DataFrame:
    """Return blocks whose declared `tx_count` differs from their row count in the transaction fact table.

    Blocks with no transaction rows are left to the completeness audit, unless `include_missing` is set.
    """
    actual_counts = transactions.groupBy("block_id").agg(
        count("*").alias("model_tx_count")
    )
    counts = blocks.select("block_id", "tx_count").join(
        actual_counts, "block_id", "left" if include_missing else "inner"
    )
    return counts.fillna({"model_tx_count": 0}).filter("tx_count != model_tx_count")


def broken_hash_links(blocks: DataFrame) -> DataFrame:
    """Return blocks whose `previous_hash` does not match the parent block's hash; a null on either side fails.

    Each block is exploded into rows keyed by its own height and the next, so the table is scanned only once.
    """
    exploded = blocks.selectExpr(
        """inline(array(
            struct(block_id, struct(block_timestamp, previous_hash) as child, null as parent),
            struct(try_add(block_id, 1) as block_id, null as child, struct(block_hash) as parent)))"""
    )
    pairs = exploded.groupBy("block_id").agg(
        F.max("child").alias("child"), F.max("parent").alias("parent")
    )
    complete_pairs = pairs.filter("child is not null and parent is not null")
    return complete_pairs.filter(
        "(child.previous_hash = parent.block_hash) is not true"
    ).selectExpr(
        "block_id",
        "child.block_timestamp",
        "child.previous_hash",
        "parent.block_hash as parent_hash",
    )
