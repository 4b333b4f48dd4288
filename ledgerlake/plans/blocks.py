"""Transformations for blocks and their nested prover solutions and consensus batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ledgerlake import chain
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.literals import to_coins
from ledgerlake.functions.times import from_epoch_seconds
from ledgerlake.operators.dedupe import greatest_by
from ledgerlake.operators.periods import with_block_date

# Only this many of a block's leading ratifications are searched for rewards.
REWARD_POSITIONS = 2

SOLUTIONS_SCHEMA = """
    solutions struct<solutions: struct<solutions: array<struct<
        target: bigint,
        partial_solution: struct<address: string, counter: string, epoch_hash: string, solution_id: string>>>>>"""

BATCHES_SCHEMA = """
    authority struct<subdag: struct<subdag: map<string, array<struct<batch_header: struct<
        batch_id: string, author: string, committee_id: string, transmission_ids: array<string>>>>>>>"""

# The delivery that ranks highest on these columns is the current one for its height.
DELIVERY_RANK = ("delivered_at", "file_name", "document")


def _reward_expr(reward_type: str) -> str:
    leading_ratifications = f"slice(content.ratifications, 1, {REWARD_POSITIONS})"
    return f"get(filter({leading_ratifications}, item -> item.type = '{reward_type}'), 0).amount as {reward_type}"


def block_versions(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one typed row per delivered block, with its raw document, delivery metadata and `extra_columns`."""
    derived_columns = {
        "metadata": expr("content.header.metadata"),
        "block_timestamp": from_epoch_seconds("content.header.metadata.timestamp"),
        "blocks_id": surrogate_key("height"),
    }
    return documents.withColumns(derived_columns).selectExpr(
        "height as block_id",
        "block_timestamp",
        "metadata.network as network_id",
        "coalesce(array_size(content.transactions), 0) as tx_count",
        "content.block_hash",
        "content.previous_hash",
        "metadata.round",
        "sort_array(map_keys(content.authority.subdag.subdag)) as rounds",
        "metadata.coinbase_target",
        "metadata.cumulative_proof_target",
        "metadata.cumulative_weight",
        _reward_expr("block_reward"),
        _reward_expr("puzzle_reward"),
        "blocks_id",
        "file_name",
        "inserted_timestamp as delivered_at",
        "payload as document",
        *extra_columns,
    )


def silver_blocks(documents: DataFrame) -> DataFrame:
    """Deduplicate blocks by height, keeping the latest delivery."""
    # These columns are derived from the document and don't affect the ranking. Listing them stops Catalyst from
    # pruning them in only some branches of a query, so that all branches share one parse and one shuffle.
    shared_columns = ["block_timestamp", "tx_count", "puzzle_reward"]
    return greatest_by(
        block_versions(documents), ["block_id"], [*DELIVERY_RANK, *shared_columns]
    )


def fact_blocks(blocks: DataFrame) -> DataFrame:
    """Build the block fact table with network names. Rewards are zero for the genesis block."""
    return blocks.selectExpr(
        "block_id",
        "block_hash",
        "block_timestamp",
        f"if(network_id = {chain.MAIN_NETWORK_ID}, '{chain.MAIN_NETWORK_NAME}', null) as network",
        "tx_count",
        "previous_hash",
        "round",
        "rounds",
        "coinbase_target",
        "cumulative_proof_target",
        "cumulative_weight",
        "if(block_id = 0, 0, block_reward) as block_reward",
        "if(block_id = 0, 0, puzzle_reward) as puzzle_reward",
        "blocks_id as fact_blocks_id",
    )


def silver_block_solutions(blocks: DataFrame) -> DataFrame:
    """Return one row per prover solution, allocating the block's puzzle reward in proportion to its target.

    The share is rounded to 6 decimal places in exact arithmetic before it is applied. Targets are summed within
    each block's solutions array to avoid a shuffle.
    """
    parsed = blocks.selectExpr(
        "block_id",
        "block_timestamp",
        "puzzle_reward",
        f"from_json(document, '{SOLUTIONS_SCHEMA}').solutions.solutions.solutions as found",
    )
    total_target = "aggregate(found, cast(0 as decimal(38, 0)), (so_far, item) -> so_far + coalesce(item.target, 0))"
    # Exploding a bare column would make Catalyst infer a filter on it, which would parse each document again.
    solutions = parsed.withColumn("total", expr(total_target)).selectExpr(
        "*", "inline(array_compact(found))"
    )

    share = "try_divide(cast(target as decimal(38, 0)), total)"
    # The decimal product holds up to 32 integer digits; fall back to floating point on overflow.
    reward = f"coalesce(double(try_multiply({share}, puzzle_reward)), double({share}) * puzzle_reward)"
    return solutions.selectExpr(
        "block_id",
        "block_timestamp",
        "puzzle_reward as block_puzzle_reward",
        "partial_solution.*",
        "target",
        f"{reward} as reward_raw",
    ).withColumn("reward", to_coins("reward_raw"))


def fact_block_solutions(solutions: DataFrame) -> DataFrame:
    """Add a surrogate key to each solution. A solution that appears in several blocks keeps a row for each."""
    return solutions.withColumn(
        "fact_block_solutions_id", surrogate_key("block_id", "solution_id")
    )


def silver_block_round_batches(blocks: DataFrame) -> DataFrame:
    """Return one row per batch proposed by a validator in a block's consensus rounds."""
    subdag = f"from_json(document, '{BATCHES_SCHEMA}').authority.subdag.subdag"
    rounds = blocks.selectExpr(
        "block_id", "block_timestamp", f"explode({subdag}) as (round, batches)"
    )
    return rounds.selectExpr(
        "block_id", "block_timestamp", "round", "inline(batches.batch_header)"
    )


def fact_block_round_batches(batches: DataFrame) -> DataFrame:
    """Add a surrogate key derived from the block and batch IDs."""
    return batches.withColumn(
        "fact_block_round_batches_id", surrogate_key("block_id", "batch_id")
    )


def max_block_by_date(blocks: DataFrame) -> DataFrame:
    """Return the maximum block height per date, excluding the latest date, which is still incomplete."""
    daily_max = (
        with_block_date(blocks)
        .groupBy("block_date")
        .agg(F.max("block_id").alias("block_id"))
    )
    # The subquery uses the whole row, so that it reuses the aggregation's shuffle instead of scanning again.
    row_struct = struct("block_date", "block_id")
    return daily_max.filter(row_struct < daily_max.agg(F.max(row_struct)).scalar())
