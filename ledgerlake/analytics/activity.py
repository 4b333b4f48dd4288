"""Daily activity metrics for fee payers, provers, validators and programs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, expr

from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.periods import with_block_date
from ledgerlake.operators.ranking import rank_descending
from ledgerlake.sources.scratch import materialize


def fee_payer_retention(transactions: DataFrame) -> DataFrame:
    """Compute daily retention of fee payers, with cohorts defined by first active date."""
    active_days = (
        with_block_date(transactions)
        .filter("fee_payer is not null")
        .select("fee_payer", "block_date")
        .distinct()
    )
    cohorts = active_days.withColumn(
        "cohort_date", F.min("block_date").over(Window.partitionBy("fee_payer"))
    )
    cohort_activity = cohorts.groupBy(
        "cohort_date", datediff("block_date", "cohort_date").alias("days_since")
    ).agg(count("*").alias("active_payers"))
    # Every cohort member is active on day 0, so the maximum active count equals the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_payers").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_payers") / col("cohort_size")
    )


def prover_rewards_daily(solutions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute daily work, rewards and rank per prover, with the project name for labelled provers."""
    daily_totals = (
        with_block_date(solutions)
        .filter("address is not null")
        .groupBy("block_date", "address")
        .agg(
            count("*").alias("solution_count"),
            count_distinct("block_id").alias("block_count"),
            expr("sum(cast(coalesce(target, 0) as decimal(38, 0))) as total_target"),
            expr("sum(coalesce(reward, 0)) as total_reward"),
        )
    )
    ranked = rank_descending(
        materialize(daily_totals), "block_date", "total_target", "work_rank"
    )
    return ranked.join(
        labels.select("address", "project_name"), "address", "left"
    ).select(
        "block_date",
        "address",
        "project_name",
        "solution_count",
        "block_count",
        "total_target",
        "total_reward",
        "work_rank",
    )


def validator_participation_daily(batches: DataFrame) -> DataFrame:
    """Compute each validator's daily batch count and the fraction of that day's consensus rounds it proposed in."""
    proposals = materialize(
        with_block_date(batches)
        .groupBy("block_date", "author", "round")
        .agg(
            count("*").alias("batches"),
            expr("sum(coalesce(array_size(transmission_ids), 0)) as transmissions"),
        )
    )
    daily_rounds = proposals.groupBy("block_date").agg(
        count_distinct("round").alias("rounds_held")
    )
    validators = (
        proposals.filter("author is not null")
        .groupBy("block_date", "author")
        .agg(
            F.sum("batches").alias("batch_count"),
            count("*").alias("round_count"),
            F.sum("transmissions").alias("transmission_count"),
        )
    )
    with_totals = join_dimension(validators, daily_rounds, "block_date", "inner")
    return with_totals.withColumn(
        "participation", col("round_count") / col("rounds_held")
    ).drop("rounds_held")


def program_usage_daily(
    transitions: DataFrame, transactions: DataFrame, programs: DataFrame
) -> DataFrame:
    """Count daily calls, failures, functions, transactions and payers per program, and add its latest edition."""
    call_counts = (
        with_block_date(transitions)
        .filter("program_id is not null")
        .groupBy("block_date", "program_id", "function", "tx_id")
        .agg(count("*").alias("calls"), count_if(~col("succeeded")).alias("failures"))
    )
    with_payers = join_dimension(
        call_counts, transactions.select("tx_id", "fee_payer"), "tx_id"
    )
    daily = with_payers.groupBy("block_date", "program_id").agg(
        F.sum("calls").alias("call_count"),
        F.sum("failures").alias("failed_calls"),
        count_distinct("function").alias("function_count"),
        count_distinct("tx_id").alias("transaction_count"),
        count_distinct("fee_payer").alias("payer_count"),
    )
    editions = programs.groupBy("program_id").agg(
        F.max("edition").alias("latest_edition")
    )
    return daily.join(editions, "program_id", "left").select(
        *daily.columns, "latest_edition"
    )
