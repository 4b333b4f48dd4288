"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from ledgerlake.operators.periods import with_block_date

# 2^15 HyperLogLog registers: at most 32 KB per date, and a standard error of about 0.6%.
SKETCH_PRECISION = 15
# The quantile rank error is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000
FEE_QUANTILES = {"fee_p50": 0.5, "fee_p90": 0.9, "fee_p99": 0.99}


def daily_address_sketches(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per date of fee payer, sender and receiver addresses."""
    payers = with_block_date(transactions).selectExpr(
        "block_date", "fee_payer as address"
    )
    parties = with_block_date(transfers).selectExpr(
        "block_date", "explode(array(sender, receiver)) as address"
    )
    active = payers.unionByName(parties).filter("address is not null")
    return active.groupBy("block_date").agg(
        hll_sketch_agg("address", SKETCH_PRECISION).alias("sketch")
    )


def active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct addresses. Window input is one small row per date."""

    def estimate_distinct(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("block_date")).rangeBetween(start_offset, 0)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketches.select(
        "block_date",
        hll_sketch_estimate("sketch").alias("active_day"),
        estimate_distinct(-6).alias("active_week"),
        estimate_distinct(Window.unboundedPreceding).alias("active_total"),
    )


def fee_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate fee quantiles per day and transaction type. Values are observed fees, not interpolated."""
    paid_transactions = with_block_date(transactions).filter(
        "fee > 0 and tx_type is not null"
    )
    daily = paid_transactions.groupBy("block_date", "tx_type").agg(
        count("*").alias("transaction_count"),
        percentile_approx("fee", list(FEE_QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "fees"
        ),
    )
    return daily.withColumns(
        {name: get("fees", index) for index, name in enumerate(FEE_QUANTILES)}
    ).drop("fees")
