"""Linear regression model of transaction fees: a base fee plus a learned cost per call."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    exp,
    expr,
    flatten,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
)

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.joins import join_dimension
from ledgerlake.sources.scratch import staged

# Hash buckets per distinct term, to keep collisions rare. The total is capped at `MAX_SLOTS`.
SLOTS_PER_TERM = 32
MAX_SLOTS = 1 << 22
# Candidate terms for the call count feature. They contain no slash, so none matches a program or function term.
_CALL_COUNT_TERMS = tuple(f"call{number}" for number in range(16))
# Loss is linear above this multiple of the median error, so that a few very large tips don't inflate the coefficients.
HUBER_THRESHOLD = 2.0
REWEIGHTING_ITERATIONS = 3
# L2 regularization strength, relative to the median fee. Shrinks the coefficients of rare terms towards zero.
RIDGE_PENALTY = 1e-4


def build_transaction_features(
    transactions: DataFrame, transitions: DataFrame, train_before: datetime
) -> DataFrame:
    """Return fee-paying executions with the `terms` derived from their calls and an `is_training` flag."""
    executions = transactions.filter(
        "tx_type = 'execute' and fee > 0 and block_timestamp is not null"
    )
    call_terms = expr(
        "array_compact(array(program_id || '/', '/' || function, program_id || '/' || function))"
    )
    # Group by block as well, so each collected list is bounded by the size of one block document.
    calls = transitions.groupBy("tx_id", "block_id").agg(
        flatten(collect_list(call_terms)).alias("terms")
    )
    return executions.join(calls, ["tx_id", "block_id"], "left").select(
        "tx_id",
        "fee",
        "transition_count",
        expr("coalesce(terms, array()) as terms"),
        (col("block_timestamp") < timestamp(train_before)).alias("is_training"),
    )


def fit(executions: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression with Huber loss on the training split's fees, or return None if the split is empty.

    Uses iteratively reweighted least squares (IRLS). Initial residuals are relative to the median fee of
    transactions with identical calls, so a rare, expensive program isn't mistaken for an outlier tip.
    """
    train_df = executions.filter("is_training")
    if train_df.isEmpty():
        return None
    feature_stages = _build_feature_stages(train_df)
    initial_predictions = train_df.groupBy("terms").agg(
        _bucketed_median(col("fee")).alias("prediction")
    )
    with staged(
        join_dimension(train_df, initial_predictions, "terms", "inner")
    ) as scored:
        for _ in range(REWEIGHTING_ITERATIONS):
            error = greatest(F.abs(col("fee") - col("prediction")), col("fee") / 1000)
            median_error, median_fee = scored.agg(
                _bucketed_median(error), _bucketed_median(col("fee"))
            ).first()
            weight = least(lit(1), HUBER_THRESHOLD * median_error / error).alias(
                "weight"
            )
            regressor = LinearRegression(
                labelCol="fee",
                weightCol="weight",
                solver="l-bfgs",
                regParam=median_fee * RIDGE_PENALTY,
            )
            model = Pipeline(stages=[*feature_stages, regressor.setMaxIter(30)]).fit(
                scored.select(*train_df.columns, weight)
            )
            scored = model.transform(train_df)
    return model


def _build_feature_stages(train_df: DataFrame) -> list[Transformer]:
    """Build stages that hash `terms` counts into `features`, with `transition_count` in an unused bucket.

    Avoids `VectorAssembler`, which would add column metadata for every bucket and bloat downstream query plans.
    """
    n_terms = (
        train_df.selectExpr("explode_outer(terms) as term")
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    n_features = min(MAX_SLOTS, 1 + SLOTS_PER_TERM * n_terms)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features
    )
    nonzero_counts = (
        hashing_tf.transform(train_df)
        .agg(Summarizer.numNonZeros(col("features")))
        .first()[0]
    )
    call_count_term = min(
        _CALL_COUNT_TERMS, key=lambda term: nonzero_counts[hashing_tf.indexOf(term)]
    )
    sql = f"select *, concat(terms, array_repeat('{call_count_term}', transition_count)) as all_terms from __THIS__"
    return [SQLTransformer(statement=sql), hashing_tf.setInputCol("all_terms")]


def _bucketed_median(positive_values: Column) -> Column:
    """Approximate the median using 5% log-scale buckets. It is deterministic, and low cardinality keeps it cheap."""
    return exp(F.median(F.round(ln(positive_values) * 20)) / 20)


def estimate(model: PipelineModel | None, executions: DataFrame) -> DataFrame:
    """Return actual and predicted fees after the training period. Predictions are null if `model` is None."""
    test_df = executions.filter("not is_training")
    predicted = lit(None).cast("double")
    if model is not None:
        test_df = model.transform(test_df)
        predicted = greatest("prediction", lit(0.0))
    return test_df.select("tx_id", "fee", predicted.alias("predicted_fee"))


def evaluate(predictions: DataFrame, executions: DataFrame) -> DataFrame:
    """Compute mean absolute error for the model and for a baseline that predicts the training median."""
    median = (
        executions.filter("is_training").agg(percentile_approx("fee", 0.5)).scalar()
    )
    return predictions.withColumn("guess", median).selectExpr(
        "'mean_absolute_error' as metric",
        "count(*) as test_rows",
        "avg(abs(predicted_fee - fee)) as model_value",
        "avg(abs(guess - fee)) as baseline_value",
    )
