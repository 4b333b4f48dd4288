"""Random forest classifier that predicts each address's label type from behavioural features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    get,
    isnull,
    lit,
    md5,
    mode,
    substring,
    when,
)

# Addresses whose MD5 digest starts with one of these digits (25%) are held out for testing.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")
ROWS_PER_TASK = 20_000

# Per-address aggregates over transfers (with direction relative to the address) and prover solutions.
TRANSFER_FEATURES = {
    "transfer_count": "count(*)",
    "outgoing_share": "avg(int(is_outgoing))",
    "native_share": "avg(int(is_native))",
    "failed_share": "avg(int(not tx_succeeded))",
    "private_share": "avg(int(counterparty is null))",
    "signer_share": "avg(int(transfer_type = 'transfer_public_as_signer'))",
    "whole_coin_share": "avg(int(amount % 1 = 0))",
    "counterparty_variety": "count(distinct counterparty) / count(*)",
    "typical_size": "avg(log1p(amount))",
    "size_spread": "stddev_pop(log1p(amount))",
    "typical_size_sent": "avg(if(is_outgoing, log1p(amount), null))",
    "typical_size_received": "avg(if(is_outgoing, null, log1p(amount)))",
    "typical_hour": "avg(hour(block_timestamp))",
    "days_spanned": "datediff(to_date(max(block_timestamp)), to_date(min(block_timestamp)))",
}
SOLUTION_FEATURES = {"solution_count": "count(*)"}
FEATURES = [*TRANSFER_FEATURES, *SOLUTION_FEATURES]


def build_address_features(
    transfers: DataFrame, solutions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per sender or receiver address, with its features, `known_type` and `data_split`."""

    def aggregate_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
        agg_exprs = [expr(f"double({sql}) as {name}") for name, sql in features.items()]
        return df.filter("address is not null").groupBy("address").agg(*agg_exprs)

    transfer_legs = transfers.selectExpr(
        "*",
        "stack(2, sender, receiver, true, receiver, sender, false) as (address, counterparty, is_outgoing)",
    )
    address_features = (
        aggregate_features(transfer_legs, TRANSFER_FEATURES)
        .join(aggregate_features(solutions, SOLUTION_FEATURES), "address", "left")
        .join(
            labels.selectExpr("address", "label_type as known_type"), "address", "left"
        )
    )
    split = (
        when(isnull("known_type"), "unlabelled")
        .when(substring(md5("address"), 1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    finite_features = [
        expr(f"if({name} < double('inf'), round({name}, 6), 0) as {name}")
        for name in FEATURES
    ]
    return address_features.select(
        "address", "known_type", split.alias("data_split"), *finite_features
    )


def fit(addresses: DataFrame) -> PipelineModel | None:
    """Fit a `known_type` classifier on the training split, or return None if the split is empty."""
    train_df = addresses.filter("data_split = 'train'")
    row_count = train_df.count()
    if row_count == 0:
        return None
    # Bootstrap sampling depends on row order, so partition and sort deterministically for reproducibility.
    train_df = train_df.repartition(
        row_count // ROWS_PER_TASK + 1, "address"
    ).sortWithinPartitions("address")
    stages = [
        # The extra class added by "keep" is never predicted, but allows training on single-class data.
        StringIndexer(
            inputCol="known_type",
            outputCol="label",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=6, seed=7),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_types(model: PipelineModel | None, addresses: DataFrame) -> DataFrame:
    """Return each address's predicted type and its probability. Both are null if `model` is None."""
    predicted = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if model is not None:
        addresses = model.transform(addresses)
        predicted = get(lit(model.stages[0].labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return addresses.select(
        "address",
        "known_type",
        "data_split",
        predicted.alias("predicted_type"),
        confidence.alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the training majority class."""
    majority_class = (
        predictions.filter("data_split = 'train'")
        .agg(mode("known_type", deterministic=True))
        .scalar()
    )
    return (
        predictions.filter("data_split = 'test'")
        .withColumn("guess", majority_class)
        .selectExpr(
            "'accuracy' as metric",
            "count(*) as test_rows",
            "avg(int(predicted_type = known_type)) as model_value",
            "avg(int(guess = known_type)) as baseline_value",
        )
    )
