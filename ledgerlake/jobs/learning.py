"""ML jobs: train and save a model, score with the saved copy, and record evaluation metrics."""

from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlake.analytics import address_types, fee_estimates
from ledgerlake.runs import Run
from ledgerlake.sources.scratch import materialize
from ledgerlake.warehouse import Warehouse

REPORTS_TABLE = "model_reports"


def predict_address_types(warehouse: Warehouse, run: Run) -> DataFrame:
    """Train a classifier on the curated labels and predict a type for every address."""
    parents = map(
        warehouse.rows, ("fact_transfers", "fact_block_solutions", "dim_labels")
    )
    features = materialize(address_types.build_address_features(*parents))
    path, model = _save_and_reload_model(
        warehouse, "address_types", address_types.fit(features)
    )
    predictions = address_types.predict_types(model, features)
    _append_model_report(
        warehouse, run, "address_types", path, address_types.evaluate(predictions)
    )
    return predictions


def estimate_fees(warehouse: Warehouse, run: Run, train_before: datetime) -> DataFrame:
    """Train on executions before `train_before` and estimate fees for those at or after it."""
    parents = map(warehouse.rows, ("transaction_outcomes", "decoded_calls"))
    features = materialize(
        fee_estimates.build_transaction_features(*parents, train_before)
    )
    path, model = _save_and_reload_model(
        warehouse, "fee_estimates", fee_estimates.fit(features)
    )
    estimates = fee_estimates.estimate(model, features)
    _append_model_report(
        warehouse,
        run,
        "fee_estimates",
        path,
        fee_estimates.evaluate(estimates, features),
    )
    return estimates


def _save_and_reload_model(
    warehouse: Warehouse, name: str, model: PipelineModel | None
) -> tuple[str | None, PipelineModel | None]:
    """Save the model to a unique path so earlier models stay available, and return the path and reloaded model."""
    if model is None:
        return None, None
    path = f"{warehouse.folder}/models/{name}/{uuid4().hex}"
    model.save(path)
    return path, PipelineModel.load(path)


def _append_model_report(
    warehouse: Warehouse, run: Run, name: str, path: str | None, metrics: DataFrame
) -> None:
    report = metrics.withColumns(
        {"model_name": lit(name), "model_path": lit(path).cast("string")}
    )
    warehouse.table(REPORTS_TABLE).append(run.stamp(report), f"{run.id}/{name}")
