"""Train the demand model that all series share, keep it, and measure it on each series' last days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import modeling
from shelfcast.operators.features import ROW_KEYS
from shelfcast.operators.global_model import DemandModel, fit_demand_model, predict_demand


def run_global_model(split: DataFrame, folder: str) -> DataFrame:
    """Train on the rows of ``split`` that are not held out and predict all of them.

    ``folder``, which must be new, gets the model (``model``, for :meth:`DemandModel.load`), the predictions and the
    holdout errors of each series (``metrics``). Returns the predictions.
    """
    spark = split.sparkSession
    split.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(split.schema).parquet(f"{folder}/rows")
    fit_demand_model(rows.where("not is_holdout")).save(f"{folder}/model")
    predicted = predict_demand(rows, DemandModel.load(spark, f"{folder}/model"))
    predicted = predicted.select(*ROW_KEYS, "is_holdout", F.col("units").alias("actual"), "predicted")
    predicted.write.parquet(f"{folder}/predictions")
    predicted = spark.read.schema(predicted.schema).parquet(f"{folder}/predictions")
    modeling.holdout_metrics(predicted.where("is_holdout")).write.parquet(f"{folder}/metrics")
    return predicted
