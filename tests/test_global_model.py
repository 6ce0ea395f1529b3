"""The demand model that all series share: what it learns, what it must not see, and how it is kept."""

from __future__ import annotations

import os

from conftest import data_dir
from pyspark.sql import functions as F

from shelfcast.operators.features import FEATURES
from shelfcast.operators.global_model import DemandModel, _products, fit_demand_model, predict_demand
from shelfcast.plans import jobs
from shelfcast.plans.global_forecast import run_global_model
from shelfcast.session import new_run_dir


def test_beats_series_means_and_holdout_rows_have_no_influence(spark):
    split = jobs.holdout_split(spark, data_dir("sf0.001")).checkpoint()
    folder = new_run_dir(spark, "test")
    found = run_global_model(split, folder)
    assert found.count() == split.count() and found.where("predicted is null or isnan(predicted)").count() == 0
    means = split.where("not is_holdout").groupBy("store_id", "product_id").agg(F.avg("units").alias("mean"))
    own, plain = found.where("not is_holdout").join(means, ["store_id", "product_id"]).agg(
        F.avg((F.col("actual") - F.col("predicted")) ** 2), F.avg((F.col("actual") - F.col("mean")) ** 2)
    ).first()
    print(f"mean squared error {own:.3f}, of series means {plain:.3f}")
    assert own < 0.9 * plain
    metrics = spark.read.parquet(f"{folder}/metrics")
    assert metrics.count() == means.count() and metrics.columns == ["store_id", "product_id", "mae", "avg_daily_units", "mae_pct"]

    changed = split.withColumn("units", F.when(F.col("is_holdout"), 1000.0).otherwise(F.col("units")))
    again = run_global_model(changed, new_run_dir(spark, "test")).withColumnRenamed("predicted", "again")
    keys = ["store_id", "product_id", "sale_date"]
    both = found.groupBy(keys).agg(F.sum("predicted").alias("p")).join(again.groupBy(keys).agg(F.sum("again").alias("a")), keys)
    assert both.where("abs(p - a) > 1e-6 * (1 + abs(p))").count() == 0


def _rows(spark, series):
    """Made-up rows: units are the store's size times the product's demand, doubled by promotions."""
    rows = [
        (f"S{s}", f"P{p}", float(s * p * (1 + promoted)), day % 7, 1 + day % 12, int(day % 7 > 4), promoted, *[float(s * p)] * 4)
        for s, p in series for day in range(30) for promoted in [int(day % 5 == 0)]
    ]
    types = ["int"] * 4 + ["double"] * 4
    return spark.createDataFrame(rows, "store_id string, product_id string, units double, " + ", ".join(map(" ".join, zip(FEATURES, types))))


def test_learns_products_and_stores_and_can_be_loaded(spark, tmp_path):
    rows = _rows(spark, [(s, p) for s in range(1, 6) for p in range(1, 6)])
    folder = os.path.join(tmp_path, "model")
    fit_demand_model(rows).save(folder)
    model = DemandModel.load(spark, folder)
    assert predict_demand(rows, model).where("abs(predicted - units) > 0.1 * units + 0.3").count() == 0
    unknown = predict_demand(_rows(spark, [(7, 2)]).replace({"S7": None, "P2": "new"}), model)
    assert unknown.count() == 30 and unknown.where("predicted is null or predicted <= 0").count() == 0


def test_sums_of_products_are_added_up_within_each_task(spark):
    rows = [("a", [1.0, 2.0], 3.0), (None, [1.0, 1.0], 1.0), ("a", [2.0, 0.0], 1.0), (None, [0.0, 3.0], 2.0)]
    found = _products(spark.createDataFrame(rows, "k string, x array<double>, y double").coalesce(1), "k").collect()
    assert {row.k: (row.sums, row.n) for row in found} == {"a": ([5, 2, 2, 4, 5, 6], 2), None: ([1, 1, 1, 10, 1, 7], 2)}
    assert len(found) == 2


def test_nothing_to_train_on(spark):
    rows = _rows(spark, [(1, 1)])
    assert {row.predicted for row in predict_demand(rows, fit_demand_model(rows.limit(0))).collect()} == {0.0}
