"""The forecasting run from every source of demand, its CSV results, its backtest, and the views it can read."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of_duck, rows_of_spark
from helpers import raw_frame, series
from shelfcast.operators import demand
from shelfcast.plans import jobs, views
from shelfcast.session import warehouse_dir
from shelfcast.sources.sales import load_sales

QUICK = dict(n_trees=10)


def _feed(days=100):
    draw = np.random.default_rng(1)
    rows = []
    for store, product in (("S1", "P1"), ("S1", "P2"), ("S2", "P1")):
        rows += series("2024-01-01", draw.integers(1, 50, days).tolist(), store=store, product=product, name=f"{product}, the \"best\" ", category=None)
    return rows


def _rows(df):
    return sorted(map(str, df.collect()))


def test_views_show_the_reloaded_table_without_a_one_task_rank(spark):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    sql = {"vw_daily_demand": jobs.DAILY_DEMAND_SQL, "vw_weekly_demand": jobs.WEEKLY_DEMAND_SQL,
           "vw_product_velocity_30d": jobs.PRODUCT_VELOCITY_SQL, "vw_demand_anomalies": jobs.DEMAND_ANOMALIES_SQL}
    load_sales(spark, raw_frame(spark, _feed(5)), warehouse_dir(spark), "view_values")
    views.publish_demand_views(spark, "view_values")
    assert spark.table("view_values.vw_product_velocity_30d").count() == 2
    load_sales(spark, raw, warehouse_dir(spark), "view_values")
    con = duck(data_dir("odd"))
    key = lambda row: str([f"{v:.6f}" if isinstance(v, float) else v for v in row])
    for name, statement in sql.items():
        assert sorted(map(key, rows_of_spark(spark.table(f"view_values.{name}")))) == sorted(map(key, rows_of_duck(con, statement))), name
    plan = spark.table("view_values.vw_product_velocity_30d")._jdf.queryExecution().executedPlan().toString()
    # The only window over everything sums one row for each range.
    assert [line for line in plan.splitlines() if "rank(" in line and "Window" in line and "range_no" not in line] == []
