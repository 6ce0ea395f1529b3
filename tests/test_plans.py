"""Physical plans: filters reach the scan, the series pipeline shuffles once, Python only trains."""

from __future__ import annotations

from conftest import data_dir
from shelfcast.plans import jobs, views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_is_pushed_to_the_scan(spark):
    plan = _plan(jobs.series_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(store_id), IsNotNull(product_id), EqualTo(store_id,S0000001)" in plan


def test_daily_demand_places_rows_by_series_before_summing_them(spark):
    plan = _plan(jobs.daily_demand(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_daily_view_places_rows_by_series_before_summing_them(spark):
    jobs.sales_load(spark, data_dir("sf0.001"))
    views.publish_demand_views(spark)
    plan = _plan(spark.table("vw_daily_demand").where("sale_date > '2024-06-01'"))
    assert plan.count("Exchange") == 1
    below = plan[plan.index("Exchange"):]
    assert "Aggregate" not in below and "GreaterThan(sale_date,2024-06-01)" in below
    assert _plan(spark.table("vw_demand_anomalies")).count("Exchange") == 1


def test_no_python_outside_the_model_step(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.demand_anomalies, jobs.feature_table, jobs.reorder_recommendations, jobs.kpi_labels,
                jobs.baseline_recursive_forecast, jobs.forecast_backtest):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_as_of_lookup_pairs_no_rows(spark):
    plan = _plan(jobs.store_directory_as_of(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "CartesianProduct" not in plan
    # Sales reach the per-store window only as store-day aggregates.
    assert plan.index("Window") < plan.index("HashAggregate")


def test_positions_shuffle_only_row_counts_once_rows_are_ranged(spark):
    # Rows are stored in their range partitions by a checkpoint, from which this plan goes on.
    lines = _plan(jobs.store_options(spark, data_dir("sf0.001"))).splitlines()
    dealt = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert dealt and all("partial_count" in below for below in dealt)


def test_approximate_profile_is_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = jobs.dataset_profile(spark, folder).first()
    approx = jobs.dataset_profile_approx(spark, folder).first()
    series_n = jobs.loaded_sales(spark, folder).select("store_id", "product_id").distinct().count()
    assert approx.rows == exact.rows
    for got, want in ((approx.stores, exact.stores), (approx.products, exact.products), (approx.series, series_n)):
        assert abs(got - want) <= 0.05 * want


def test_promotion_uplift_reuses_the_series_partitioning(spark):
    plan = _plan(jobs.promotion_uplift(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(store_id") == 1
    assert "Exchange hashpartitioning(category" in plan


def test_series_lifecycle_builds_the_calendar_grid_once(spark):
    plan = _plan(jobs.series_lifecycle(spark, data_dir("sf0.001")))
    assert plan.count("lead(sale_date") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
