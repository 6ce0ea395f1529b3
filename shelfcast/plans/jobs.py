"""Runnable jobs over a data folder holding the sales feed and master tables.

Each job takes a Spark session and the folder with ``sales_raw.parquet``,
``forecast_feed.parquet``, ``store_directory.parquet`` and
``product_catalog.parquet``, and returns its result as a DataFrame. Jobs
that write tables put them in a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import SERIES_KEYS
from shelfcast.operators import (
    accuracy, conformed, demand, features, forecast_feed, lifecycle, modeling, pricing, promotions, quality,
    replenishment, reports, stockouts, store_history,
)
from shelfcast.plans import forecast_run, global_forecast, views
from shelfcast.session import new_run_dir, shuffle_partitions, warehouse_dir
from shelfcast.sources import files, jdbc, merge
from shelfcast.sources import sales as sales_src
from shelfcast.sources.master import read_product_catalog, read_store_directory
from shelfcast.sources.tables import replace_table


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_src.read_sales_raw(spark, _path(data_dir, "sales_raw"))


def loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed that the sales load accepts, in the table's types."""
    return sales_src.accepted_sales(raw_sales(spark, data_dir))


def series_partitioned_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand hash-partitioned by series.

    The feed is near daily grain, so partial aggregation saves little and a task
    that reads a large file would hold nearly all its rows as groups; placing
    rows by ``(store_id, product_id)`` first bounds that, and lets the daily
    aggregate, every series window and the model UDF reuse one shuffle.
    """
    n = shuffle_partitions(spark)
    return demand.daily_demand(loaded_sales(spark, data_dir).repartition(n, *SERIES_KEYS))


def _feed(spark, data_dir):
    return forecast_feed.read_forecast_feed(spark, _path(data_dir, "forecast_feed"))


def _current(spark, data_dir):
    return forecast_feed.current_forecast(_feed(spark, data_dir))


# Demand views -------------------------------------------------------------

def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_partitioned_daily(spark, data_dir)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_demand(loaded_sales(spark, data_dir))


def category_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.category_weekly_demand(loaded_sales(spark, data_dir))


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.recent_sales(loaded_sales(spark, data_dir))


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.product_velocity(loaded_sales(spark, data_dir))


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trailing_average(series_partitioned_daily(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_anomalies(series_partitioned_daily(spark, data_dir))


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.calendar_grid(series_partitioned_daily(spark, data_dir))


# Features -------------------------------------------------------------------

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(series_partitioned_daily(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(series_partitioned_daily(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_features(series_partitioned_daily(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.complete_rows(feature_table(spark, data_dir))


def min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.min_history(complete_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.holdout_split(min_history(spark, data_dir))


def series_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.series_attributes(series_partitioned_daily(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.series_eligibility(series_partitioned_daily(spark, data_dir))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.next_step_features(series_partitioned_daily(spark, data_dir))


def baseline_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.baseline_recursive_forecast(series_partitioned_daily(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.forecast_accuracy(holdout_split(spark, data_dir))


# Models -----------------------------------------------------------------------

def series_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.series_model_fit(series_partitioned_daily(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_predictions(series_partitioned_daily(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_metrics(holdout_predictions(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.recursive_forecast(series_partitioned_daily(spark, data_dir))


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_recommendations(recursive_forecast(spark, data_dir))


# Published forecasts and replenishment ---------------------------------------

def forecast_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_feed.forecast_backtest(_feed(spark, data_dir), loaded_sales(spark, data_dir))


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_recommendations(_current(spark, data_dir))


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.lead_time_demand(_current(spark, data_dir))


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.safety_stock(_current(spark, data_dir))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.peak_demand(_current(spark, data_dir))


def reorder_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.reorder_deadline(_current(spark, data_dir))


def reorder_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reorder_priority(reorder_recommendations(spark, data_dir))


def first_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_recommendations(reorder_recommendations(spark, data_dir))


# Reports -----------------------------------------------------------------------

def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_profile(loaded_sales(spark, data_dir))


def dataset_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_profile_approx(loaded_sales(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(loaded_sales(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(loaded_sales(spark, data_dir), forecast_accuracy(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_labels(loaded_sales(spark, data_dir), forecast_accuracy(spark, data_dir))


def store_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_options(loaded_sales(spark, data_dir))


def store_product_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_product_options(loaded_sales(spark, data_dir))


def store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_products(loaded_sales(spark, data_dir))


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_product_catalog(spark, _path(data_dir, "product_catalog"))
    return reports.product_lookup(loaded_sales(spark, data_dir), catalog)


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_filter(loaded_sales(spark, data_dir))


def series_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_actuals(loaded_sales(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_history(series_actuals(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actual_vs_forecast(recent_history(spark, data_dir), _current(spark, data_dir))


def accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.accuracy_ranking(forecast_accuracy(spark, data_dir))


# Loads, sinks and published tables ------------------------------------------

def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the typed sales table from the feed; returns the table."""
    result = sales_src.load_sales(spark, raw_sales(spark, data_dir), warehouse_dir(spark))
    return spark.table(result.table)


def demand_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales table, publish the four demand views, and count their rows."""
    sales_load(spark, data_dir)
    views.publish_demand_views(spark)
    return views.view_row_counts(spark)


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecasting run; returns the forecast table it wrote."""
    tables = forecast_run.run_demand_forecast(spark, series_partitioned_daily(spark, data_dir))
    return spark.table(tables.forecast_output)


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made from three past days, with the units sold since."""
    return forecast_run.run_recursive_backtest(spark, series_partitioned_daily(spark, data_dir))


def global_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of one model for all series, trained without each series' last 14 complete rows."""
    return global_forecast.run_global_model(holdout_split(spark, data_dir), new_run_dir(spark, "global_demand_model"))


def sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export loaded sales as chronological headed CSV; returns the data read back."""
    target = new_run_dir(spark, "sales_csv_export")
    files.csv_sink(loaded_sales(spark, data_dir), target, ["sale_date", "store_id", "product_id"])
    return files.csv_scan(spark, target, sales_src.SALES_SCHEMA)


def sales_incremental_upsert(spark: SparkSession, data_dir: str, period: str = "quarter") -> DataFrame:
    """Merge the feed load by load (one load per ``period`` of loaded_at) into a new sales table."""
    table = merge.MergedSalesTable(spark, new_run_dir(spark, "sales_incremental_upsert"))
    merge.merge_loads(table, raw_sales(spark, data_dir), period)
    return table.read()


# An in-memory database inside the driver's JVM: only that process sees it.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:shelfcast;create=true"


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str = EMBEDDED_JDBC_URL) -> DataFrame:
    """Copy daily demand into a database table and read the whole table back with a query."""
    daily = daily_demand(spark, data_dir)
    jdbc.jdbc_write(daily, url, "daily_demand")
    return jdbc.jdbc_read(
        spark, url, "SELECT * FROM daily_demand", daily.schema, partition_column="sale_date", num_partitions=shuffle_partitions(spark)
    )


# Data quality -------------------------------------------------------------------

def sales_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_src.rejected_sales(raw_sales(spark, data_dir))


def revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revenue_check(loaded_sales(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_report(raw_sales(spark, data_dir))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_conflicts(loaded_sales(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_product_catalog(spark, _path(data_dir, "product_catalog"))
    return quality.unknown_products(loaded_sales(spark, data_dir), catalog)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lag_profile(raw_sales(spark, data_dir))


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, product and day; the feed rows set aside go to the table ``conformed_set_aside``."""
    raw = raw_sales(spark, data_dir)
    set_aside = conformed.trimmed_feed(raw).where("reason is not null")
    warehouse, namespace = warehouse_dir(spark), sales_src.NAMESPACE
    sales_src.ensure_namespace(spark, warehouse, namespace)
    replace_table(set_aside, f"{namespace}.conformed_set_aside", f"{warehouse}/{namespace}.db/conformed_set_aside")
    return conformed.conformed_sales(raw, read_product_catalog(spark, _path(data_dir, "product_catalog")))


def store_directory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.store_directory_current(read_store_directory(spark, _path(data_dir, "store_directory")))


# Demand attribution ---------------------------------------------------------------

def store_directory_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day sales with the store directory version valid on each day."""
    directory = read_store_directory(spark, _path(data_dir, "store_directory"))
    return store_history.store_directory_as_of(loaded_sales(spark, data_dir), directory)


def region_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and revenue per region as the directory stood on each sale day."""
    directory = read_store_directory(spark, _path(data_dir, "store_directory"))
    return store_history.region_weekly_demand(loaded_sales(spark, data_dir), directory)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion-day units against each series' non-promotion baseline, per category."""
    return promotions.promotion_uplift(series_partitioned_daily(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's sales react to its price."""
    return pricing.price_elasticity(loaded_sales(spark, data_dir))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: stockout days and the units they likely lost against the recent level."""
    return stockouts.stockout_lost_sales(series_partitioned_daily(spark, data_dir))


def weekly_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error of published forecasts per category and week."""
    return forecast_feed.weekly_forecast_bias(_feed(spark, data_dir), loaded_sales(spark, data_dir))


def series_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-grid days of every series, marked sold, store closed, not listed or no sales."""
    directory = read_store_directory(spark, _path(data_dir, "store_directory"))
    catalog = read_product_catalog(spark, _path(data_dir, "product_catalog"))
    return lifecycle.series_lifecycle(series_partitioned_daily(spark, data_dir), directory, catalog)


# DuckDB statements of what each job returns, over the tables registered under
# their names (sales_raw, forecast_feed, store_directory, product_catalog).
SALES_LOAD_SQL = sales_src.SALES_LOAD_SQL
SALES_CSV_EXPORT_SQL = sales_src.SALES_LOAD_SQL
JDBC_ROUNDTRIP_SQL = demand.DAILY_DEMAND_SQL
SALES_INCREMENTAL_UPSERT_SQL = sales_src.with_loaded("""
SELECT DISTINCT * FROM (
  SELECT * FROM loaded
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY sale_date, store_id, product_id)
)
""")
SALES_VALIDATION_REPORT_SQL = sales_src.SALES_VALIDATION_REPORT_SQL
DAILY_DEMAND_SQL = demand.DAILY_DEMAND_SQL
WEEKLY_DEMAND_SQL = demand.WEEKLY_DEMAND_SQL
CATEGORY_WEEKLY_DEMAND_SQL = demand.CATEGORY_WEEKLY_DEMAND_SQL
RECENT_SALES_SQL = demand.RECENT_SALES_SQL
PRODUCT_VELOCITY_SQL = demand.PRODUCT_VELOCITY_SQL
TRAILING_AVERAGE_SQL = demand.TRAILING_AVERAGE_SQL
DEMAND_ANOMALIES_SQL = demand.DEMAND_ANOMALIES_SQL
CALENDAR_GRID_SQL = demand.CALENDAR_GRID_SQL
FEATURE_TABLE_SQL = features.FEATURE_TABLE_SQL
LAG_FEATURES_SQL = features.LAG_FEATURES_SQL
ROLLING_FEATURES_SQL = features.ROLLING_FEATURES_SQL
COMPLETE_ROWS_SQL = features.COMPLETE_ROWS_SQL
MIN_HISTORY_SQL = features.MIN_HISTORY_SQL
HOLDOUT_SPLIT_SQL = features.HOLDOUT_SPLIT_SQL
SERIES_ATTRIBUTES_SQL = features.SERIES_ATTRIBUTES_SQL
SERIES_ELIGIBILITY_SQL = features.SERIES_ELIGIBILITY_SQL
NEXT_STEP_FEATURES_SQL = features.NEXT_STEP_FEATURES_SQL
BASELINE_RECURSIVE_FORECAST_SQL = features.BASELINE_RECURSIVE_FORECAST_SQL
FORECAST_ACCURACY_SQL = accuracy.FORECAST_ACCURACY_SQL
FORECAST_FEED_MERGE_SQL = forecast_feed.FORECAST_FEED_MERGE_SQL
FORECAST_BACKTEST_SQL = forecast_feed.FORECAST_BACKTEST_SQL
DATASET_PROFILE_SQL = reports.DATASET_PROFILE_SQL
CATEGORY_REVENUE_SQL = reports.CATEGORY_REVENUE_SQL
STORE_OPTIONS_SQL = reports.STORE_OPTIONS_SQL
STORE_PRODUCT_OPTIONS_SQL = reports.STORE_PRODUCT_OPTIONS_SQL
STORE_PRODUCTS_SQL = reports.STORE_PRODUCTS_SQL
PRODUCT_LOOKUP_SQL = reports.PRODUCT_LOOKUP_SQL
SERIES_FILTER_SQL = reports.SERIES_FILTER_SQL
SERIES_ACTUALS_SQL = reports.SERIES_ACTUALS_SQL
RECENT_HISTORY_SQL = reports.RECENT_HISTORY_SQL
ACTUAL_VS_FORECAST_SQL = reports.ACTUAL_VS_FORECAST_SQL
REVENUE_CHECK_SQL = quality.REVENUE_CHECK_SQL
DUPLICATE_ROW_REPORT_SQL = quality.DUPLICATE_ROW_REPORT_SQL
NAME_CONFLICTS_SQL = quality.NAME_CONFLICTS_SQL
UNKNOWN_PRODUCTS_SQL = quality.UNKNOWN_PRODUCTS_SQL
ARRIVAL_LAG_PROFILE_SQL = quality.ARRIVAL_LAG_PROFILE_SQL
STORE_DIRECTORY_CURRENT_SQL = quality.STORE_DIRECTORY_CURRENT_SQL
STORE_DIRECTORY_AS_OF_SQL = sales_src.with_loaded(store_history.STORE_DIRECTORY_AS_OF_BODY)
CONFORMED_SALES_SQL = conformed.CONFORMED_SALES_SQL
PRICE_ELASTICITY_SQL = pricing.PRICE_ELASTICITY_SQL
PROMOTION_UPLIFT_SQL = promotions.PROMOTION_UPLIFT_SQL
WEEKLY_FORECAST_BIAS_SQL = forecast_feed.WEEKLY_FORECAST_BIAS_SQL
SERIES_LIFECYCLE_SQL = lifecycle.SERIES_LIFECYCLE_SQL
STOCKOUT_LOST_SALES_SQL = stockouts.STOCKOUT_LOST_SALES_SQL
REGION_WEEKLY_DEMAND_SQL = sales_src.with_loaded(store_history.REGION_WEEKLY_DEMAND_BODY)

_CURRENT = forecast_feed.CURRENT_FORECAST_SQL
REORDER_RECOMMENDATIONS_SQL = replenishment.over_current_forecast(replenishment.RECOMMENDATIONS_SELECT_SQL, _CURRENT)
LEAD_TIME_DEMAND_SQL = replenishment.over_current_forecast(replenishment.LEAD_TIME_DEMAND_BODY, _CURRENT)
SAFETY_STOCK_SQL = replenishment.over_current_forecast(replenishment.SAFETY_STOCK_BODY, _CURRENT)
PEAK_DEMAND_SQL = replenishment.over_current_forecast(replenishment.PEAK_DEMAND_BODY, _CURRENT)
REORDER_DEADLINE_SQL = replenishment.over_current_forecast(replenishment.REORDER_DEADLINE_BODY, _CURRENT)
_RECS = replenishment.over_current_forecast(
    ", recs AS (" + replenishment.RECOMMENDATIONS_SELECT_SQL + ")", _CURRENT
)
REORDER_PRIORITY_SQL = _RECS + reports.REORDER_PRIORITY_BODY
FIRST_RECOMMENDATIONS_SQL = _RECS + reports.FIRST_RECOMMENDATIONS_BODY
_ACCURACY = sales_src.with_loaded(accuracy.FORECAST_ACCURACY_BODY)
ACCURACY_RANKING_SQL = _ACCURACY + reports.ACCURACY_RANKING_BODY
KPI_SUMMARY_SQL = _ACCURACY + reports.KPI_SUMMARY_BODY
KPI_LABELS_SQL = _ACCURACY + reports.KPI_LABELS_BODY
DEMAND_VIEWS_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("vw_daily_demand", DAILY_DEMAND_SQL),
        ("vw_weekly_demand", WEEKLY_DEMAND_SQL),
        ("vw_product_velocity_30d", PRODUCT_VELOCITY_SQL),
        ("vw_demand_anomalies", DEMAND_ANOMALIES_SQL),
    ]
)
