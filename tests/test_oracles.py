"""Each job against its DuckDB statement over the same tables, at sf0.01 and on odd rows.

The odd tables repeat rows and keys and carry NULLs in every nullable column.
"""

from __future__ import annotations

import pytest

from shelfcast.plans import jobs

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

ORACLES = {
    "sales_load": (jobs.sales_load, jobs.SALES_LOAD_SQL),
    "sales_validation_report": (jobs.sales_validation_report, jobs.SALES_VALIDATION_REPORT_SQL),
    "daily_demand": (jobs.daily_demand, jobs.DAILY_DEMAND_SQL),
    "weekly_demand": (jobs.weekly_demand, jobs.WEEKLY_DEMAND_SQL),
    "category_weekly_demand": (jobs.category_weekly_demand, jobs.CATEGORY_WEEKLY_DEMAND_SQL),
    "recent_sales": (jobs.recent_sales, jobs.RECENT_SALES_SQL),
    "product_velocity": (jobs.product_velocity, jobs.PRODUCT_VELOCITY_SQL),
    "trailing_average": (jobs.trailing_average, jobs.TRAILING_AVERAGE_SQL),
    "demand_anomalies": (jobs.demand_anomalies, jobs.DEMAND_ANOMALIES_SQL),
    "calendar_grid": (jobs.calendar_grid, jobs.CALENDAR_GRID_SQL),
    "feature_table": (jobs.feature_table, jobs.FEATURE_TABLE_SQL),
    "lag_features": (jobs.lag_features, jobs.LAG_FEATURES_SQL),
    "rolling_features": (jobs.rolling_features, jobs.ROLLING_FEATURES_SQL),
    "complete_rows": (jobs.complete_rows, jobs.COMPLETE_ROWS_SQL),
    "min_history": (jobs.min_history, jobs.MIN_HISTORY_SQL),
    "holdout_split": (jobs.holdout_split, jobs.HOLDOUT_SPLIT_SQL),
    "series_attributes": (jobs.series_attributes, jobs.SERIES_ATTRIBUTES_SQL),
    "series_eligibility": (jobs.series_eligibility, jobs.SERIES_ELIGIBILITY_SQL),
    "next_step_features": (jobs.next_step_features, jobs.NEXT_STEP_FEATURES_SQL),
    "baseline_recursive_forecast": (jobs.baseline_recursive_forecast, jobs.BASELINE_RECURSIVE_FORECAST_SQL),
    "forecast_accuracy": (jobs.forecast_accuracy, jobs.FORECAST_ACCURACY_SQL),
    "forecast_feed_merge": (jobs.forecast_feed_merge, jobs.FORECAST_FEED_MERGE_SQL),
    "forecast_backtest": (jobs.forecast_backtest, jobs.FORECAST_BACKTEST_SQL),
    "dataset_profile": (jobs.dataset_profile, jobs.DATASET_PROFILE_SQL),
    "category_revenue": (jobs.category_revenue, jobs.CATEGORY_REVENUE_SQL),
    "store_options": (jobs.store_options, jobs.STORE_OPTIONS_SQL),
    "store_product_options": (jobs.store_product_options, jobs.STORE_PRODUCT_OPTIONS_SQL),
    "store_products": (jobs.store_products, jobs.STORE_PRODUCTS_SQL),
    "product_lookup": (jobs.product_lookup, jobs.PRODUCT_LOOKUP_SQL),
    "series_filter": (jobs.series_filter, jobs.SERIES_FILTER_SQL),
    "series_actuals": (jobs.series_actuals, jobs.SERIES_ACTUALS_SQL),
    "recent_history": (jobs.recent_history, jobs.RECENT_HISTORY_SQL),
    "actual_vs_forecast": (jobs.actual_vs_forecast, jobs.ACTUAL_VS_FORECAST_SQL),
    "revenue_check": (jobs.revenue_check, jobs.REVENUE_CHECK_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, jobs.DUPLICATE_ROW_REPORT_SQL),
    "name_conflicts": (jobs.name_conflicts, jobs.NAME_CONFLICTS_SQL),
    "unknown_products": (jobs.unknown_products, jobs.UNKNOWN_PRODUCTS_SQL),
    "arrival_lag_profile": (jobs.arrival_lag_profile, jobs.ARRIVAL_LAG_PROFILE_SQL),
    "store_directory_current": (jobs.store_directory_current, jobs.STORE_DIRECTORY_CURRENT_SQL),
    "reorder_recommendations": (jobs.reorder_recommendations, jobs.REORDER_RECOMMENDATIONS_SQL),
    "lead_time_demand": (jobs.lead_time_demand, jobs.LEAD_TIME_DEMAND_SQL),
    "safety_stock": (jobs.safety_stock, jobs.SAFETY_STOCK_SQL),
    "peak_demand": (jobs.peak_demand, jobs.PEAK_DEMAND_SQL),
    "reorder_deadline": (jobs.reorder_deadline, jobs.REORDER_DEADLINE_SQL),
    "reorder_priority": (jobs.reorder_priority, jobs.REORDER_PRIORITY_SQL),
    "first_recommendations": (jobs.first_recommendations, jobs.FIRST_RECOMMENDATIONS_SQL),
    "accuracy_ranking": (jobs.accuracy_ranking, jobs.ACCURACY_RANKING_SQL),
    "kpi_summary": (jobs.kpi_summary, jobs.KPI_SUMMARY_SQL),
    "kpi_labels": (jobs.kpi_labels, jobs.KPI_LABELS_SQL),
    "sales_csv_export": (jobs.sales_csv_export, jobs.SALES_CSV_EXPORT_SQL),
    "jdbc_roundtrip": (jobs.jdbc_roundtrip, jobs.JDBC_ROUNDTRIP_SQL),
    "demand_views_publish": (jobs.demand_views_publish, jobs.DEMAND_VIEWS_PUBLISH_SQL),
    "sales_incremental_upsert": (jobs.sales_incremental_upsert, jobs.SALES_INCREMENTAL_UPSERT_SQL),
    "store_directory_as_of": (jobs.store_directory_as_of, jobs.STORE_DIRECTORY_AS_OF_SQL),
    "conformed_sales": (jobs.conformed_sales, jobs.CONFORMED_SALES_SQL),
    "price_elasticity": (jobs.price_elasticity, jobs.PRICE_ELASTICITY_SQL),
    "promotion_uplift": (jobs.promotion_uplift, jobs.PROMOTION_UPLIFT_SQL),
    "weekly_forecast_bias": (jobs.weekly_forecast_bias, jobs.WEEKLY_FORECAST_BIAS_SQL),
    "series_lifecycle": (jobs.series_lifecycle, jobs.SERIES_LIFECYCLE_SQL),
    "stockout_lost_sales": (jobs.stockout_lost_sales, jobs.STOCKOUT_LOST_SALES_SQL),
    "region_weekly_demand": (jobs.region_weekly_demand, jobs.REGION_WEEKLY_DEMAND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    job, sql = ORACLES[name]
    got = job(spark, folder)
    con = duck(folder)
    want_rel = con.execute(sql)
    want_cols = [d[0] for d in want_rel.description]
    assert got.columns == want_cols, f"{got.columns} != {want_cols}"
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, sql), got.columns)
