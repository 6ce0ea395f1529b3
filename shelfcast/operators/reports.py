"""Dashboard and report queries: KPIs, pick lists, series views and rankings.

Each panel of the demand dashboard is a function returning a DataFrame;
drawing it is the caller's business. Ordered reports carry an explicit
``position`` computed by :func:`shelfcast.operators.ordering.with_position`,
which ranks rows in a range-partitioned sort instead of one global window, so
no single task sees every row however large the report grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.functions.expressions import half_even_div, thousands
from shelfcast.operators.forecast_feed import CURRENT_FORECAST_SQL
from shelfcast.operators.ordering import with_position
from shelfcast.sources.sales import with_loaded

DEFAULT_STORE = "S0000001"
DEFAULT_PRODUCT = "P100007"
HISTORY_DAYS = 60
FIRST_ROWS = 8


def dataset_profile(sales: DataFrame) -> DataFrame:
    """Rows, and exact numbers of distinct stores and products as stored."""
    return sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
    )


def dataset_profile_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and HyperLogLog++ estimates of distinct stores, products and series.

    One pass with no distinct shuffle: each task keeps a fixed-size sketch.
    With ``rsd = 0.01`` the estimates stay well within 5% of the exact counts.
    """
    return sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("store_id", rsd).cast("double").alias("stores"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
        F.approx_count_distinct(F.struct(*SERIES_KEYS), rsd).cast("double").alias("series"),
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category and its share of all revenue (NULL is its own category)."""
    per = sales.groupBy("category").agg(F.sum("revenue_inr").alias("revenue"))
    total = per.agg(F.sum("revenue")).scalar()
    return per.withColumn("share", F.col("revenue").cast("double") / total.cast("double"))


def _kpi_parts(sales: DataFrame, accuracy: DataFrame) -> DataFrame:
    # One scalar subquery carries both accuracy figures, so the accuracy plan runs once.
    acc = accuracy.agg(
        F.struct(
            F.sum(F.round(F.col("mae_pct") * 10).cast("long")).alias("tenths"),
            F.count("mae_pct").alias("n"),
        )
    ).scalar()
    base = sales.agg(
        F.sum("revenue_inr").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
        F.count(F.when(F.col("stockout_flag"), 1)).alias("stockout_rows"),
    )
    return base.withColumn("_acc", acc).select(
        "total_revenue", "total_units", "stockout_rows",
        F.col("_acc.tenths").alias("_pct_tenths"), F.col("_acc.n").alias("_pct_n"),
    )


def kpi_summary(sales: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Total revenue and units, mean rounded forecast error, and stockout rows.

    No store or product filter applies; stockout rows are flagged rows, so two
    on one date count 2.
    """
    p = _kpi_parts(sales, accuracy)
    avg = F.when(F.col("_pct_n") > 0, F.col("_pct_tenths").cast("double") / (F.col("_pct_n") * 10))
    return p.select("total_revenue", "total_units", avg.alias("avg_mae_pct"), "stockout_rows")


def kpi_labels(sales: DataFrame, accuracy: DataFrame) -> DataFrame:
    """The headline figures as display strings, rounded half to even on exact values."""
    p = _kpi_parts(sales, accuracy)
    revenue_lakh = F.bround(F.col("total_revenue") / F.lit(100000), 1)
    mae_tenths = half_even_div("_pct_tenths", "_pct_n")
    mae_text = F.concat((mae_tenths.cast("decimal(20,0)") / 10).cast("decimal(20,1)").cast("string"), F.lit("%"))
    return p.select(
        F.concat(F.lit("₹"), revenue_lakh.cast("decimal(38,1)").cast("string"), F.lit("L")).alias("revenue_label"),
        thousands(F.bround("total_units", 0)).alias("units_label"),
        F.when(F.col("_pct_n") > 0, mae_text).alias("mae_label"),
        thousands("stockout_rows").alias("stockout_label"),
    )


def store_options(sales: DataFrame) -> DataFrame:
    """Distinct store codes in code-point order, with their position."""
    return with_position(sales.select("store_id").distinct(), [F.col("store_id")]).select("position", "store_id")


def store_product_options(sales: DataFrame, store_id: str = DEFAULT_STORE) -> DataFrame:
    """Distinct products sold in one store, in code-point order, with their position."""
    ids = sales.where(F.col("store_id") == store_id).select("product_id").distinct()
    return with_position(ids, [F.col("product_id")]).select("position", "product_id")


def store_products(sales: DataFrame, store_id: str = DEFAULT_STORE) -> DataFrame:
    """Every (product id, name) pair, from any store, of the products one store sells."""
    ids = sales.where(F.col("store_id") == store_id).select("product_id").distinct()
    pairs = sales.select("product_id", "product_name").distinct()
    return pairs.join(ids, "product_id", "left_semi")


def product_lookup(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog name and category of every product id seen in sales (NULL if unknown)."""
    ids = sales.select("product_id").distinct()
    cat = catalog.select("product_id", F.col("product_name").alias("catalog_name"), "category")
    return ids.join(cat, "product_id", "left")


def series_filter(sales: DataFrame, store_id: str = DEFAULT_STORE, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """All rows of one store and product, matched exactly."""
    return sales.where((F.col("store_id") == store_id) & (F.col("product_id") == product_id))


def series_actuals(sales: DataFrame, store_id: str = DEFAULT_STORE, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """Units per day of one series, across all its names and categories."""
    return series_filter(sales, store_id, product_id).groupBy("sale_date").agg(F.sum("units_sold").alias("units"))


def recent_history(actuals: DataFrame, n: int = HISTORY_DAYS) -> DataFrame:
    """The ``n`` latest observed days of a series' actuals (a top-n, not a window)."""
    return actuals.orderBy(F.col("sale_date").desc()).limit(n)


def actual_vs_forecast(history: DataFrame, forecast: DataFrame,
                       store_id: str = DEFAULT_STORE, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """Recent actuals stacked with the series' current forecast, tagged for a chart."""
    actual = history.select(
        F.col("sale_date").alias("day"), F.col("units").cast("double").alias("units"), F.lit("Actual").alias("type")
    )
    fc = forecast.where((F.col("store_id") == store_id) & (F.col("product_id") == product_id)).select(
        F.col("forecast_date").alias("day"), F.col("forecast_units").alias("units"), F.lit("Forecast").alias("type")
    )
    return actual.unionByName(fc)


def accuracy_ranking(metrics: DataFrame) -> DataFrame:
    """Series by error, best first; ties by store and product."""
    order = [F.col("mae_pct").asc_nulls_last(), F.col("store_id"), F.col("product_id")]
    return with_position(metrics, order).select(
        "position", *SERIES_KEYS, "mae", "avg_daily_units", "mae_pct"
    )


RECOMMENDATION_COLUMNS = [
    "store_id", "product_id", "product_name", "category", "avg_forecast_daily_units",
    "recommended_reorder_qty", "peak_demand_date", "peak_demand_units", "action",
]


def reorder_priority(recommendations: DataFrame) -> DataFrame:
    """Recommendations by quantity, largest first; ties by store and product."""
    order = [F.col("recommended_reorder_qty").desc_nulls_last(), F.col("store_id"), F.col("product_id")]
    return with_position(recommendations, order).select("position", *RECOMMENDATION_COLUMNS)


def first_recommendations(recommendations: DataFrame, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` recommendations in store and product order."""
    top = recommendations.orderBy(*SERIES_KEYS).limit(n)
    pos = F.row_number().over(Window.orderBy(*SERIES_KEYS)).cast("int")
    return top.select(pos.alias("position"), *RECOMMENDATION_COLUMNS)


# DuckDB statements over the tables registered under their names.
DATASET_PROFILE_SQL = with_loaded(
    "SELECT COUNT(*) AS rows, COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT product_id) AS products FROM loaded"
)

CATEGORY_REVENUE_SQL = with_loaded("""
SELECT category, CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(revenue_inr) AS DOUBLE) / CAST((SELECT SUM(revenue_inr) FROM loaded) AS DOUBLE) AS share
FROM loaded GROUP BY category
""")

STORE_OPTIONS_SQL = with_loaded("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY store_id) AS INT) AS position, store_id
FROM (SELECT DISTINCT store_id FROM loaded)
""")

STORE_PRODUCT_OPTIONS_SQL = with_loaded("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS INT) AS position, product_id
FROM (SELECT DISTINCT product_id FROM loaded WHERE store_id = 'S0000001')
""")

STORE_PRODUCTS_SQL = with_loaded("""
SELECT DISTINCT product_id, product_name FROM loaded
WHERE product_id IN (SELECT product_id FROM loaded WHERE store_id = 'S0000001')
""")

PRODUCT_LOOKUP_SQL = with_loaded("""
SELECT s.product_id, c.product_name AS catalog_name, c.category
FROM (SELECT DISTINCT product_id FROM loaded) s LEFT JOIN product_catalog c ON s.product_id = c.product_id
""")

SERIES_FILTER_SQL = with_loaded("SELECT * FROM loaded WHERE store_id = 'S0000001' AND product_id = 'P100007'")

SERIES_ACTUALS_BODY = """
, actuals AS (
  SELECT sale_date, CAST(SUM(units_sold) AS DECIMAL(20,2)) AS units
  FROM loaded WHERE store_id = 'S0000001' AND product_id = 'P100007' GROUP BY sale_date
)
"""
SERIES_ACTUALS_SQL = with_loaded(SERIES_ACTUALS_BODY + "SELECT * FROM actuals")
RECENT_HISTORY_SQL = with_loaded(SERIES_ACTUALS_BODY + "SELECT * FROM actuals ORDER BY sale_date DESC LIMIT 60")

# Bodies over a recommendations relation named ``recs``.
REORDER_PRIORITY_BODY = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY recommended_reorder_qty DESC, store_id, product_id) AS INT) AS position, *
FROM recs
"""

FIRST_RECOMMENDATIONS_BODY = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY store_id, product_id) AS INT) AS position, *
FROM (SELECT * FROM recs ORDER BY store_id, product_id LIMIT 8)
"""

# Bodies over an accuracy relation named ``accuracy``.
ACCURACY_RANKING_BODY = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mae_pct ASC NULLS LAST, store_id, product_id) AS INT) AS position,
       store_id, product_id, mae, avg_daily_units, mae_pct
FROM accuracy
"""

KPI_PARTS_BODY = """
, kpi AS (
  SELECT CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS total_revenue,
         CAST(SUM(units_sold) AS DECIMAL(20,2)) AS total_units,
         COUNT(*) FILTER (WHERE stockout_flag) AS stockout_rows,
         (SELECT SUM(CAST(round(mae_pct * 10) AS HUGEINT)) FROM accuracy) AS pct_tenths,
         (SELECT COUNT(mae_pct) FROM accuracy) AS pct_n
  FROM loaded
)
"""

KPI_SUMMARY_BODY = KPI_PARTS_BODY + """
SELECT total_revenue, total_units,
       CASE WHEN pct_n > 0 THEN CAST(pct_tenths AS DOUBLE) / (pct_n * 10) END AS avg_mae_pct,
       stockout_rows
FROM kpi
"""

KPI_LABELS_BODY = KPI_PARTS_BODY + """
SELECT '₹' || CAST(round_even(total_revenue * 0.00001, 1) AS VARCHAR) || 'L' AS revenue_label,
       format('{:,}', CAST(round_even(total_units, 0) AS HUGEINT)) AS units_label,
       CASE WHEN pct_n > 0 THEN format('{:.1f}%', CAST(
         (floor(pct_tenths / pct_n) + CASE WHEN 2 * (pct_tenths - floor(pct_tenths / pct_n) * pct_n) > pct_n THEN 1
          WHEN 2 * (pct_tenths - floor(pct_tenths / pct_n) * pct_n) = pct_n AND floor(pct_tenths / pct_n) % 2 = 1
          THEN 1 ELSE 0 END) AS DOUBLE) / 10) END AS mae_label,
       format('{:,}', stockout_rows) AS stockout_label
FROM kpi
"""

ACTUAL_VS_FORECAST_SQL = with_loaded(SERIES_ACTUALS_BODY + """
, fc AS ({current})
SELECT * FROM (SELECT sale_date AS day, CAST(units AS DOUBLE) AS units, 'Actual' AS type
               FROM actuals ORDER BY sale_date DESC LIMIT 60)
UNION ALL
SELECT forecast_date AS day, forecast_units AS units, 'Forecast' AS type
FROM fc WHERE store_id = 'S0000001' AND product_id = 'P100007'
""".replace("{current}", CURRENT_FORECAST_SQL))
