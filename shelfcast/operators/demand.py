"""Demand views over loaded sales: daily, weekly, recent, velocity, anomalies.

All are built-in aggregates and windows, so Catalyst plans partial
aggregation before each shuffle and keeps the work in generated code.

A series is one ``(store_id, product_id)``. Product name and category are
grouping columns of the daily view but not series keys: one product under two
names on one day gives two daily rows, ordered within the series by name and
then category (NULLs first). Windows over a series count rows, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.functions.expressions import week_start
from shelfcast.operators.ordering import with_position
from shelfcast.sources.sales import with_loaded

DAILY_KEYS = ["sale_date", "store_id", "product_id", "product_name", "category"]


def series_order() -> list:
    """Order of the rows of one series: date, then name and category, NULLs first."""
    return [
        F.col("sale_date").asc(),
        F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy(*series_order())


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units, revenue and promotion/stockout flags per day, series, name and category.

    Sums ignore NULLs and are NULL only when every input is; a flag is 1 if any
    row's flag is true, 0 if some are false and none true, NULL if all are NULL.
    """
    return sales.groupBy(*DAILY_KEYS).agg(
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue_inr").alias("total_revenue"),
        F.max(F.col("on_promotion").cast("int")).alias("had_promotion"),
        F.max(F.col("stockout_flag").cast("int")).alias("had_stockout"),
    )


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Units and revenue per series, name, category and Monday-start week."""
    return (
        sales.withColumn("week_start", week_start("sale_date"))
        .groupBy("store_id", "product_id", "product_name", "category", "week_start")
        .agg(
            F.sum("units_sold").alias("weekly_units"),
            F.sum("revenue_inr").alias("weekly_revenue"),
        )
    )


def category_weekly_demand(sales: DataFrame) -> DataFrame:
    """Units, revenue and number of selling stores per category and week."""
    return (
        sales.withColumn("week_start", week_start("sale_date"))
        .groupBy("category", "week_start")
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum("revenue_inr").alias("revenue"),
            F.count_distinct("store_id").alias("stores"),
        )
    )


def recent_sales(sales: DataFrame, days: int = 30) -> DataFrame:
    """Rows dated on or after the table's latest sale date minus ``days``.

    The bound is inclusive and anchored on the data, not on today, so 30 days
    means 31 dates. The latest date is an uncorrelated scalar subquery that
    Spark evaluates once and also uses to filter the scan.
    """
    latest = sales.select(F.max("sale_date")).scalar()
    return sales.where(F.col("sale_date") >= F.date_sub(latest, days))


def product_velocity(sales: DataFrame, days: int = 30) -> DataFrame:
    """Products ranked by recent units across all stores (ties share a rank and leave a gap).

    The rank runs after aggregation to products, in a range-partitioned sort,
    so no task has to hold every product.
    """
    per_product = (
        recent_sales(sales, days)
        .groupBy("product_id", "product_name", "category")
        .agg(F.sum("units_sold").alias("units_last_30d"))
    )
    order = [F.col("units_last_30d").desc_nulls_last()]
    return with_position(per_product, order, "demand_rank", ties=True)


def with_trailing_window(daily: DataFrame, n: int = 14) -> DataFrame:
    """Add the sum and count of the up to ``n`` previous rows' non-NULL units."""
    frame = series_window().rowsBetween(-n, -1)
    return daily.withColumn("_trail_sum", F.sum("total_units").over(frame)).withColumn(
        "_trail_n", F.count("total_units").over(frame)
    )


def _trailing_mean() -> F.Column:
    return F.when(F.col("_trail_n") > 0, F.col("_trail_sum").cast("double") / F.col("_trail_n"))


def trailing_average(daily: DataFrame, n: int = 14) -> DataFrame:
    """Mean of the non-NULL units of the up to ``n`` rows before each daily row.

    Partial windows count: a series' second row is compared with one value.
    The first row, and a row whose window is all NULL, get NULL.
    """
    return with_trailing_window(daily, n).select(
        *DAILY_KEYS, "total_units", _trailing_mean().alias("trailing_14d_avg")
    )


def demand_anomalies(daily: DataFrame, high: int = 2, low_num: int = 2, low_den: int = 5, n: int = 14) -> DataFrame:
    """Daily rows above ``high`` times, or below ``low_num/low_den`` times, the trailing mean.

    The comparison is exact on decimals: with ``s`` and ``c`` the sum and
    count of the window, keep when ``u*c > high*s`` or ``low_den*u*c < low_num*s``.
    A row on a threshold is not kept; the first row of a series never is.
    """
    t = with_trailing_window(daily, n)
    u = F.col("total_units")
    c = F.col("_trail_n").cast("decimal(10,0)")
    s = F.col("_trail_sum")
    spike = (u * c) > (s * F.lit(high).cast("decimal(4,0)"))
    drop = (u * (c * F.lit(low_den).cast("decimal(4,0)"))) < (s * F.lit(low_num).cast("decimal(4,0)"))
    keep = u.isNotNull() & (F.col("_trail_n") > 0) & (spike | drop)
    return t.where(keep).select(
        "sale_date", "store_id", "product_id", "product_name", "total_units",
        _trailing_mean().alias("trailing_14d_avg"),
    )


def calendar_grid(daily: DataFrame) -> DataFrame:
    """One row per series and calendar day from its first to its last sale.

    Days with rows sum their daily units across names and categories; a day
    without rows gets 0 units and ``filled`` true. Gaps are generated from each
    day to the next observed day of the same series, so no grid is joined.
    """
    per_day = daily.groupBy(*SERIES_KEYS, "sale_date").agg(F.sum("total_units").alias("_units"))
    nxt = F.lead("sale_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("sale_date"))
    until = F.coalesce(F.date_sub("_next", 1), "sale_date")
    days = per_day.withColumn("_next", nxt).select(
        *SERIES_KEYS, "_units", F.posexplode(F.sequence("sale_date", until)).alias("_gap", "sale_date")
    )
    filled = F.col("_gap") > 0
    return days.select(
        *SERIES_KEYS,
        "sale_date",
        F.when(filled, F.lit(0)).otherwise(F.col("_units")).cast("decimal(20,2)").alias("total_units"),
        filled.alias("filled"),
    )


# DuckDB statements of the same views over ``sales_raw``.
DAILY_DEMAND_BODY = """
SELECT sale_date, store_id, product_id, product_name, category,
       CAST(SUM(units_sold) AS DECIMAL(20,2)) AS total_units,
       CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS total_revenue,
       MAX(CAST(on_promotion AS INT)) AS had_promotion,
       MAX(CAST(stockout_flag AS INT)) AS had_stockout
FROM loaded
GROUP BY sale_date, store_id, product_id, product_name, category
"""

DAILY_DEMAND_SQL = with_loaded(DAILY_DEMAND_BODY)

WEEKLY_DEMAND_SQL = with_loaded("""
SELECT store_id, product_id, product_name, category,
       CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
       CAST(SUM(units_sold) AS DECIMAL(20,2)) AS weekly_units,
       CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS weekly_revenue
FROM loaded
GROUP BY ALL
""")

CATEGORY_WEEKLY_DEMAND_SQL = with_loaded("""
SELECT category, CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
       CAST(SUM(units_sold) AS DECIMAL(20,2)) AS units,
       CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS revenue,
       COUNT(DISTINCT store_id) AS stores
FROM loaded
GROUP BY ALL
""")

RECENT_SALES_SQL = with_loaded("""
SELECT * FROM loaded
WHERE sale_date >= (SELECT MAX(sale_date) FROM loaded) - INTERVAL 30 DAY
""")

PRODUCT_VELOCITY_SQL = with_loaded("""
SELECT product_id, product_name, category,
       CAST(SUM(units_sold) AS DECIMAL(20,2)) AS units_last_30d,
       CAST(RANK() OVER (ORDER BY SUM(units_sold) DESC NULLS LAST) AS INT) AS demand_rank
FROM loaded
WHERE sale_date >= (SELECT MAX(sale_date) FROM loaded) - INTERVAL 30 DAY
GROUP BY product_id, product_name, category
""")

TRAILING_BODY = """
, daily AS (""" + DAILY_DEMAND_BODY + """)
, trail AS (
  SELECT *,
    SUM(total_units) OVER w AS s,
    COUNT(total_units) OVER w AS n
  FROM daily
  WINDOW w AS (PARTITION BY store_id, product_id
               ORDER BY sale_date, product_name ASC NULLS FIRST, category ASC NULLS FIRST
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
"""

TRAILING_AVERAGE_SQL = with_loaded(TRAILING_BODY + """
SELECT sale_date, store_id, product_id, product_name, category, total_units,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS trailing_14d_avg
FROM trail
""")

DEMAND_ANOMALIES_SQL = with_loaded(TRAILING_BODY + """
SELECT sale_date, store_id, product_id, product_name, total_units,
       CAST(s AS DOUBLE) / n AS trailing_14d_avg
FROM trail
WHERE total_units IS NOT NULL AND n > 0
  AND (total_units * n > 2 * s OR 5 * total_units * n < 2 * s)
""")

CALENDAR_GRID_SQL = with_loaded("""
, daily AS (""" + DAILY_DEMAND_BODY + """)
, per_day AS (
  SELECT store_id, product_id, sale_date, CAST(SUM(total_units) AS DECIMAL(20,2)) AS total_units
  FROM daily GROUP BY ALL
)
, bounds AS (
  SELECT store_id, product_id, MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM per_day GROUP BY ALL
)
, grid AS (
  SELECT store_id, product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM bounds
)
SELECT g.store_id, g.product_id, g.sale_date,
       CASE WHEN p.sale_date IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE p.total_units END AS total_units,
       p.sale_date IS NULL AS filled
FROM grid g LEFT JOIN per_day p USING (store_id, product_id, sale_date)
""")
