"""Publishing the four demand views over the sales table for SQL users.

The views are Spark SQL text in the sales namespace, so they are analysed
again on every query and reflect the table as it is then. The anomaly view is
defined on the daily view. Session views of the same names make them
queryable without the namespace prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import shuffle_partitions, warehouse_dir
from shelfcast.sources.sales import NAMESPACE, ensure_namespace

VIEW_NAMES = ("vw_daily_demand", "vw_weekly_demand", "vw_product_velocity_30d", "vw_demand_anomalies")

# Spark SQL of each view, over the sales table ``{ns}.sales``; ``{tasks}`` is the number of tasks that series are dealt to.
VIEW_SQL = {
    # Nearly every sale is a group of its own. Placed by series first, a task holds the groups of its series only, not
    # those of a whole file.
    "vw_daily_demand": """
SELECT sale_date, store_id, product_id, product_name, category,
       SUM(units_sold) AS total_units, SUM(revenue_inr) AS total_revenue,
       MAX(CAST(on_promotion AS INT)) AS had_promotion, MAX(CAST(stockout_flag AS INT)) AS had_stockout
FROM (SELECT /*+ REPARTITION({tasks}, store_id, product_id) */ * FROM {ns}.sales)
GROUP BY sale_date, store_id, product_id, product_name, category
""",
    "vw_weekly_demand": """
SELECT store_id, product_id, product_name, category, trunc(sale_date, 'week') AS week_start,
       SUM(units_sold) AS weekly_units, SUM(revenue_inr) AS weekly_revenue
FROM {ns}.sales
GROUP BY store_id, product_id, product_name, category, trunc(sale_date, 'week')
""",
    # Products are ranked within ranges of units, a sixteenth of a power of e wide, after the products of all higher
    # ranges. So no task ranks them all.
    "vw_product_velocity_30d": """
WITH recent AS (
  SELECT product_id, product_name, category, SUM(units_sold) AS units_last_30d
  FROM {ns}.sales
  WHERE sale_date >= date_sub((SELECT MAX(sale_date) FROM {ns}.sales), 30)
  GROUP BY product_id, product_name, category
),
ranged AS (
  SELECT *, coalesce(-sign(units_last_30d) * floor(16 * ln(1 + abs(units_last_30d))), 1e9D) AS range_no FROM recent
),
larger AS (
  SELECT range_no, SUM(COUNT(*)) OVER (ORDER BY range_no) - COUNT(*) AS rows_before FROM ranged GROUP BY range_no
)
SELECT product_id, product_name, category, units_last_30d,
       CAST(rows_before + RANK() OVER (PARTITION BY range_no ORDER BY units_last_30d DESC) AS INT) AS demand_rank
FROM ranged JOIN larger USING (range_no)
""",
    "vw_demand_anomalies": """
SELECT sale_date, store_id, product_id, product_name, total_units,
       CAST(s AS DOUBLE) / n AS trailing_14d_avg
FROM (
  SELECT d.*,
         SUM(total_units) OVER w AS s,
         COUNT(total_units) OVER w AS n
  FROM {ns}.vw_daily_demand d
  WINDOW w AS (PARTITION BY store_id, product_id
               ORDER BY sale_date, product_name ASC NULLS FIRST, category ASC NULLS FIRST
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
WHERE total_units IS NOT NULL AND n > 0
  AND (total_units * CAST(n AS DECIMAL(10,0)) > s + s
       OR total_units * CAST(5 * n AS DECIMAL(10,0)) < s + s)
""",
}


def publish_demand_views(spark: SparkSession, namespace: str = NAMESPACE) -> list[str]:
    """Create or replace the four views in ``namespace`` and as session views."""
    ensure_namespace(spark, warehouse_dir(spark), namespace)
    tasks = shuffle_partitions(spark)
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {VIEW_SQL[name].format(ns=namespace, tasks=tasks)}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {namespace}.{name}")
    return [f"{namespace}.{n}" for n in VIEW_NAMES]


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """One row per view: its name and the number of rows it returns now."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
