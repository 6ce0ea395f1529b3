"""Store history: which version of the store directory applied to each sale day.

The store directory keeps one row per store version, valid from its
``valid_from`` date until the store's next version. Attributing sales to the
region, format or name a store had at the time is an as-of lookup: for every
store and sale day, the version with the latest ``valid_from`` on or before
that day.

The lookup never pairs sale rows with versions. Sales are first reduced to
store-days (a partial aggregate, so a store with a third of all rows still
yields at most one row per day), and each store's days and versions are merged
in one date-ordered window that carries the latest version forward. A store's
window therefore holds at most its number of distinct sale days plus its
versions, however many rows it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expressions import week_start

VERSION_ATTRIBUTES = ["store_name", "region", "city", "store_format", "opened_on", "closed_on"]


def store_versions(directory: DataFrame) -> DataFrame:
    """One row per ``(store_id, valid_from)``; repeated copies of a version collapse.

    Should two different rows ever share a version key, the one updated last
    wins (then the greatest attributes), so the result never depends on row order.
    """
    latest = F.max(F.struct("updated_at", *VERSION_ATTRIBUTES)).alias("_v")
    return directory.groupBy("store_id", "valid_from").agg(latest).select(
        "store_id", "valid_from", *[F.col(f"_v.{c}").alias(c) for c in VERSION_ATTRIBUTES], "_v.updated_at"
    )


def store_days(sales: DataFrame) -> DataFrame:
    """Rows, units and revenue of every store and sale day."""
    return sales.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue_inr").alias("total_revenue"),
    )


DAY_ATTRIBUTES = ["valid_from", "store_name", "region", "city", "store_format"]


def as_of_versions(
    days: DataFrame, versions: DataFrame, day_col: str = "sale_date", attrs: list[str] | None = None
) -> DataFrame:
    """Attach to each row of ``days`` the ``attrs`` of the store version valid on its ``day_col``.

    A version applies from its ``valid_from`` day on, so a version starting on
    the sale day itself applies to it. Days before a store's first version, or
    of stores the directory does not know, get NULL attributes. ``days`` should
    hold few rows per store and day (store-days, not sale rows): each store's
    rows share one window.
    """
    attrs = attrs or DAY_ATTRIBUTES
    version_struct = F.struct(*[F.col(c) for c in attrs])
    marks = versions.select(
        "store_id", F.col("valid_from").alias("_day"), F.lit(0).alias("_kind"), version_struct.alias("_version")
    )
    rows = days.select(
        "*", F.col(day_col).alias("_day"), F.lit(1).alias("_kind"),
        F.lit(None).cast(marks.schema["_version"].dataType).alias("_version"),
    )
    merged = rows.unionByName(marks, allowMissingColumns=True)
    carry = Window.partitionBy("store_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_asof", F.last("_version", ignorenulls=True).over(carry)).where(F.col("_kind") == 1)
    return found.select(*days.columns, *[F.col(f"_asof.{c}").alias(c) for c in attrs])


def store_directory_as_of(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Per store and sale day: its sales totals and the directory version valid that day."""
    return as_of_versions(store_days(sales), store_versions(directory))


def region_weekly_demand(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Weekly units and revenue per region, each store-day counted in the region it had that day.

    Weeks start on Monday. ``stores`` counts the distinct stores that sold in
    the region that week; days no version covers fall under a NULL region.
    """
    attributed = store_directory_as_of(sales, directory)
    return attributed.groupBy("region", week_start("sale_date").alias("week_start")).agg(
        F.count_distinct("store_id").alias("stores"),
        F.sum("total_units").alias("units"),
        F.sum("total_revenue").alias("revenue"),
    )


STORE_DIRECTORY_AS_OF_BODY = """
, days AS (
  SELECT store_id, sale_date, COUNT(*) AS sales_rows,
         CAST(SUM(units_sold) AS DECIMAL(20,2)) AS total_units,
         CAST(SUM(revenue_inr) AS DECIMAL(24,2)) AS total_revenue
  FROM loaded GROUP BY store_id, sale_date
)
, versions AS (SELECT DISTINCT store_id, valid_from, store_name, region, city, store_format FROM store_directory)
SELECT d.store_id, d.sale_date, d.sales_rows, d.total_units, d.total_revenue,
       v.valid_from, v.store_name, v.region, v.city, v.store_format
FROM days d ASOF LEFT JOIN versions v ON d.store_id = v.store_id AND d.sale_date >= v.valid_from
"""

REGION_WEEKLY_DEMAND_BODY = STORE_DIRECTORY_AS_OF_BODY.replace("SELECT d.store_id,", ", attributed AS (\nSELECT d.store_id,", 1) + """)
SELECT region, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, COUNT(DISTINCT store_id) AS stores,
       CAST(SUM(total_units) AS DECIMAL(30,2)) AS units, CAST(SUM(total_revenue) AS DECIMAL(34,2)) AS revenue
FROM attributed GROUP BY ALL
"""
