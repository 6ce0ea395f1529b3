"""Data-quality reports on the sales feed and the master data.

They size what the loaders and merges must handle: repeated batches, late
arrivals, renamed products, unknown codes and revenue at the wrong price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expressions import utc_date
from shelfcast.sources.sales import RAW_SALES_SCHEMA, SALES_COLUMNS, with_loaded

RAW_COLUMNS = [f.name for f in RAW_SALES_SCHEMA.fields]


def revenue_check(sales: DataFrame) -> DataFrame:
    """Rows whose revenue differs from units x price rounded half to even to 2 places."""
    expected = F.bround(F.col("units_sold") * F.col("unit_price_inr"), 2).cast("decimal(21,2)")
    present = F.col("units_sold").isNotNull() & F.col("unit_price_inr").isNotNull() & F.col("revenue_inr").isNotNull()
    return (
        sales.withColumn("expected_revenue", expected)
        .where(present & (F.col("revenue_inr") != F.col("expected_revenue")))
        .select(*SALES_COLUMNS, "expected_revenue")
    )


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Feed rows delivered more than once (all 13 columns equal), with their copy count."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def name_conflicts(sales: DataFrame) -> DataFrame:
    """Products reported under two or more distinct names, with the names sorted.

    Pairs are de-duplicated first (a partial aggregate), so the list per
    product holds only its distinct names.
    """
    pairs = sales.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    per = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("int").alias("name_count"),
        F.array_sort(F.collect_list("product_name")).alias("names"),
    )
    return per.where(F.col("name_count") >= 2)


def unknown_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes in sales with no identical code in the catalog, with their row counts."""
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(catalog.select("product_id"), "product_id", "left_anti")


def arrival_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows per number of days between the sale and the UTC date it was loaded."""
    lag = F.datediff(utc_date("loaded_at"), F.col("sale_date")).cast("int")
    return raw.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def store_directory_current(directory: DataFrame) -> DataFrame:
    """The version with the greatest ``valid_from`` of every store."""
    cols = directory.columns
    latest = F.max_by(F.struct(*cols), F.col("valid_from"))
    return directory.groupBy("store_id").agg(latest.alias("_v")).select("_v.*")


REVENUE_CHECK_SQL = with_loaded("""
SELECT *, CAST(round_even(units_sold * unit_price_inr, 2) AS DECIMAL(21,2)) AS expected_revenue
FROM loaded
WHERE units_sold IS NOT NULL AND unit_price_inr IS NOT NULL AND revenue_inr IS NOT NULL
  AND revenue_inr <> round_even(units_sold * unit_price_inr, 2)
""")

DUPLICATE_ROW_REPORT_SQL = """
SELECT *, COUNT(*) AS copies FROM sales_raw GROUP BY ALL HAVING COUNT(*) > 1
"""

NAME_CONFLICTS_SQL = with_loaded("""
SELECT product_id, CAST(COUNT(*) AS INT) AS name_count, list_sort(list(product_name)) AS names
FROM (SELECT DISTINCT product_id, product_name FROM loaded WHERE product_name IS NOT NULL)
GROUP BY product_id HAVING COUNT(*) >= 2
""")

UNKNOWN_PRODUCTS_SQL = with_loaded("""
SELECT product_id, COUNT(*) AS rows FROM loaded
WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
""")

ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INT) AS lag_days, COUNT(*) AS rows
FROM sales_raw GROUP BY ALL
"""

STORE_DIRECTORY_CURRENT_SQL = """
SELECT DISTINCT * FROM store_directory
QUALIFY valid_from = MAX(valid_from) OVER (PARTITION BY store_id)
"""
