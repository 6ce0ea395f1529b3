"""The typed sales table: reading the feed, validating it, loading it.

The feed (``sales_raw``) arrives with integer flags and no enforced keys. The
sales table has a fixed layout: three required columns, length limits
on the text columns and boolean flags. Spark enforces neither ``NOT NULL`` nor
``VARCHAR`` lengths on Parquet, so :func:`validate_sales` checks them
explicitly and names the first rule a row breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import replace_table

RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("units_sold", T.DecimalType(10, 2)),
        T.StructField("on_promotion", T.IntegerType()),
        T.StructField("stockout_flag", T.IntegerType()),
        T.StructField("unit_price_inr", T.DecimalType(10, 2)),
        T.StructField("revenue_inr", T.DecimalType(14, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        f if f.name not in ("on_promotion", "stockout_flag") else T.StructField(f.name, T.BooleanType())
        for f in RAW_SALES_SCHEMA.fields
    ]
)

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Table DDL in the sales namespace: the required columns and length limits are
# enforced by validate_sales before rows are written.
SALES_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
    sale_date DATE, store_id STRING, store_name STRING, region STRING,
    product_id STRING, product_name STRING, category STRING,
    units_sold DECIMAL(10,2), on_promotion BOOLEAN, stockout_flag BOOLEAN,
    unit_price_inr DECIMAL(10,2), revenue_inr DECIMAL(14,2), loaded_at TIMESTAMP
) USING parquet LOCATION '{location}'
"""

QUARANTINE_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
    sale_date DATE, store_id STRING, store_name STRING, region STRING,
    product_id STRING, product_name STRING, category STRING,
    units_sold DECIMAL(10,2), on_promotion INT, stockout_flag INT,
    unit_price_inr DECIMAL(10,2), revenue_inr DECIMAL(14,2), loaded_at TIMESTAMP,
    reason STRING
) USING parquet LOCATION '{location}'
"""

NAMESPACE = "demand_forecast"

# Validation rules in the order they are reported: (reason, column, max length).
# A max length of None means the column is required.
LENGTH_RULES = [
    ("store_id_null", "store_id", None),
    ("product_id_null", "product_id", None),
    ("store_id_too_long", "store_id", 10),
    ("product_id_too_long", "product_id", 10),
    ("store_name_too_long", "store_name", 100),
    ("product_name_too_long", "product_name", 100),
    ("region_too_long", "region", 50),
    ("category_too_long", "category", 50),
]
FLAG_COLUMNS = ("on_promotion", "stockout_flag")


def read_sales_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales feed with its explicit schema (no inference)."""
    return spark.read.schema(RAW_SALES_SCHEMA).parquet(path)


def rejection_reason(df: DataFrame) -> Column:
    """The first rule a feed row breaks, or NULL when it passes."""
    expr = None
    for reason, column, limit in LENGTH_RULES:
        broken = F.col(column).isNull() if limit is None else F.char_length(column) > limit
        expr = F.when(broken, reason) if expr is None else expr.when(broken, reason)
    bad_flag = None
    for flag in FLAG_COLUMNS:
        b = F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1)
        bad_flag = b if bad_flag is None else bad_flag | b
    return expr.when(bad_flag, "flag_invalid")


def validate_sales(raw: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: NULL for rows that pass."""
    return raw.withColumn("reason", rejection_reason(raw))


def to_sales_rows(validated: DataFrame) -> DataFrame:
    """Passing rows in the table's types: flags 1/0/NULL become true/false/NULL."""
    out = validated.where(F.col("reason").isNull())
    return out.select(
        *[
            F.col(c).cast("boolean").alias(c) if c in FLAG_COLUMNS else F.col(c)
            for c in SALES_COLUMNS
        ]
    )


def accepted_sales(raw: DataFrame) -> DataFrame:
    """Loaded sales: the rows of the feed that pass the table's checks."""
    return to_sales_rows(validate_sales(raw))


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Feed rows the load rejects, unchanged, with the first rule they break."""
    return validate_sales(raw).where(F.col("reason").isNotNull())


@dataclass
class LoadResult:
    table: str
    quarantine: str
    loaded_rows: int
    rejected_rows: int
    unreadable: str | None = None
    unreadable_records: int = 0


def ensure_namespace(spark: SparkSession, warehouse: str, namespace: str = NAMESPACE) -> None:
    """Create the sales namespace, stored under ``warehouse``, if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{warehouse}/{namespace}.db'")


def ensure_sales_tables(spark: SparkSession, warehouse: str, namespace: str = NAMESPACE) -> tuple[str, str]:
    """Create the typed sales table and its quarantine if absent; return their names."""
    ensure_namespace(spark, warehouse, namespace)
    sales, quarantine = f"{namespace}.sales", f"{namespace}.sales_quarantine"
    spark.sql(SALES_TABLE_DDL.format(table=sales, location=f"{warehouse}/{namespace}.db/sales"))
    spark.sql(
        QUARANTINE_TABLE_DDL.format(table=quarantine, location=f"{warehouse}/{namespace}.db/sales_quarantine")
    )
    return sales, quarantine


def load_sales(spark: SparkSession, raw: DataFrame, warehouse: str, namespace: str = NAMESPACE) -> LoadResult:
    """Full refresh of the sales table from the feed.

    Creates the namespace and tables if absent, writes failing rows with their
    reason to the quarantine, replaces the sales table in full and reports the
    loaded row count. Each table changes in one step, so a load that is cut off
    leaves its old rows, and a rerun gives the same tables.
    """
    sales, quarantine = ensure_sales_tables(spark, warehouse, namespace)
    validated = validate_sales(raw)
    base = f"{warehouse}/{namespace}.db"
    replace_table(validated.where(F.col("reason").isNotNull()), quarantine, f"{base}/sales_quarantine")
    replace_table(to_sales_rows(validated), sales, f"{base}/sales")
    loaded = spark.table(sales).count()
    rejected = spark.table(quarantine).count()
    return LoadResult(sales, quarantine, loaded, rejected)


# DuckDB statement of loaded sales over the feed registered as ``sales_raw``:
# the rows passing the required-column, length and flag checks.
LOADED_SALES_SQL = """
SELECT sale_date, store_id, store_name, region, product_id, product_name, category,
       units_sold, CAST(on_promotion AS BOOLEAN) AS on_promotion,
       CAST(stockout_flag AS BOOLEAN) AS stockout_flag, unit_price_inr, revenue_inr, loaded_at
FROM sales_raw
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND length(store_id) <= 10 AND length(product_id) <= 10
  AND coalesce(length(store_name), 0) <= 100 AND coalesce(length(product_name), 0) <= 100
  AND coalesce(length(region), 0) <= 50 AND coalesce(length(category), 0) <= 50
  AND coalesce(on_promotion IN (0, 1), true) AND coalesce(stockout_flag IN (0, 1), true)
"""


def with_loaded(body: str, recursive: bool = False) -> str:
    """Prefix a DuckDB query with the ``loaded`` CTE of loaded sales."""
    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"{head} loaded AS ({LOADED_SALES_SQL})\n{body}"


SALES_LOAD_SQL = with_loaded("SELECT * FROM loaded")

SALES_VALIDATION_REPORT_SQL = """
SELECT *, CASE
    WHEN store_id IS NULL THEN 'store_id_null'
    WHEN product_id IS NULL THEN 'product_id_null'
    WHEN length(store_id) > 10 THEN 'store_id_too_long'
    WHEN length(product_id) > 10 THEN 'product_id_too_long'
    WHEN length(store_name) > 100 THEN 'store_name_too_long'
    WHEN length(product_name) > 100 THEN 'product_name_too_long'
    WHEN length(region) > 50 THEN 'region_too_long'
    WHEN length(category) > 50 THEN 'category_too_long'
    WHEN on_promotion NOT IN (0, 1) OR stockout_flag NOT IN (0, 1) THEN 'flag_invalid'
  END AS reason
FROM sales_raw
WHERE reason IS NOT NULL
"""
