"""Master data: the store directory (one row per store version) and product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("store_format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_of_measure", T.StringType()),
        T.StructField("pack_size", T.StringType()),
        T.StructField("base_price_inr", T.DecimalType(10, 2)),
        T.StructField("launched_on", T.DateType()),
        T.StructField("discontinued_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def read_store_directory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_DIRECTORY_SCHEMA).parquet(path)


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_CATALOG_SCHEMA).parquet(path)
