"""One trustworthy sales row per store, product and day.

The feed repeats rows, restates days, pads codes with spaces and spells product names in several ways, and each of
these distorts demand. Here codes lose the spaces around them, the latest delivery of a day wins as a whole row, and
names come from the product catalog. Which row wins does not depend on the order or number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.sales import FLAG_COLUMNS

CODES = ("store_id", "product_id")
MAX_CODE = 10
#: What decides between rows of one key: the greatest value of the first column that differs, NULL being the lowest.
PRECEDENCE = ["loaded_at", "units_sold", "revenue_inr", "unit_price_inr", "on_promotion", "stockout_flag"]


def exclusion_reason() -> Column:
    """Why a feed row with trimmed codes can't be trusted, or NULL."""
    reason = F.when(F.lit(False), "")
    for code in CODES:
        reason = reason.when(F.coalesce(code, F.lit("")) == "", f"{code}_missing").when(F.char_length(code) > MAX_CODE, f"{code}_too_long")
    for flag in FLAG_COLUMNS:
        reason = reason.when(~F.col(flag).isin(0, 1), f"{flag}_invalid")
    return reason


def trimmed_feed(raw: DataFrame) -> DataFrame:
    """The feed with codes freed of outer spaces, and the ``reason`` of rows to set aside."""
    return raw.withColumns({code: F.trim(code) for code in CODES}).withColumn("reason", exclusion_reason())


def conformed_sales(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The winning row of each sale day, store and product, with the catalog's name and category.

    Spark keeps one winner per key in every task before it shuffles, so repeated deliveries cost no traffic.
    """
    usable = trimmed_feed(raw).where(F.col("reason").isNull())
    winner = F.max(F.struct(*PRECEDENCE)).alias("winner")
    rows = usable.groupBy("sale_date", *CODES).agg(winner).select("sale_date", *CODES, "winner.*")
    named = rows.join(catalog.select("product_id", "product_name", "category"), "product_id", "left")
    return named.select(
        "sale_date", *CODES, "product_name", "category", "units_sold", *[F.col(flag).cast("boolean").alias(flag) for flag in FLAG_COLUMNS],
        "unit_price_inr", "revenue_inr", "loaded_at",
    )


CONFORMED_SALES_SQL = """
WITH feed AS (
  SELECT * REPLACE (trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id) FROM sales_raw
), winners AS (
  SELECT * FROM feed
  WHERE length(store_id) BETWEEN 1 AND 10 AND length(product_id) BETWEEN 1 AND 10
    AND coalesce(on_promotion, 0) IN (0, 1) AND coalesce(stockout_flag, 0) IN (0, 1)
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY sale_date, store_id, product_id
    ORDER BY loaded_at DESC, units_sold DESC NULLS LAST, revenue_inr DESC NULLS LAST, unit_price_inr DESC NULLS LAST,
             on_promotion DESC NULLS LAST, stockout_flag DESC NULLS LAST
  ) = 1
)
SELECT w.sale_date, w.store_id, w.product_id, c.product_name, c.category, w.units_sold,
       CAST(w.on_promotion AS BOOLEAN) AS on_promotion, CAST(w.stockout_flag AS BOOLEAN) AS stockout_flag,
       w.unit_price_inr, w.revenue_inr, w.loaded_at
FROM winners w LEFT JOIN product_catalog c USING (product_id)
"""
