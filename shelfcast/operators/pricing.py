"""Price elasticity: how strongly each product's sales react to its price.

The slope of ln(units) over ln(price) is fitted by least squares with a level of its own for each store and month, so
that differences between stores and seasons do not count as price effects. Taking every group's mean off both sides
leaves a plain slope that needs only sums of squares and products. Spark adds these up by store and month first, in
parts that merge, so no task ever holds all rows of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.sales import with_loaded


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Per product with priced sales: its elasticity, the standard error and the number of rows used.

    The elasticity is NULL if no store had two prices within a month, and the standard error if the rows are too few to
    tell. Rows without positive units and price are left out.
    """
    priced = sales.where("units_sold > 0 and unit_price_inr > 0")
    price, units = (F.log(F.col(c).cast("double")) for c in ("unit_price_inr", "units_sold"))
    rows, varied = F.count(F.lit(1)), F.min("unit_price_inr") < F.max("unit_price_inr")
    groups = priced.groupBy("product_id", "store_id", F.trunc("sale_date", "month").alias("month")).agg(
        rows.alias("rows"),
        varied.alias("varied"),
        # One price has no spread, whatever rounding makes of its logarithm.
        F.when(varied, F.var_pop(price) * rows).otherwise(0.0).alias("xx"),
        F.when(varied, F.covar_pop(price, units) * rows).otherwise(0.0).alias("xy"),
        (F.var_pop(units) * rows).alias("yy"),
    )
    sums = groups.groupBy("product_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("groups"), F.bool_or("varied").alias("varied"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")]
    )
    slope = F.when(F.col("varied"), F.col("xy") / F.col("xx"))
    free = F.col("rows") - F.col("groups") - 1
    unexplained = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when(F.col("varied") & (free >= 1), F.sqrt(unexplained / (free * F.col("xx"))))
    return sums.select("product_id", slope.alias("elasticity"), error.alias("std_error"), "rows")


PRICE_ELASTICITY_SQL = with_loaded("""
, logs AS (
  SELECT product_id, store_id, date_trunc('month', sale_date) AS month, unit_price_inr AS price,
         ln(CAST(unit_price_inr AS DOUBLE)) AS x, ln(CAST(units_sold AS DOUBLE)) AS y
  FROM loaded WHERE units_sold > 0 AND unit_price_inr > 0
), centred AS (
  SELECT product_id, x - AVG(x) OVER g AS dx, y - AVG(y) OVER g AS dy,
         MIN(price) OVER g < MAX(price) OVER g AS varied, ROW_NUMBER() OVER g = 1 AS opens
  FROM logs WINDOW g AS (PARTITION BY product_id, store_id, month)
), slopes AS (
  SELECT product_id, CASE WHEN bool_or(varied) THEN SUM(dx * dy) / SUM(dx * dx) END AS b,
         COUNT(*) AS n, COUNT(*) FILTER (WHERE opens) AS g, SUM(dx * dx) AS xx
  FROM centred GROUP BY product_id
)
SELECT product_id, any_value(b) AS elasticity,
       CASE WHEN any_value(b) IS NOT NULL AND any_value(n - g - 1) >= 1
            THEN sqrt(SUM((dy - b * dx) ** 2) / (any_value(n - g - 1) * any_value(xx))) END AS std_error,
       any_value(n) AS rows
FROM centred JOIN slopes USING (product_id) GROUP BY product_id
""")
