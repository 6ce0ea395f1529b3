"""Promotion effect: how much a promotion lifts demand over a series' usual level.

A series' baseline is the mean units of its daily demand rows without a
promotion. Each promotion day of a series with a baseline is compared with
that baseline, and the comparison is summed up per product category, so a
category's uplift weighs every promoted day once, against its own series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.operators.demand import DAILY_DEMAND_BODY
from shelfcast.sources.sales import with_loaded


def with_baseline(daily: DataFrame) -> DataFrame:
    """Daily demand rows with ``baseline``: their series' mean units on non-promotion days.

    The baseline is NULL for a series with no non-promotion day that has units.
    It is a whole-series window aggregate (no sort), so daily demand that is
    already partitioned by series is not shuffled again.
    """
    plain = F.when(F.col("had_promotion") == 0, F.col("total_units"))
    series = Window.partitionBy(*SERIES_KEYS)
    n = F.count(plain).over(series)
    baseline = F.when(n > 0, F.sum(plain).over(series).cast("double") / n)
    return daily.withColumn("baseline", baseline)


def promotion_uplift(daily: DataFrame) -> DataFrame:
    """Per category: promotion days, their mean units, the mean baseline and the uplift in percent.

    Counted are daily rows with a promotion, units and a series baseline.
    ``uplift_pct`` is ``100 * (mean_promo_units - mean_baseline_units) /
    mean_baseline_units``, NULL when the mean baseline is 0. A NULL category
    is its own group.
    """
    promo = with_baseline(daily).where(
        (F.col("had_promotion") == 1) & F.col("total_units").isNotNull() & F.col("baseline").isNotNull()
    )
    agg = promo.groupBy("category").agg(
        F.count(F.lit(1)).alias("promo_days"),
        F.sum("total_units").alias("_units"),
        F.avg("baseline").alias("mean_baseline_units"),
    )
    mean_promo = F.col("_units").cast("double") / F.col("promo_days")
    base = F.col("mean_baseline_units")
    return agg.select(
        "category", "promo_days", mean_promo.alias("mean_promo_units"), base,
        F.when(base > 0, 100 * (mean_promo - base) / base).alias("uplift_pct"),
    )


PROMOTION_UPLIFT_SQL = with_loaded("""
, daily AS (""" + DAILY_DEMAND_BODY + """)
, based AS (
  SELECT *,
    CASE WHEN COUNT(CASE WHEN had_promotion = 0 THEN total_units END) OVER s > 0 THEN
      CAST(SUM(CASE WHEN had_promotion = 0 THEN total_units END) OVER s AS DOUBLE)
      / COUNT(CASE WHEN had_promotion = 0 THEN total_units END) OVER s END AS baseline
  FROM daily WINDOW s AS (PARTITION BY store_id, product_id)
)
, agg AS (
  SELECT category, COUNT(*) AS promo_days,
         CAST(SUM(total_units) AS DOUBLE) / COUNT(*) AS mean_promo_units,
         AVG(baseline) AS mean_baseline_units
  FROM based WHERE had_promotion = 1 AND total_units IS NOT NULL AND baseline IS NOT NULL
  GROUP BY category
)
SELECT category, promo_days, mean_promo_units, mean_baseline_units,
       CASE WHEN mean_baseline_units > 0
            THEN 100 * (mean_promo_units - mean_baseline_units) / mean_baseline_units END AS uplift_pct
FROM agg
""")
