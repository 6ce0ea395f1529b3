"""Stockout cost: the demand a series likely lost on days it ran out of stock.

Units sold on a stockout day understate demand. Each stockout day is compared
with the series' recent level: the mean units of its non-stockout rows among
the previous 14 rows of the series (rows, not days, as in every series
window). The shortfall below that level is counted as lost; a day that sold
more than the level lost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.operators.demand import DAILY_DEMAND_BODY, series_window
from shelfcast.sources.sales import with_loaded

RECENT_ROWS = 14


def with_recent_level(daily: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Daily rows with ``recent_level``: mean units of the non-stockout rows among the previous ``n``.

    NULL when none of the previous ``n`` rows is a non-stockout row with units.
    """
    frame = series_window().rowsBetween(-n, -1)
    plain = F.when(F.col("had_stockout") == 0, F.col("total_units"))
    count = F.count(plain).over(frame)
    return daily.withColumn("recent_level", F.when(count > 0, F.sum(plain).over(frame).cast("double") / count))


def stockout_lost_sales(daily: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Per series with stockout days: how many, and the units they sold, were expected and lost.

    ``rated_days`` are stockout days with units and a recent level; the unit
    columns sum over those days only. ``lost_units`` adds up
    ``max(recent_level - units, 0)``.
    """
    days = with_recent_level(daily, n).where(F.col("had_stockout") == 1)
    rated = F.col("recent_level").isNotNull() & F.col("total_units").isNotNull()
    shortfall = F.greatest(F.col("recent_level") - F.col("total_units").cast("double"), F.lit(0.0))
    return days.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("stockout_days"),
        F.count(F.when(rated, 1)).alias("rated_days"),
        F.sum(F.when(rated, F.col("total_units"))).alias("units_sold"),
        F.sum(F.when(rated, F.col("recent_level"))).alias("expected_units"),
        F.sum(F.when(rated, shortfall)).alias("lost_units"),
    )


STOCKOUT_LOST_SALES_SQL = with_loaded("""
, daily AS (""" + DAILY_DEMAND_BODY + """)
, levelled AS (
  SELECT *,
    CASE WHEN COUNT(CASE WHEN had_stockout = 0 THEN total_units END) OVER w > 0 THEN
      CAST(SUM(CASE WHEN had_stockout = 0 THEN total_units END) OVER w AS DOUBLE)
      / COUNT(CASE WHEN had_stockout = 0 THEN total_units END) OVER w END AS recent_level
  FROM daily
  WINDOW w AS (PARTITION BY store_id, product_id
               ORDER BY sale_date, product_name ASC NULLS FIRST, category ASC NULLS FIRST
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
, rated AS (SELECT *, recent_level IS NOT NULL AND total_units IS NOT NULL AS ok FROM levelled WHERE had_stockout = 1)
SELECT store_id, product_id, COUNT(*) AS stockout_days,
       COUNT(CASE WHEN ok THEN 1 END) AS rated_days,
       CAST(SUM(CASE WHEN ok THEN total_units END) AS DECIMAL(30,2)) AS units_sold,
       SUM(CASE WHEN ok THEN recent_level END) AS expected_units,
       SUM(CASE WHEN ok THEN greatest(recent_level - CAST(total_units AS DOUBLE), 0.0) END) AS lost_units
FROM rated GROUP BY store_id, product_id
""")
