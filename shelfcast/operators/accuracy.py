"""Holdout error of the stand-in forecast that predicts each day by its ``lag_7``.

It measures the validation window without a model, and feeds the dashboard's
KPI and accuracy ranking. Units are two-place decimals, so errors and means
are summed exactly as integer cents and rounded half to even at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.functions.expressions import half_even_div
from shelfcast.operators.features import FEATURE_BODY
from shelfcast.operators.replenishment import HALF_EVEN_SQL
from shelfcast.sources.sales import with_loaded


def _cents(c: str) -> F.Column:
    return F.round(F.col(c) * 100).cast("long")


def error_table(holdout: DataFrame, actual: str = "units", predicted: str = "lag_7") -> DataFrame:
    """Per series MAE, mean actual and MAE % of two-place predictions, exactly."""
    agg = holdout.groupBy(*SERIES_KEYS).agg(
        F.sum(F.abs(_cents(actual) - _cents(predicted))).alias("_s"),
        F.sum(_cents(actual)).alias("_a"),
        F.count(F.lit(1)).alias("_n"),
    )
    s, a, n = F.col("_s"), F.col("_a"), F.col("_n")
    pct_tenths = F.when(a > 0, half_even_div(s * 1000, a)).otherwise(half_even_div(s * 10_000_000, n))
    return agg.select(
        *SERIES_KEYS,
        (half_even_div(s, n) / 100).alias("mae"),
        (half_even_div(a, n) / 100).alias("avg_daily_units"),
        (pct_tenths / 10).alias("mae_pct"),
    )


def forecast_accuracy(split: DataFrame) -> DataFrame:
    """Holdout error of predicting each holdout day by its value 7 rows earlier."""
    return error_table(split.where(F.col("is_holdout")))


FORECAST_ACCURACY_BODY = FEATURE_BODY + """
, hold AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, product_id
                               ORDER BY sale_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) AS hrn
  FROM eligible
)
, err AS (
  SELECT store_id, product_id,
         SUM(abs(CAST(round(units * 100) AS HUGEINT) - CAST(round(lag_7 * 100) AS HUGEINT))) AS s,
         SUM(CAST(round(units * 100) AS HUGEINT)) AS a, COUNT(*) AS n
  FROM hold WHERE hrn <= 14 GROUP BY ALL
)
, accuracy AS (
  SELECT store_id, product_id,
         CAST({mae} AS DOUBLE) / 100 AS mae,
         CAST({avg} AS DOUBLE) / 100 AS avg_daily_units,
         CAST(CASE WHEN a > 0 THEN {pct_pos} ELSE {pct_zero} END AS DOUBLE) / 10 AS mae_pct
  FROM err
)
""".format(
    mae=HALF_EVEN_SQL.format(n="s", d="n"),
    avg="(floor(a / n) + CASE WHEN 2 * (a - floor(a / n) * n) > n THEN 1 "
    "WHEN 2 * (a - floor(a / n) * n) = n AND floor(a / n) % 2 = 1 THEN 1 ELSE 0 END)",
    pct_pos=HALF_EVEN_SQL.format(n="s * 1000", d="a"),
    pct_zero=HALF_EVEN_SQL.format(n="s * 10000000", d="n"),
)

FORECAST_ACCURACY_SQL = with_loaded(FORECAST_ACCURACY_BODY + "SELECT * FROM accuracy")
