"""Published forecasts: the current-forecast table and its backtest.

The planning system publishes a 14-day forecast per series every week, plus
occasional correcting runs. The current forecast of a series is the run with
the latest ``issued_at`` among runs containing it (the larger ``run_id`` on a
tie), replacing older runs for that series entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import SERIES_KEYS
from shelfcast.functions.expressions import utc_date, week_start
from shelfcast.sources.sales import with_loaded

FORECAST_FEED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast_units", T.DoubleType()),
    ]
)
FEED_COLUMNS = [f.name for f in FORECAST_FEED_SCHEMA.fields]


def read_forecast_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_FEED_SCHEMA).parquet(path)


def current_forecast(feed: DataFrame) -> DataFrame:
    """Rows of each series' latest run, one per forecast date.

    The winning run is a whole-partition window maximum over the series (no
    sort); the de-duplication that follows reuses the same partitioning, so
    the feed is shuffled once. Merging a run twice, or in any order, gives the
    same table.
    """
    latest = F.max(F.struct("issued_at", "run_id")).over(Window.partitionBy(*SERIES_KEYS))
    winners = feed.withColumn("_latest", latest).where(
        (F.col("issued_at") == F.col("_latest.issued_at")) & (F.col("run_id") == F.col("_latest.run_id"))
    )
    return winners.drop("_latest").dropDuplicates([*SERIES_KEYS, "forecast_date"]).select(*FEED_COLUMNS)


def forecast_vs_actual(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Every published forecast row that has units, next to the demand that followed.

    Repeated copies of a run's row count once. A row is kept when its store,
    product and day has a non-NULL actual (the sum of loaded units). The join
    is on store, product and day, so one busy store or product still spreads
    over many tasks.
    """
    runs = feed.dropDuplicates(["run_id", *SERIES_KEYS, "forecast_date"]).where(F.col("forecast_units").isNotNull())
    actual = (
        sales.groupBy(*SERIES_KEYS, F.col("sale_date").alias("forecast_date"))
        .agg(F.sum("units_sold").alias("actual"))
        .where(F.col("actual").isNotNull())
    )
    return runs.join(actual, [*SERIES_KEYS, "forecast_date"])


def forecast_backtest(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Accuracy of every published forecast row by days ahead against actual demand.

    ``step`` is the forecast date minus the UTC issue date, plus 1. Errors are
    summed exactly in decimals.
    """
    j = forecast_vs_actual(feed, sales)
    step = (F.datediff("forecast_date", utc_date("issued_at")) + 1).cast("int")
    err = F.abs(F.col("forecast_units").cast("decimal(24,6)") - F.col("actual"))
    agg = j.groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err).alias("_err"),
        F.sum("actual").alias("_act"),
    )
    mae = F.col("_err").cast("double") / F.col("rows")
    mean_actual = F.col("_act").cast("double") / F.col("rows")
    return agg.select(
        "step", "rows", mae.alias("mae"), mean_actual.alias("mean_actual"),
        (100 * mae / F.greatest(mean_actual, F.lit(1e-6))).alias("mae_pct"),
    )


def weekly_forecast_bias(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean signed error (forecast minus actual) of published forecasts per category and week.

    Weeks start on Monday and are those of the forecast date; the category is
    the forecast row's own (NULL is its own group). A positive ``bias`` means
    the forecasts ran above demand. Sums are exact decimals; ``bias_pct`` is
    ``100 * bias / max(mean_actual, 1e-6)``.
    """
    j = forecast_vs_actual(feed, sales)
    forecast = F.col("forecast_units").cast("decimal(24,6)")
    agg = j.groupBy("category", week_start("forecast_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(forecast).alias("_fc"),
        F.sum("actual").alias("_act"),
        F.sum(forecast - F.col("actual")).alias("_err"),
    )
    per_row = [F.col(c).cast("double") / F.col("rows") for c in ("_fc", "_act", "_err")]
    mean_forecast, mean_actual, bias = per_row
    return agg.select(
        "category", "week_start", "rows",
        mean_forecast.alias("mean_forecast"), mean_actual.alias("mean_actual"), bias.alias("bias"),
        (100 * bias / F.greatest(mean_actual, F.lit(1e-6))).alias("bias_pct"),
    )


CURRENT_FORECAST_SQL = """
SELECT DISTINCT run_id, issued_at, store_id, product_id, product_name, category, forecast_date, forecast_units
FROM forecast_feed
QUALIFY (issued_at, run_id) = MAX((issued_at, run_id)) OVER (PARTITION BY store_id, product_id)
"""

FORECAST_FEED_MERGE_SQL = CURRENT_FORECAST_SQL

FORECAST_BACKTEST_SQL = with_loaded("""
, runs AS (
  SELECT DISTINCT run_id, issued_at, store_id, product_id, forecast_date, forecast_units
  FROM forecast_feed WHERE forecast_units IS NOT NULL
)
, actual AS (
  SELECT store_id, product_id, sale_date AS forecast_date, SUM(units_sold) AS actual
  FROM loaded GROUP BY ALL HAVING SUM(units_sold) IS NOT NULL
)
, j AS (
  SELECT CAST(forecast_date - CAST(timezone('UTC', issued_at) AS DATE) + 1 AS INT) AS step,
         abs(CAST(forecast_units AS DECIMAL(24,6)) - actual) AS err, actual
  FROM runs JOIN actual USING (store_id, product_id, forecast_date)
)
SELECT step, COUNT(*) AS rows,
       CAST(SUM(err) AS DOUBLE) / COUNT(*) AS mae,
       CAST(SUM(actual) AS DOUBLE) / COUNT(*) AS mean_actual,
       100 * (CAST(SUM(err) AS DOUBLE) / COUNT(*)) / greatest(CAST(SUM(actual) AS DOUBLE) / COUNT(*), 1e-6) AS mae_pct
FROM j GROUP BY step
""")

WEEKLY_FORECAST_BIAS_SQL = with_loaded("""
, runs AS (
  SELECT DISTINCT run_id, issued_at, store_id, product_id, category, forecast_date, forecast_units
  FROM forecast_feed WHERE forecast_units IS NOT NULL
)
, actual AS (
  SELECT store_id, product_id, sale_date AS forecast_date, SUM(units_sold) AS actual
  FROM loaded GROUP BY ALL HAVING SUM(units_sold) IS NOT NULL
)
, j AS (
  SELECT category, CAST(date_trunc('week', forecast_date) AS DATE) AS week_start,
         CAST(forecast_units AS DECIMAL(24,6)) AS fc, actual
  FROM runs JOIN actual USING (store_id, product_id, forecast_date)
)
SELECT category, week_start, COUNT(*) AS rows,
       CAST(SUM(fc) AS DOUBLE) / COUNT(*) AS mean_forecast,
       CAST(SUM(actual) AS DOUBLE) / COUNT(*) AS mean_actual,
       CAST(SUM(fc - actual) AS DOUBLE) / COUNT(*) AS bias,
       100 * (CAST(SUM(fc - actual) AS DOUBLE) / COUNT(*))
           / greatest(CAST(SUM(actual) AS DOUBLE) / COUNT(*), 1e-6) AS bias_pct
FROM j GROUP BY category, week_start
""")
