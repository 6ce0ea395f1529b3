"""Model features of each store-product series, eligibility and the holdout split.

Every feature is a window over one series in series order (date, then name
and category, NULLs first), and all of them share one window specification,
so Spark sorts each series once. Lags and frames count rows, not days.
A row's own units never enter its features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import SERIES_KEYS
from shelfcast.functions.expressions import calendar_features, is_weekend
from shelfcast.operators.demand import DAILY_DEMAND_BODY, series_window
from shelfcast.sources.sales import with_loaded

FEATURES = ["dow", "month", "is_weekend", "on_promotion", "lag_7", "lag_14", "roll_7_mean", "roll_14_mean"]
ROW_KEYS = ["store_id", "product_id", "product_name", "category", "sale_date"]
FEATURE_COLUMNS = ROW_KEYS + ["units"] + FEATURES
LAGS = (7, 14)
WINDOWS = (7, 14)
MIN_ROWS = 60
HOLDOUT_DAYS = 14
HORIZON = 14


def _lag(n: int) -> F.Column:
    return F.lag("total_units", n).over(series_window()).cast("double")


def _full_mean(n: int) -> F.Column:
    """Mean of exactly the ``n`` previous rows; NULL if any is missing or NULL."""
    frame = series_window().rowsBetween(-n, -1)
    total = F.sum("total_units").over(frame)
    return F.when(F.count("total_units").over(frame) == n, total.cast("double") / n)


def lag_features(daily: DataFrame) -> DataFrame:
    """Units 7 and 14 rows earlier in the series."""
    return daily.select(
        *ROW_KEYS,
        F.col("total_units").cast("double").alias("units"),
        *[_lag(n).alias(f"lag_{n}") for n in LAGS],
    )


def rolling_features(daily: DataFrame) -> DataFrame:
    """Mean units of exactly the previous 7 and 14 rows (partial windows give NULL)."""
    return daily.select(
        *ROW_KEYS,
        F.col("total_units").cast("double").alias("units"),
        *[_full_mean(n).alias(f"roll_{n}_mean") for n in WINDOWS],
    )


def feature_table(daily: DataFrame, with_position: bool = False) -> DataFrame:
    """All eight model features for every daily row; the label is ``units``.

    With ``with_position`` the row's 1-based position in its series is kept as
    ``pos``, for operators that need the series order after a shuffle.
    """
    cols = [
        *ROW_KEYS,
        F.col("total_units").cast("double").alias("units"),
        *calendar_features("sale_date"),
        F.col("had_promotion").alias("on_promotion"),
        *[_lag(n).alias(f"lag_{n}") for n in LAGS],
        *[_full_mean(n).alias(f"roll_{n}_mean") for n in WINDOWS],
    ]
    if with_position:
        cols.append(F.row_number().over(series_window()).alias("pos"))
    return daily.select(*cols)


def is_complete() -> F.Column:
    cond = F.col("units").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with a label and all eight features; drops each series' first 14."""
    return features.where(is_complete())


def min_history(complete: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Complete rows of series with at least ``min_rows`` complete rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS))
    return complete.withColumn("_n", n).where(F.col("_n") >= min_rows).drop("_n")


def holdout_split(eligible: DataFrame, n: int = HOLDOUT_DAYS) -> DataFrame:
    """Flag each series' last ``n`` rows in series order as validation (``is_holdout``)."""
    desc = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.col("sale_date").desc(),
        F.col("product_name").desc_nulls_last(),
        F.col("category").desc_nulls_last(),
    )
    return eligible.withColumn("is_holdout", F.row_number().over(desc) <= n)


def series_attributes(daily: DataFrame) -> DataFrame:
    """Per series: last sale date, and name and category of its first row in series order."""
    first_key = F.struct(
        F.col("sale_date"),
        F.col("product_name").isNotNull(),
        F.col("product_name"),
        F.col("category").isNotNull(),
        F.col("category"),
    )
    first = F.min_by(F.struct("product_name", "category"), first_key)
    return daily.groupBy(*SERIES_KEYS).agg(F.max("sale_date").alias("last_date"), first.alias("_first")).select(
        *SERIES_KEYS, "last_date", "_first.product_name", "_first.category"
    )


def series_eligibility(daily: DataFrame, min_rows: int = MIN_ROWS, tail: int = HORIZON) -> DataFrame:
    """Per series: history length, complete rows, date span, and whether it can be modelled.

    ``eligible`` needs ``min_rows`` complete rows; ``forecastable`` also needs
    non-NULL units on the last ``tail`` rows, which seed the recursive forecast.
    """
    f = feature_table(daily).withColumn("_complete", is_complete()).withColumn(
        "_rn_desc", F.row_number().over(_desc_window())
    )
    agg = f.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.count(F.when(F.col("_complete"), 1)).alias("complete_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.when((F.col("_rn_desc") <= tail) & F.col("units").isNotNull(), 1)).alias("_tail_ok"),
    )
    eligible = F.col("complete_rows") >= min_rows
    return agg.select(
        *SERIES_KEYS, "daily_rows", "complete_rows", "first_date", "last_date",
        eligible.alias("eligible"),
        (eligible & (F.col("_tail_ok") == tail)).alias("forecastable"),
    )


def _desc_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy(
        F.col("sale_date").desc(),
        F.col("product_name").desc_nulls_last(),
        F.col("category").desc_nulls_last(),
    )


def _tail_stats(daily: DataFrame, min_rows: int, tail: int) -> DataFrame:
    """The last ``tail`` units of each forecastable series, newest first, as decimals."""
    f = (
        daily.withColumn("_complete", is_complete_daily())
        .withColumn("_rn_desc", F.row_number().over(_desc_window()))
    )
    agg = f.groupBy(*SERIES_KEYS).agg(
        F.count(F.when(F.col("_complete"), 1)).alias("_complete_rows"),
        F.max("sale_date").alias("last_date"),
        F.count(F.when((F.col("_rn_desc") <= tail) & F.col("total_units").isNotNull(), 1)).alias("_tail_ok"),
        F.sort_array(
            F.collect_list(F.when(F.col("_rn_desc") <= tail, F.struct(F.col("_rn_desc"), F.col("total_units"))))
        ).alias("_tail"),
    )
    return agg.where((F.col("_complete_rows") >= min_rows) & (F.col("_tail_ok") == tail)).select(
        *SERIES_KEYS, "last_date", F.transform("_tail", lambda s: s["total_units"]).alias("tail")
    )


def is_complete_daily() -> F.Column:
    """Completeness of a daily row's features, computed from the daily columns."""
    w = series_window()
    lagged = [F.lag("total_units", n).over(w).isNotNull() for n in LAGS]
    full = [F.count("total_units").over(w.rowsBetween(-n, -1)) == n for n in WINDOWS]
    cond = F.col("total_units").isNotNull() & F.col("had_promotion").isNotNull()
    for c in lagged + full:
        cond = cond & c
    return cond


def next_step_features(daily: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Features of the day after each eligible series ends, with no promotion.

    Lags are the 7th and 14th units from the end, means are over the last 7
    and 14 units. Series with a NULL among their last 14 units are left out.
    """
    t = _tail_stats(daily, min_rows, HORIZON)
    d = F.date_add("last_date", 1)
    tail = F.col("tail")

    def mean_of(n: int) -> F.Column:
        s = F.aggregate(F.slice(tail, 1, n), F.lit(0).cast("decimal(30,2)"), lambda acc, x: (acc + x).cast("decimal(30,2)"))
        return s.cast("double") / n

    return t.select(
        *SERIES_KEYS,
        d.alias("forecast_date"),
        F.weekday(d).alias("dow"),
        F.month(d).alias("month"),
        is_weekend(d).alias("is_weekend"),
        F.lit(0).alias("on_promotion"),
        tail[6].cast("double").alias("lag_7"),
        tail[13].cast("double").alias("lag_14"),
        mean_of(7).alias("roll_7_mean"),
        mean_of(14).alias("roll_14_mean"),
    )


def baseline_recursive_forecast(daily: DataFrame, min_rows: int = MIN_ROWS, horizon: int = HORIZON) -> DataFrame:
    """Model-free forecast: each step is the mean of the values 7 and 14 rows back, floored at 0.

    From step 8 on the value 7 rows back is the series' own earlier forecast,
    unrounded. Arithmetic stays in decimals, so the half-to-even rounding to
    one place is exact. Built from array expressions: no Python runs.
    """
    t = _tail_stats(daily, min_rows, 14)
    # tail[i] is the (i+1)-th value from the end; oldest first below.
    hist = F.reverse(F.col("tail"))
    steps = []
    for k in range(1, horizon + 1):
        back7 = hist[k + 6] if k <= 7 else None
        back14 = hist[k - 1]
        steps.append((k, back7, back14))
    zero = F.lit(0).cast("decimal(38,6)")
    values = []
    for k, back7, back14 in steps:
        b7 = back7 if back7 is not None else values[k - 8]
        raw = (b7.cast("decimal(38,6)") + back14.cast("decimal(38,6)")) * F.lit(0.5).cast("decimal(2,1)")
        values.append(F.greatest(raw.cast("decimal(38,6)"), zero))
    arr = F.array(*[v.cast("decimal(38,6)") for v in values])
    exploded = t.select(*SERIES_KEYS, "last_date", F.posexplode(arr).alias("_i", "_v"))
    return exploded.select(
        *SERIES_KEYS,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add("last_date", F.col("_i") + 1).alias("forecast_date"),
        F.bround("_v", 1).cast("double").alias("forecast_units"),
    )


# DuckDB statements over ``sales_raw``.
FEATURE_BODY = """
, daily AS (""" + DAILY_DEMAND_BODY + """)
, feat AS (
  SELECT store_id, product_id, product_name, category, sale_date,
         CAST(total_units AS DOUBLE) AS units,
         CAST(isodow(sale_date) - 1 AS INT) AS dow,
         CAST(month(sale_date) AS INT) AS month,
         CAST(isodow(sale_date) >= 6 AS INT) AS is_weekend,
         had_promotion AS on_promotion,
         CAST(LAG(total_units, 7) OVER w AS DOUBLE) AS lag_7,
         CAST(LAG(total_units, 14) OVER w AS DOUBLE) AS lag_14,
         CASE WHEN COUNT(total_units) OVER w7 = 7 THEN CAST(SUM(total_units) OVER w7 AS DOUBLE) / 7 END AS roll_7_mean,
         CASE WHEN COUNT(total_units) OVER w14 = 14 THEN CAST(SUM(total_units) OVER w14 AS DOUBLE) / 14 END AS roll_14_mean,
         ROW_NUMBER() OVER w AS pos,
         ROW_NUMBER() OVER wd AS rn_desc
  FROM daily
  WINDOW w AS (PARTITION BY store_id, product_id
               ORDER BY sale_date, product_name ASC NULLS FIRST, category ASC NULLS FIRST),
         w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         wd AS (PARTITION BY store_id, product_id
                ORDER BY sale_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST)
)
, complete AS (
  SELECT * FROM feat
  WHERE units IS NOT NULL AND on_promotion IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL
    AND roll_7_mean IS NOT NULL AND roll_14_mean IS NOT NULL
)
, eligible AS (
  SELECT * FROM complete
  WHERE (store_id, product_id) IN (
    SELECT (store_id, product_id) FROM complete GROUP BY ALL HAVING COUNT(*) >= 60)
)
"""

FEATURE_COLS_SQL = (
    "store_id, product_id, product_name, category, sale_date, units, dow, month, is_weekend, "
    "on_promotion, lag_7, lag_14, roll_7_mean, roll_14_mean"
)

FEATURE_TABLE_SQL = with_loaded(FEATURE_BODY + f"SELECT {FEATURE_COLS_SQL} FROM feat")
LAG_FEATURES_SQL = with_loaded(
    FEATURE_BODY + "SELECT store_id, product_id, product_name, category, sale_date, units, lag_7, lag_14 FROM feat"
)
ROLLING_FEATURES_SQL = with_loaded(
    FEATURE_BODY
    + "SELECT store_id, product_id, product_name, category, sale_date, units, roll_7_mean, roll_14_mean FROM feat"
)
COMPLETE_ROWS_SQL = with_loaded(FEATURE_BODY + f"SELECT {FEATURE_COLS_SQL} FROM complete")
MIN_HISTORY_SQL = with_loaded(FEATURE_BODY + f"SELECT {FEATURE_COLS_SQL} FROM eligible")
HOLDOUT_SPLIT_SQL = with_loaded(FEATURE_BODY + f"""
SELECT {FEATURE_COLS_SQL},
       ROW_NUMBER() OVER (PARTITION BY store_id, product_id
                          ORDER BY sale_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) <= 14
         AS is_holdout
FROM eligible
""")

SERIES_ATTRIBUTES_SQL = with_loaded("""
, daily AS (""" + DAILY_DEMAND_BODY + """)
SELECT store_id, product_id, MAX(sale_date) AS last_date,
       arg_min_null(product_name, (sale_date, product_name IS NOT NULL, product_name, category IS NOT NULL, category)) AS product_name,
       arg_min_null(category, (sale_date, product_name IS NOT NULL, product_name, category IS NOT NULL, category)) AS category
FROM daily GROUP BY ALL
""")

SERIES_ELIGIBILITY_SQL = with_loaded(FEATURE_BODY + """
SELECT store_id, product_id, COUNT(*) AS daily_rows,
       COUNT(*) FILTER (WHERE units IS NOT NULL AND on_promotion IS NOT NULL AND lag_7 IS NOT NULL
                        AND lag_14 IS NOT NULL AND roll_7_mean IS NOT NULL AND roll_14_mean IS NOT NULL) AS complete_rows,
       MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       complete_rows >= 60 AS eligible,
       complete_rows >= 60 AND COUNT(*) FILTER (WHERE rn_desc <= 14 AND units IS NOT NULL) = 14 AS forecastable
FROM feat GROUP BY store_id, product_id
""")

TAIL_BODY = FEATURE_BODY + """
, kept AS (
  SELECT store_id, product_id FROM feat
  WHERE (store_id, product_id) IN (SELECT (store_id, product_id) FROM eligible)
  GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE rn_desc <= 14 AND units IS NOT NULL) = 14
)
, tail AS (
  SELECT f.* FROM feat f JOIN kept k ON f.store_id = k.store_id AND f.product_id = k.product_id
)
"""

NEXT_STEP_FEATURES_SQL = with_loaded(TAIL_BODY + """
SELECT store_id, product_id, CAST(MAX(sale_date) + INTERVAL 1 DAY AS DATE) AS forecast_date,
       CAST(isodow(MAX(sale_date) + INTERVAL 1 DAY) - 1 AS INT) AS dow,
       CAST(month(MAX(sale_date) + INTERVAL 1 DAY) AS INT) AS month,
       CAST(isodow(MAX(sale_date) + INTERVAL 1 DAY) >= 6 AS INT) AS is_weekend,
       0 AS on_promotion,
       MAX(units) FILTER (WHERE rn_desc = 7) AS lag_7,
       MAX(units) FILTER (WHERE rn_desc = 14) AS lag_14,
       CAST(SUM(CAST(units AS DECIMAL(20,2))) FILTER (WHERE rn_desc <= 7) AS DOUBLE) / 7 AS roll_7_mean,
       CAST(SUM(CAST(units AS DECIMAL(20,2))) FILTER (WHERE rn_desc <= 14) AS DOUBLE) / 14 AS roll_14_mean
FROM tail GROUP BY store_id, product_id
""")

# The recursion v[k] = max(0, (v[k-7] + v[k-14]) / 2) as a recursive CTE that
# carries the last 14 values (oldest first), in exact decimals.
BASELINE_RECURSIVE_FORECAST_SQL = with_loaded(TAIL_BODY + """
, seed AS (
  SELECT store_id, product_id, MAX(sale_date) AS last_date,
         list(CAST(units AS DECIMAL(38,6)) ORDER BY rn_desc DESC) AS hist
  FROM tail WHERE rn_desc <= 14 GROUP BY ALL
)
, steps(store_id, product_id, last_date, step, v, hist) AS (
  SELECT store_id, product_id, last_date, 0, CAST(NULL AS DECIMAL(38,6)), hist FROM seed
  UNION ALL
  SELECT store_id, product_id, last_date, step + 1, nv, list_append(hist[2:], nv)
  FROM (SELECT *, greatest(CAST(0 AS DECIMAL(38,6)),
                           CAST((hist[8] + hist[1]) * 0.5 AS DECIMAL(38,6))) AS nv FROM steps)
  WHERE step < 14
)
SELECT store_id, product_id, CAST(step AS INT) AS step,
       CAST(last_date + step * INTERVAL 1 DAY AS DATE) AS forecast_date,
       CAST(round_even(v, 1) AS DOUBLE) AS forecast_units
FROM steps WHERE step > 0
""", recursive=True)
