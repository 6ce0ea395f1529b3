"""Series lifecycle: telling closed or unlisted days from days without sales.

The calendar grid fills every day between a series' first and last sale, and
a filled day reads as zero demand. That is only true if the store was open and
the product on sale. Each grid day is therefore checked against the store
version valid that day (open from ``opened_on``, closed from ``closed_on``) and
the product catalog (listed from ``launched_on``, delisted from
``discontinued_on``).

Store status is looked up once per store and day of the store's sales span,
never per grid row, and then joined on ``(store_id, sale_date)``, so a store
with many products adds rows to the join but not to any one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.demand import CALENDAR_GRID_SQL, calendar_grid
from shelfcast.operators.store_history import as_of_versions, store_versions


def open_on(day: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """True from ``start`` (inclusive) until ``end`` (exclusive, NULL for never); NULL if ``start`` is."""
    return F.when(start.isNotNull(), (day >= start) & (end.isNull() | (day < end)))


def series_lifecycle(daily: DataFrame, directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every calendar-grid day of every series with its store and listing status.

    ``store_open`` and ``product_listed`` are NULL when the directory has no
    version of the store for that day, or the catalog does not know the
    product. ``day_kind`` is ``sold`` for observed days and, for filled days,
    ``store_closed``, ``not_listed`` (store open), ``no_sales`` (both open and
    listed) or ``unknown``.
    """
    grid = calendar_grid(daily)
    # Every day of each store's span covers every grid day of its series, without building the grid twice.
    span = daily.groupBy("store_id").agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    store_days = span.select("store_id", F.explode(F.sequence("_lo", "_hi")).alias("sale_date"))
    status = as_of_versions(store_days, store_versions(directory), attrs=["opened_on", "closed_on"]).select(
        "store_id", "sale_date", open_on(F.col("sale_date"), F.col("opened_on"), F.col("closed_on")).alias("store_open")
    )
    listing = catalog.select("product_id", "launched_on", "discontinued_on")
    j = grid.join(status, ["store_id", "sale_date"], "left").join(listing, "product_id", "left")
    listed = open_on(F.col("sale_date"), F.col("launched_on"), F.col("discontinued_on"))
    kind = (
        F.when(~F.col("filled"), "sold")
        .when(~F.col("store_open"), "store_closed")
        .when(F.col("store_open") & ~F.col("product_listed"), "not_listed")
        .when(F.col("store_open") & F.col("product_listed"), "no_sales")
        .otherwise("unknown")
    )
    return j.select(
        "store_id", "product_id", "sale_date", "total_units", "filled", "store_open", listed.alias("product_listed")
    ).withColumn("day_kind", kind)


SERIES_LIFECYCLE_SQL = CALENDAR_GRID_SQL.replace(
    "SELECT g.store_id, g.product_id, g.sale_date,", ", filled_grid AS (\nSELECT g.store_id, g.product_id, g.sale_date,", 1
) + """)
, versions AS (SELECT DISTINCT store_id, valid_from, opened_on, closed_on FROM store_directory)
, status AS (
  SELECT d.store_id, d.sale_date,
         CASE WHEN v.opened_on IS NOT NULL
              THEN d.sale_date >= v.opened_on AND (v.closed_on IS NULL OR d.sale_date < v.closed_on) END AS store_open
  FROM (SELECT DISTINCT store_id, sale_date FROM filled_grid) d
  ASOF LEFT JOIN versions v ON d.store_id = v.store_id AND d.sale_date >= v.valid_from
)
, marked AS (
  SELECT g.store_id, g.product_id, g.sale_date, g.total_units, g.filled, s.store_open,
         CASE WHEN c.launched_on IS NOT NULL
              THEN g.sale_date >= c.launched_on AND (c.discontinued_on IS NULL OR g.sale_date < c.discontinued_on)
         END AS product_listed
  FROM filled_grid g
  LEFT JOIN status s USING (store_id, sale_date)
  LEFT JOIN product_catalog c USING (product_id)
)
SELECT *, CASE WHEN NOT filled THEN 'sold'
               WHEN NOT store_open THEN 'store_closed'
               WHEN store_open AND NOT product_listed THEN 'not_listed'
               WHEN store_open AND product_listed THEN 'no_sales'
               ELSE 'unknown' END AS day_kind
FROM marked
"""
