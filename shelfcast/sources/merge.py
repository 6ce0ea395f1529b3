"""Incrementally merged tables: the sales table kept current load by load.

The sales table is kept by ``sale_date``. Merging a load reads only the days
the load touches, adds the load, keeps for each ``(sale_date, store_id,
product_id)`` the rows of its latest ``loaded_at`` (exact repeats collapse) and
replaces just those days. A day's key never vanishes once present, so no day
ever needs deleting.

The new days and the note that the load is merged appear together, in one step
(:mod:`shelfcast.sources.snapshots`). A load already noted is skipped; a load
cut off before is merged again from the table as it was. Rows failing the load
checks go to the quarantine, kept by load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.expressions import utc_date
from shelfcast.session import shuffle_partitions
from shelfcast.sources.sales import RAW_SALES_SCHEMA, SALES_COLUMNS, SALES_SCHEMA, to_sales_rows, validate_sales
from shelfcast.sources.snapshots import SnapshotTable

SALE_KEY = ["sale_date", "store_id", "product_id"]
QUARANTINE_SCHEMA = T.StructType(RAW_SALES_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                            T.StructField("load_id", T.StringType())])


def latest_versions(rows: DataFrame, days: int = 1) -> DataFrame:
    """For each sale key, the distinct rows carrying its latest ``loaded_at``, gathered by day.

    Rows move once: to the task of their day or, if there are fewer ``days`` than tasks, of a slice of its keys.
    """
    slices = -(-shuffle_partitions(rows.sparkSession) // max(1, days))
    rows = rows.withColumn("_slice", F.pmod(F.hash("store_id", "product_id"), F.lit(slices))).repartition("sale_date", "_slice")
    latest = F.max("loaded_at").over(Window.partitionBy("_slice", *SALE_KEY))
    rows = rows.withColumn("_latest", latest).where(F.col("loaded_at") == F.col("_latest"))
    return rows.drop("_latest").distinct().drop("_slice")


class MergedSalesTable:
    """A sales table at ``path`` that loads are merged into by sale key."""

    def __init__(self, spark: SparkSession, path: str):
        self.sales = SnapshotTable(spark, f"{path.rstrip('/')}/sales", SALES_SCHEMA, "sale_date")
        self.rejected = SnapshotTable(spark, f"{path.rstrip('/')}/quarantine", QUARANTINE_SCHEMA, "load_id")

    def read(self) -> DataFrame:
        return self.sales.read().select(*SALES_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.rejected.read()

    def merge(self, load: DataFrame, load_id: str) -> bool:
        """Merge one load of feed rows; return False if it was merged before."""
        if self.sales.has_load(load_id):
            return False
        validated = validate_sales(load).persist()
        rejected = validated.where(F.col("reason").isNotNull()).withColumn("load_id", F.lit(load_id))
        self.rejected.replace(rejected, [load_id])
        accepted = to_sales_rows(validated)
        days = [str(r.sale_date) for r in accepted.select("sale_date").distinct().collect()]
        rows = self.sales.read(days).unionByName(accepted)
        self.sales.replace(latest_versions(rows, len(days)), days, load_id, gathered=True)
        validated.unpersist()
        return True


def merge_loads(table: MergedSalesTable, raw: DataFrame, period: str = "quarter") -> MergedSalesTable:
    """Merge the feed into ``table`` in loaded_at order, one load per UTC ``period`` of ``loaded_at``."""
    periods = raw.select(F.trunc(utc_date("loaded_at"), period).alias("start")).distinct().collect()
    starts = sorted(r.start for r in periods)
    edges = [dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in starts]
    for i, start in enumerate(edges):
        load = raw.where(F.col("loaded_at") >= F.lit(start))
        if i + 1 < len(edges):
            load = load.where(F.col("loaded_at") < F.lit(edges[i + 1]))
        table.merge(load, starts[i].isoformat())
    return table
