"""Streaming maintenance of the current-forecast table as forecast runs land.

Each micro-batch of forecast rows is merged with the current table by series:
the union is reduced with the same rule as the batch merge (latest
``issued_at``, then larger ``run_id``), so a run spread over several batches
accumulates, a run older than the series' current one changes nothing, and
replaying a batch gives the same table. The table is kept by buckets of
series, and a batch replaces only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.operators.forecast_feed import FEED_COLUMNS, FORECAST_FEED_SCHEMA, current_forecast
from shelfcast.sources.snapshots import SnapshotTable, series_bucket
from shelfcast.streaming.sales_ingest import feed_stream, run_stream


BUCKET = T.StructField("bucket", T.IntegerType())


class CurrentForecastTable:
    """The current forecast of every series at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType([FORECAST_FEED_SCHEMA[name] for name in FEED_COLUMNS] + [BUCKET])
        self.table = SnapshotTable(spark, path, schema, BUCKET.name)

    def read(self) -> DataFrame:
        return self.table.read().select(*FEED_COLUMNS)

    def merge(self, rows: DataFrame) -> None:
        """Add forecast rows and keep each series' latest run."""
        buckets = [str(r.bucket) for r in rows.select(series_bucket().alias("bucket")).distinct().collect()]
        known = self.table.read(buckets).select(*FEED_COLUMNS)
        merged = current_forecast(known.unionByName(rows.select(*FEED_COLUMNS)))
        self.table.replace(merged.withColumn(BUCKET.name, series_bucket()), buckets)


def maintain_current_forecast(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files: int = 1,
    available_now: bool = True,
) -> CurrentForecastTable:
    """Merge every landed forecast file into the current-forecast table."""
    table = CurrentForecastTable(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    builder = feed_stream(spark, source_dir, FORECAST_FEED_SCHEMA, max_files).writeStream.foreachBatch(apply)
    run_stream(builder, checkpoint_dir, available_now)
    return table
