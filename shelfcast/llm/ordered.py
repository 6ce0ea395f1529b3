"""Tables stored in one order over all partitions, so that neighbours can be found without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import new_run_dir, shuffle_partitions


def store(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to shared storage once and read them back: what follows never computes them again."""
    folder = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def store_in_order(rows: DataFrame, order: list[Column | str], job: str, dealt_by: list[Column | str] | None = None) -> DataFrame:
    """Store ``rows`` with their ``slice`` and their ``place``, which rises along ``order`` through all slices.

    Rows are dealt to slices by ranges of ``dealt_by``, the leading part of ``order`` or something shorter that
    rises with it; each slice numbers its rows without gaps. So even one very common key is spread over many slices.
    """
    n = shuffle_partitions(rows.sparkSession)
    ranged = rows.repartitionByRange(n, *(dealt_by or order)).sortWithinPartitions(*order)
    return store(ranged.withColumns({"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), job)
