"""Global positions and ranks without a single-task window.

A window ordered over a whole frame runs in one task. Here rows are instead
range-partitioned on the ordering, each partition numbers its own rows, and a
per-partition row count (one row per partition, broadcast) turns local numbers
into global ones. Range partitioning sends equal ordering keys to the same
partition, so tied rows never straddle partitions and a local rank plus the
partition's offset is the global rank.

Each row's partition and local number are stored with it by a reliable checkpoint before anything is
counted, so offsets and numbers always speak of the same partitions, whatever is recomputed later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir, shuffle_partitions


def with_position(df: DataFrame, order: list, name: str = "position", ties: bool = False) -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    With ``ties=False`` the order must be total and positions are row numbers.
    With ``ties=True`` rows equal in ``order`` share a position and leave a gap
    after them (SQL ``RANK``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).withColumn("_pid", F.spark_partition_id())
    if ties:
        local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(*order)))
    else:
        # Rows are already where they belong: number them in the sorted partition, with no
        # further shuffle. The id carries the partition in its upper bits and the row's
        # index within the partition in its lower 33 bits.
        index = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        local = ranged.sortWithinPartitions(*order).withColumn("_local", index + 1)
    local = local.checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_local", "_offset")
