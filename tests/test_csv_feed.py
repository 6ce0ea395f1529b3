"""CSV sales feeds: columns by name, exact values, unreadable records set aside one by one, all or nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from helpers import raw_frame, raw_row
from shelfcast.sources.sales import accepted_sales, load_sales

HEADER = "promo_note,store_id,date,product_id,store_name,region,product_name,category,on_promotion,stockout_flag,unit_price_inr,units_sold,revenue_inr"


def _csv(*lines):
    folder = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(folder, "feed.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_load_cut_off_leaves_the_old_table(spark):
    base = tempfile.mkdtemp(prefix="load-")
    load_sales(spark, raw_frame(spark, [raw_row("2025-01-01", 5)]), base, "cut_off")
    before = _rows(spark.table("cut_off.sales"))
    fails = F.when(F.col("units_sold") == 7, F.raise_error(F.lit("cut off")).cast("string")).otherwise(F.col("region"))
    feed = raw_frame(spark, [raw_row("2025-01-02", 6), raw_row("2025-01-03", 7)]).repartition(2).withColumn("region", fails)
    with pytest.raises(PySparkException, match="cut off"):
        load_sales(spark, feed, base, "cut_off")
    assert _rows(spark.table("cut_off.sales")) == before
    load_sales(spark, spark.table("cut_off.sales").withColumns({c: F.col(c).cast("int") for c in ("on_promotion", "stockout_flag")}), base, "cut_off")
    assert _rows(spark.table("cut_off.sales")) == before
