"""Loads, merges, sinks and streams: idempotence, order independence and exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from helpers import raw_frame, raw_row
from shelfcast.operators.forecast_feed import FEED_COLUMNS, FORECAST_FEED_SCHEMA, current_forecast
from shelfcast.sources.merge import MergedSalesTable, latest_versions
from shelfcast.sources.sales import SALES_SCHEMA, accepted_sales, load_sales
from shelfcast.streaming.forecast_merge import maintain_current_forecast

T0 = dt.datetime(2025, 1, 2, 1, tzinfo=dt.timezone.utc)


def _rows():
    late = T0 + dt.timedelta(days=40)
    return [
        raw_row("2025-01-01", 5, loaded=T0),
        raw_row("2025-01-01", 5, loaded=T0),                      # batch sent twice
        raw_row("2025-01-01", 7, loaded=late),                    # restated later
        raw_row("2025-01-01", 2, product="P2", loaded=T0),
        raw_row("2025-01-01", 3, product="P2", name="p2", loaded=T0),  # two rows share the latest load
        raw_row("2025-01-02", 1, store=None, loaded=T0),          # rejected
    ]


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_order_and_split_independent(spark):
    rows = _rows()
    expect = _as_set(latest_versions(accepted_sales(raw_frame(spark, rows))))
    for split in ([rows], [rows[:2], rows[2:]], [rows[3:], rows[:3]], [[r] for r in reversed(rows)]):
        table = MergedSalesTable(spark, tempfile.mkdtemp(prefix="merge-"))
        for i, part in enumerate(split):
            table.merge(raw_frame(spark, part), f"load-{i}")
        assert _as_set(table.read()) == expect
        assert table.merge(raw_frame(spark, split[0]), "load-0") is False
        assert table.quarantine().count() == 1


def test_merging_a_load_again_changes_nothing(spark):
    table = MergedSalesTable(spark, tempfile.mkdtemp(prefix="merge-"))
    table.merge(raw_frame(spark, _rows()), "a")
    first = _as_set(table.read())
    table.merge(raw_frame(spark, _rows()), "b")
    assert _as_set(table.read()) == first


def test_full_load_replaces_the_table(spark):
    base = tempfile.mkdtemp(prefix="load-")
    r1 = load_sales(spark, raw_frame(spark, _rows()), base, namespace="load_test")
    r2 = load_sales(spark, raw_frame(spark, _rows()), base, namespace="load_test")
    assert r1.loaded_rows == r2.loaded_rows == 5 and r2.rejected_rows == 1


def _land(spark, rows, folder):
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_streamed_forecasts_equal_the_batch_merge(spark):
    base = tempfile.mkdtemp(prefix="stream-")

    def run(run_id, issued, product, days):
        row = {"run_id": run_id, "issued_at": T0 + dt.timedelta(days=issued), "store_id": "S1", "product_id": product,
               "product_name": "Dahi", "category": None}
        return [tuple({**row, "forecast_date": dt.date(2025, 1, 3 + d), "forecast_units": float(run_id + d)}[name]
                      for name in FORECAST_FEED_SCHEMA.names) for d in range(days)]

    # A later run replaces the first; an older one that lands late changes nothing.
    landings = [run(1, 0, "P1", 3) + run(1, 0, "P2", 2), run(3, 7, "P1", 2), run(2, 3, "P1", 3) + run(1, 0, "P2", 2)]
    for rows in landings:
        spark.createDataFrame(rows, FORECAST_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        table = maintain_current_forecast(spark, f"{base}/in", f"{base}/current", f"{base}/ckpt")
    feed = spark.createDataFrame(sum(landings, []), FORECAST_FEED_SCHEMA).select(*FEED_COLUMNS)
    expect = sorted(map(str, current_forecast(feed).collect()))
    assert len(expect) == 4 and sorted(map(str, table.read().collect())) == expect
