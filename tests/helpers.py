"""Builders of small hand-made sales and forecast rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfcast.operators.forecast_feed import FORECAST_FEED_SCHEMA
from shelfcast.sources.sales import RAW_SALES_SCHEMA, accepted_sales

LOADED = dt.datetime(2025, 1, 1, 2, 0, tzinfo=dt.timezone.utc)


def raw_row(day, units, store="S0000001", product="P100001", name="Curd", category="Dairy",
            promo=0, stockout=0, price="10.00", revenue=None, loaded=LOADED, store_name="Store One", region="North"):
    u = None if units is None else Decimal(str(units)).quantize(Decimal("0.01"))
    p = None if price is None else Decimal(price)
    rev = revenue if revenue is not None else (None if u is None or p is None else (u * p).quantize(Decimal("0.01")))
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day, store, store_name, region, product, name, category, u, promo, stockout, p,
            None if rev is None else Decimal(str(rev)), loaded)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SALES_SCHEMA)


def sales_frame(spark, rows):
    return accepted_sales(raw_frame(spark, rows))


def series(start, values, **kw):
    d0 = dt.date.fromisoformat(start)
    return [raw_row(d0 + dt.timedelta(days=i), v, **kw) for i, v in enumerate(values)]


def forecast_frame(spark, rows):
    """rows: (run_id, issued_at, store, product, name, category, date, units)."""
    return spark.createDataFrame(rows, FORECAST_FEED_SCHEMA)
