"""Boosting and per-series model properties: laws of the fit, no leakage, typed empty results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import series
from shelfcast.functions.expressions import half_even_div


def _seasonal(n, rng):
    t = np.arange(n)
    dow = t % 7
    y = 20 + 8 * (dow >= 5) + 3 * np.sin(t / 20) + rng.normal(0, 1, n)
    return np.round(y, 0)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**5)), min_size=1, max_size=20))
def test_half_even_division_is_exact(spark, pairs):
    from fractions import Fraction
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(half_even_div("n", "d").alias("q")).collect()]
    want = [round(Fraction(n, d)) for n, d in pairs]  # Python rounds Fractions half to even
    assert got == want


def _rows(df):
    return sorted(tuple(r) for r in df.collect())
