"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives
from shelfcast.llm.hard_negatives import Coded, encode, intervals, mine_negatives, rotation

SCHEMA = "vec_id long, label int, embedding array<double>"


def every_pair(rows, every=100, positives=5, negatives=10):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for anchor in (i for i in usable if i % every == 0):
        ranked = sorted((-score(anchor, i), i) for i in usable if i != anchor)
        same = [(s, i) for s, i in ranked if usable[i][0] == usable[anchor][0]]
        other = [(s, i) for s, i in ranked if usable[i][0] != usable[anchor][0]]
        for p, positive in same[:positives]:
            hard = [(s, i) for s, i in other if 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return out


def mined(spark, rows, schema=SCHEMA):
    found = mine_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 100 == 0).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def test_equals_scoring_every_pair(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(4)), (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(draw.normal(size=(900, 20)))]
    rows += [(i, i % 3, [0.25] * 20) for i in range(1000, 1400)]  # one vector under several labels
    rows += [(1500, None, [1.0] * 20), (1600, 1, None), (1700, 1, [None] * 20), (1800, 1, [math.nan] * 20), (1900, 1, [math.inf] * 20)]
    want = every_pair(rows)
    assert len(want) > 300 and mined(spark, rows) == want
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    assert mined(spark, rows) == want


def test_few_rows_extra_columns_and_none(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [0.5, 0.5]), (3, 2, [9.0, 9.0]), (None, 2, [0.5, 0.5]), (4, 2, [0.5]), (5, 2, [])]
    table = [(*row, 7, "x") for row in rows]
    got = mined(spark, table, f"{SCHEMA}, rank int, score string")
    assert got == {(0, 1, 1, 2, 256 * 256 + 128 * 256, 256 * 128 + 128 * 128)}
    assert mined(spark, [(0, 1, [1.0]), (1, 2, [1.0])]) == set()
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_intervals_hold_every_score_and_are_narrow():
    draw = np.random.default_rng(8)
    vectors = np.floor(256 * draw.normal(size=(500, 70))).astype(np.int64)
    codes, alignments, remainders = encode(vectors.astype(float), rotation(70))
    table = Coded(np.arange(500), np.zeros(500), vectors, codes, alignments, remainders)
    for anchor in range(20):
        low, high = intervals(anchor, table, table)
        scores = vectors @ vectors[anchor]
        assert (low <= scores).all() and (scores <= high).all()
        norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(vectors[anchor])
        assert ((high - low) / norms).mean() < 0.25
