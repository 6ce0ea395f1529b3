"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import neighbours
from shelfcast.llm.neighbours import nearest


def brute_force(rows, k=5):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    units = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    out = {}
    for q in sorted(i for i in units if i % 50 == 0):
        scores = sorted((-round(float(units[q] @ v), 12), i) for i, v in units.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=12).round(3).tolist()) for i in range(2500)]
    rows += [(i, [1.0] * 12) for i in range(3000, 3160)]  # one vector again and again
    rows += [(4000, None), (4050, [0.0] * 12), (4100, [float("nan")] * 12), (4150, [None] * 12), (4200, [1.0] * 11), (4250, []), (4300, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    want = brute_force([(i, v) for i, v in rows if i < 4000])
    got = {}
    for row in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    assert [i for i, _ in got[3000]] == [3001, 3002, 3003, 3004, 3005] and [i for i, _ in got[3100]] == [3000, 3001, 3002, 3003, 3004]
    for q, found in got.items():
        exact = dict(want[q])
        assert all(abs(s - exact[i]) < 1e-6 for i, s in found if i in exact)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.0, 2.0]), (7, [0.0, 2.0]), (9, [3.0, 3.0])], "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 9, 0.707107), (0, 2, 7, 0.0)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_blocks_of_a_leaf_give_the_same_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(4)
    table = spark.createDataFrame([(i, draw.normal(size=6).tolist()) for i in range(600)], "vec_id long, embedding array<double>")
    find = lambda: sorted((r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in nearest(table, F.col("vec_id") % 50 == 0).collect())
    whole = find()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 3)
    assert len(whole) == 60 and find() == whole
