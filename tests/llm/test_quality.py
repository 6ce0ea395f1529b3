"""The quality network on documents that it has not seen, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm import quality
from shelfcast.llm.text_arrays import text_slices


def make_documents(n):
    """Made-up prose; poor documents have a passage of deliberately corrupted text somewhere."""
    draw = random.Random(8)
    rows = []
    for i in range(n):
        words = [draw.choice(["river", "stone", "été", "walks", "under", "light"]) for _ in range(draw.randrange(40, 300))]
        poor = i % 3 == 0
        if poor:
            at = draw.randrange(len(words))
            words[at : at + 12] = [w + "%%#" for w in words[at : at + 12]]
        rows.append((i, " ".join(words), int(not poor)))
    return rows


def test_scores_unseen_documents(spark):
    rows = make_documents(700)
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("x"))
    model = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality"), F.col("doc_id") < 500)
    scores = {row.doc_id: row.score for row in quality.score_quality(table, model).collect()}
    right = sum((scores[i] >= quality.THRESHOLD) == bool(good) for i, _, good in rows[500:])
    assert right >= 0.95 * 200

    odd = [(1, None), (2, ""), (3, "river stone " * 30000), (None, "x"), (5, "river"), (5, "river")]
    found = quality.score_quality(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(found) == 6 and all(0 <= row.score <= 1 for row in found)
    assert found[0].score == found[1].score and found[4].score == found[5].score


def test_chunks_cover_each_text_and_no_other():
    texts = ["", "abc", "x" * 21, None, "é" * 9]
    (part,) = text_slices(pa.array(texts))
    halves, firsts, lasts = quality._chunks(part)
    for text, first, last in zip(texts, firsts, lasts):
        data = halves[first : last + 1].tobytes()
        assert data.rstrip(b"\0") == (text or "").encode() and len(data) >= 8


def test_one_kind_of_label_gives_its_share():
    model = quality.train_network(pa.array(["a", "b"]), np.array([1.0, 1.0]))
    assert not model.weights.any() and model.bias[0] > 0
