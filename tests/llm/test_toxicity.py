"""Maximal segments against their definition, and the classifier on documents that it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.toxicity import MAX_CHANCE, drop_toxic, fit_toxicity, maximal_segments, score_toxicity


def plain_segments(scores, offset=0):
    """Best segment first (the shortest of equals), then what lies on either side of it."""
    best = max(
        ((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0)
    )
    if best[0] <= 0:
        return []
    i, j = -best[2], -best[2] - best[1]
    middle = [(offset + i, offset + j, best[0])]
    return plain_segments(scores[:i], offset) + middle + plain_segments(scores[j:], offset + j)


def test_maximal_segments_match_their_definition():
    draw = np.random.default_rng(1)
    for _ in range(300):
        scores = draw.integers(-64, 65, draw.integers(0, 14)) + draw.random()
        got = [(s, e, round(v, 6)) for s, e, v in maximal_segments(scores)]
        assert got == [(s, e, round(v, 6)) for s, e, v in plain_segments(list(scores))]


def make_documents(n):
    """Made-up prose in which three invented insults mark toxic documents."""
    draw = random.Random(4)
    rows = []
    for i in range(n):
        words = [draw.choice("abcdefgh") + draw.choice(["an", "is", "ol"]) + str(draw.choice("xyz")) for _ in range(120)]
        toxic = i % 4 == 0
        for at in draw.sample(range(40, 80), 5) if toxic else []:
            words[at] = draw.choice(["Grubnik", "snarfle!", "wozzlé"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_scores_unseen_documents_and_odd_rows(spark):
    rows = make_documents(600)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents = table.select("doc_id", "text", F.lit("x").alias("score"))
    labels = table.select("doc_id", "toxic")
    model = fit_toxicity(documents, labels, F.col("doc_id") < 400)
    found = {row.doc_id: row for row in score_toxicity(documents, model).collect()}
    unseen = rows[400:]
    assert sum((found[i].score >= 0.7) == bool(toxic) for i, _, toxic in unseen) >= 0.97 * len(unseen)
    passages = [p for i, _, toxic in unseen if toxic for p in found[i].passages]
    by_chance = [p for p in passages if not any(w in p for w in ("Grubnik", "snarfle", "wozzlé"))]
    assert len(passages) >= 50 and len(by_chance) <= MAX_CHANCE * len(unseen)

    odd = [(1, None), (2, ""), (3, "?! 12"), (None, "grubnik"), (5, "calm " * 20000), (6, "grubnik snarfle wozzlé " * 3), (6, None)]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    assert len({row.score for row in score_toxicity(table, model).collect() if row.doc_id in (1, 2, 3)}) == 1
    assert sorted(row.doc_id or 0 for row in drop_toxic(table, model).collect()) == [0, 1, 2, 3, 5]
    assert drop_toxic(table.limit(0), model).count() == 0


def test_reads_text_without_spaces_and_words_to_their_ends(spark):
    draw = random.Random(6)
    rows = []
    for i in range(600):
        # Made-up text in one run of characters, with an invented insult somewhere in every fourth.
        signs = [chr(draw.randrange(0x4E00, 0x4E80)) for _ in range(90)]
        words = [draw.choice(["preamble", "predates", "prefixes", "preludes"]) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            at = draw.randrange(10, 70)
            signs[at : at + 6] = "\u9f98\u9f99\u9f9a\u9f9b\u9f9c\u9f9d"
            words[30:33] = ["preambling"] * 3  # as its first letters are harmless
        rows.append((i, "".join(signs) if i % 8 < 4 else " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, table, F.col("doc_id") < 400)).collect()}
    assert sum((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]) >= 0.95 * 200


def test_knows_inflected_words_by_their_start_and_discounts_repeats(spark):
    draw = random.Random(8)
    ending = lambda: "".join(draw.choices("aeioulmnrst", k=5))
    rows = []
    for i in range(900):
        # Made-up prose in which an invented insult takes many endings; some clean texts are one word over and over.
        words = [draw.choice(["bel", "cor", "dun", "fir", "gam", "hos"]) + ending() for _ in range(100)]
        if i % 4 == 0:
            for at in draw.sample(range(30, 70), 4):
                words[at] = "vrok" + ending()
        elif i % 40 == 1:
            words = [words[0]] * 300
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, table, F.col("doc_id") < 600)).collect()}
    unseen = rows[600:]
    assert all(scores[i] >= 0.7 for i, _, toxic in unseen if toxic)
    assert all(scores[i] < 0.7 for i, _, toxic in unseen if not toxic)


def test_fits_without_any_labels(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels, F.lit(True))
    assert score_toxicity(documents, model).first().score < 0.5
