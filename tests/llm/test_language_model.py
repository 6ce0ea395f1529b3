"""The word-frequency base against plain counting, and the model as a probability distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import language_model
from shelfcast.llm.language_model import fit_letters, fit_parent, letter_chances, score_texts, seat_pairs


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def make_documents():
    draw = random.Random(1)
    syllables = ["ka", "Lo", "mé", "tri", "un", "ö"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows = [(i, "  ".join(word() for _ in range(draw.randrange(60)))) for i in range(300)]
    return rows + [(400, None), (401, ""), (402, " \n "), (404, "zzz qqq"), (405, "the " * 30000), (10, rows[10][1]), (10, rows[10][1])]


def test_base_matches_plain_counts_and_model_beats_it(spark):
    rows = make_documents()
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as n")
    counts = Counter(t for i, text in rows if i % 7 != 2 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = Counter(
        (i, len(own), sum(counts[t] > 0 for t in own), n, round(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), 4))
        for i, text in rows for own in [tokens(text)]
    )
    found = score_texts(table, F.col("doc_id") % 7 != 2).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    unseen = [r for r in found if not r.training and r.doc_id < 400]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in found)


def test_empty_table_and_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_texts(table, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert score_texts(table.limit(0), F.lit(True)).count() == 0


def test_each_letter_context_is_a_distribution():
    draw = np.random.default_rng(4)
    cells = np.unique(draw.integers(0, 2**12, 3000) << 8 | draw.integers(97, 110, 3000))
    letters = fit_letters(cells, draw.integers(1, 10**7, len(cells)))
    for context in [*(cells[:40] >> 8).tolist(), 5, 0]:
        assert abs(letter_chances(letters, context * 256 + np.arange(256)).sum() - 1) < 1e-3
    often = letter_chances(fit_letters(np.array([97, 98]), np.array([900_000, 100_000])), np.array([97]))
    assert abs(often[0] - 0.9) < 0.01


def plain_chances(pairs, size, draw, sweeps=300, burn_in=100):
    """Chance of each word after each word, seating one customer after another at single tables."""
    d, s = language_model.DISCOUNT, language_model.STRENGTH
    inner, outer = {}, {}  # tables by context and dish, each a list of customers

    def leave(tables, at):
        tables[at] -= 1
        if not tables[at]:
            del tables[at]
            return True

    def chance_outer(w):
        total, own = sum(sum(t) for t in outer.values()), outer.get(w, [])
        return (sum(own) - d * len(own) + (s + d * sum(map(len, outer.values()))) / size) / (s + total)

    def chance(u, w):
        own, here = inner.get((u, w), []), [t for (v, _), t in inner.items() if v == u]
        return (sum(own) - d * len(own) + (s + d * sum(map(len, here))) * chance_outer(w)) / (s + sum(map(sum, here)))

    def sit(tables, opening):
        where = draw.choices(range(len(tables) + 1), [t - d for t in tables] + [opening])[0]
        if where < len(tables):
            tables[where] += 1
            return False
        tables.append(1)
        return True

    def enter(u, w):
        here = sum(len(t) for (v, _), t in inner.items() if v == u)
        if sit(inner.setdefault((u, w), []), (s + d * here) * chance_outer(w)):
            sit(outer.setdefault(w, []), (s + d * sum(map(len, outer.values()))) / size)

    for u, w in pairs:
        enter(u, w)
    mean = np.zeros((size, size))
    for sweep in range(sweeps):
        for u, w in pairs:
            tables = inner[u, w]
            if leave(tables, draw.choices(range(len(tables)), tables)[0]):
                leave(outer[w], draw.choices(range(len(outer[w])), outer[w])[0])
            enter(u, w)
        if sweep >= burn_in:
            mean += [[chance(u, w) for w in range(size)] for u in range(size)]
    return mean / (sweeps - burn_in)


def test_word_chances_match_seating_customers_one_by_one():
    draw = random.Random(2)
    chain = [0]
    for _ in range(150):
        chain.append((chain[-1] * 2 + draw.choice([0, 0, 0, 1, 1, 3])) % 6)
    chain.append(0)
    pairs = list(zip(chain, chain[1:]))
    cells, n = np.unique([u << 16 | w for u, w in pairs], return_counts=True)
    counts = np.bincount(chain[:-1], minlength=6)
    own, taken = seat_pairs(cells, n, counts, 1)
    parent = fit_parent(np.bincount(cells & 0xFFFF, taken, 6))
    weights = (language_model.STRENGTH + language_model.DISCOUNT * np.bincount(cells >> 16, taken, 6)) / (language_model.STRENGTH + counts)
    found = weights[:, None] * parent
    found[cells >> 16, cells & 0xFFFF] += own
    assert np.allclose(found.sum(axis=1), 1)
    assert np.abs(found - plain_chances(pairs, 6, draw)).max() < 0.04


def test_word_order_matters(spark):
    draw = random.Random(5)
    names = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(200):
        at, text = draw.randrange(40), []
        for _ in range(60):
            at = (3 * at + draw.randrange(3)) % 40
            text.append(names[at])
        rows.append((i, " ".join(text)))
        rows.append((1000 + i, " ".join(draw.sample(text, len(text)))))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {row.doc_id: row.score for row in score_texts(table, F.expr("doc_id < 150")).collect()}
    assert all(scores[i] > scores[1000 + i] + 20 for i in range(150, 200))


def test_portions_and_parts_hardly_change_scores(spark, monkeypatch):
    table = spark.createDataFrame(make_documents(), "doc_id long, text string").where("doc_id < 300 and doc_id != 10")
    scores = lambda: {row.doc_id: row.score for row in score_texts(table, F.col("doc_id") % 7 != 2).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "PORTION_BYTES", 2000)
    parts = scores()
    assert whole.keys() == parts.keys() and all(abs(parts[i] - whole[i]) < 1 + 0.03 * abs(whole[i]) for i in whole)
