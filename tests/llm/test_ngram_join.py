"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from shelfcast.llm import ngram_join
from shelfcast.llm.components import connected_components
from shelfcast.llm.ngram_join import keep_one_per_group, similarity_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(documents):
    sets = {doc_id: shingles(text) for doc_id, text in documents}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return sorted((doc_id, len(sets[doc_id]), group[doc_id]) for doc_id in sets)


def make_documents():
    draw = random.Random(2)
    some = lambda n: [draw.choice("abcdefghijklmnop") + str(draw.randrange(60)) for _ in range(n)]
    passage, documents = some(60), []
    for _ in range(25):
        text = some(draw.choice([3, 8, 60, 300])) + passage * draw.randrange(2)
        for _ in range(draw.randrange(1, 9)):
            documents.append((1000 - len(documents), " ".join(text)))
            text = list(text)
            for _ in range(draw.randrange(1 + len(text) // 40)):
                text[draw.randrange(len(text))] = "changed"
    documents += [(2000, None), (2001, " \t"), (2002, "One two"), (2003, "one  TWO"), (2004, "one two three"), (2005, "")]
    return documents


def test_groups_match_all_pairs(spark, monkeypatch):
    documents = make_documents()
    want = expected(documents)
    assert len({row[2] for row in want}) < 0.7 * len(want)
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as tile", "2 as component")
    assert sorted(map(tuple, similarity_groups(table).collect())) == want
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 3)
    assert sorted(map(tuple, similarity_groups(table).collect())) == want


def test_keeps_one_of_each_group_and_rows_without_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (9, None, None), (8, "other words", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 2, 8, 9]
    assert keep_one_per_group(table.limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {(i, 0) for i in range(1, 41)} | {(101, 100), (102, 100), (201, 200)}
    assert {tuple(row) for row in found.collect()} == want
