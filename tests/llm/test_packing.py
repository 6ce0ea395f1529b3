"""Packing keeps every word, respects the conflicts and wastes little room."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from shelfcast.llm.packing import pack, pack_documents


def plain_pack(lengths, sources, clusters, capacity):
    """Best fit by looking at every bin."""
    needed = max(1, -(-sum(lengths) // capacity))
    share = {s: -(-n // needed) for s, n in Counter(sources).items()}
    bins, placed = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [
            (capacity - sum(lengths[k] for k in own), b)
            for b, own in enumerate(bins)
            if capacity - sum(lengths[k] for k in own) >= lengths[i]
            and all(clusters[k] != clusters[i] for k in own)
            and sum(sources[k] == sources[i] for k in own) < share[sources[i]]
        ]
        placed[i] = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append([])
        bins[placed[i]].append(i)
    return [placed[i] for i in range(len(lengths))]


def test_pack_finds_the_tightest_compatible_bin():
    draw = random.Random(3)
    for _ in range(40):
        n = draw.randrange(60)
        lengths = [draw.randrange(101) for _ in range(n)]
        sources = [draw.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        clusters = [draw.randrange(1 + n // 2) for _ in range(n)]
        assert pack(lengths, sources, clusters, 100) == plain_pack(lengths, sources, clusters, 100)


def test_every_word_has_one_place(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.choice([1, 30, 90, 250]) + str(i), draw.choice(["hot", "hot", "b", None])) for i in range(200)]
    rows += [(500 + i, "Same text", "hot") for i in range(30)] + [(600, None, "b"), (601, "", "b"), (602, "x " * 100, "b")]
    rows += [(None, "no id", None), (7, rows[7][1], "hot")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as n_words", "2 as slot")
    places = pack_documents(table, capacity=100, group_documents=80).collect()
    sizes, pieces, copies = Counter(), defaultdict(list), Counter()
    for row in places:
        sizes[row.sequence_id] += row.n_words
        pieces[row.doc_id].append((row.first_word, row.n_words))
        copies[row.sequence_id] += 500 <= (row.doc_id or 0) < 530
    assert max(sizes.values()) <= 100 and max(copies.values()) == 1
    assert len({(row.sequence_id, row.slot) for row in places}) == len(places)
    for doc_id, text, _ in rows:
        if doc_id != 7:
            at = 0
            for first, n in sorted(pieces[doc_id]):
                assert first == at
                at += n
            assert at == len((text or "").split())
    assert pack_documents(table.limit(0)).count() == 0


def test_near_duplicates_never_share_a_sequence(spark):
    words = [f"w{k}" for k in range(40)]
    rows = [(i if i % 5 else None, " ".join(words[:-1] + [f"end{i}"]), str(i)) for i in range(20)]
    rows += [(100 + i, " ".join(f"x{i}y{k}" for k in range(40)), str(i)) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = pack_documents(table, capacity=100).collect()
    alike = Counter(row.sequence_id for row in places if (row.doc_id or 0) < 100)
    assert len(places) == 40 and sum(alike.values()) == 20 and max(alike.values()) == 1
