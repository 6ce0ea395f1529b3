"""Source mixing: targets against filling up source by source, and draws that come near them."""

from __future__ import annotations

import random
from collections import defaultdict

from shelfcast.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight and pass on what is above the limits until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def test_targets_and_draws(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "a", "B", "c", "\U0001f600", "￿", None, "tiny" if i < 40 else "a"]), "word " * draw.choice([1, 30, 400, draw.randrange(600)])) for i in range(3000)]
    rows += [(3000, "empty", None), (3001, "empty", " \n"), (None, "a", "two words"), (5, "a", "again")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 3
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in sizes)
    draw.shuffle(rows)
    again = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    key = lambda r: (str(r.document), str(r.source), r.size, r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_mixed_rows_extra_columns_and_no_rows(spark):
    rows = [(1, "a", "one", 5, 6), (2, "b", "one two three four five six seven eight nine ten", 5, 6)]
    table = spark.createDataFrame(rows, f"{SCHEMA}, size int, copies int")
    mix = mix_sources(table, keep=("doc_id", "text", "size", "copies"))
    assert {r.source: r.target for r in mix.collect()} == {"a": 3.0, "b": 8.0}
    mixed = mixed_documents(mix)
    assert mixed.columns == ["doc_id", "text", "size", "copies"] and mixed.where("doc_id = 1").count() == 3
    assert mix_sources(table.limit(0)).count() == 0
