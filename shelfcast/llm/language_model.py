"""Score texts with a hierarchical Pitman-Yor language model over words, beside a smoothed word-frequency base.

Each word is a dish in the restaurant of the word before it. All these restaurants share one parent, the
words in any context, whose own parent spreads evenly over the vocabulary. Every pair of the training
documents is counted; Gibbs sampling seats the counts at tables, each table sends one customer to the
parent, and predictive probabilities are averaged over several seatings.

The vocabulary is the commonest words that occur twice or more. Any other word is the sign "new word" to
its neighbours and is then spelled letter by letter, by restaurants of up to two preceding letters that
learn from the new words of the training documents. A text ends with an end sign, which is also the context
of its first word.

Pairs grow with the corpus, so restaurants are seated in blocks on the executors. Texts are coded once, in
portions; a portion sends each block its distinct pairs and gets their chances back. The restaurant of a
common word is dealt over several blocks by the word that follows; a block then takes the tables of the
other parts to be as many as its own.

The base needs the corpus count of every word. Those of the vocabulary are known to all tasks, and the rarer
words, of which none is common enough to crowd a task, are joined with the table of counts.

Words are what white space separates, with A to Z in lower case. A null text is empty: its only token is
the end. Every row is scored by itself, rows that repeat a doc_id or have none included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import LOWER, NOT_SPACE, TextSlice, mix, split_words, text_slices
from shelfcast.session import ensure_checkpoint_dir, shuffle_partitions

#: Discount and strength of every restaurant.
DISCOUNT = 0.6
STRENGTH = 1.0
#: Seatings drawn, and those of them that are left out as not yet settled.
SWEEPS = 12
BURN_IN = 4
#: Customers of a dish whose tables are drawn from their exact distribution.
EXACT_CUSTOMERS = 40
#: Most words that have restaurants of their own; with the two signs, their numbers fill 16 bits.
VOCABULARY = (1 << 16) - 2
#: Preceding letters of the longest context of a letter, each as one of 64 classes.
ORDER = 2
#: Bytes of text in a portion, and customers from which a restaurant is dealt over several blocks.
PORTION_BYTES = 6 << 20
PART_CUSTOMERS = 1 << 20
_END, _NEW, _FIRST_WORD = 0, 1, 2
_SPACE = 0x20


def _classes() -> np.ndarray:
    """Class of each byte: space, each letter, digits, other ASCII, and kinds of bytes beyond ASCII."""
    out = np.full(256, 28)
    out[_SPACE] = 0
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    out[ord("0") : ord("9") + 1] = 27
    out[0x80:0xA0], out[0xA0:0xC0], out[0xC0:] = 29, np.arange(32, 64), 30
    return out


_CLASS = _classes()


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that what is gathered from one portion fits a task's memory easily."""
    for batch in batches:
        for part in text_slices(batch.column("text"), PORTION_BYTES):
            yield batch.slice(part.first, part.last - part.first)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    names, at = np.unique(keys, return_inverse=True)
    return names, np.bincount(at, counts, len(names)).astype(np.int64)


def _look_up(names: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies in sorted ``names``, and whether it does."""
    at = np.minimum(np.searchsorted(names, keys), max(0, len(names) - 1))
    return at, names[at] == keys if len(names) else np.zeros(len(keys), bool)


def _seatings(most: int) -> np.ndarray:
    """Logarithm of the weight of all ways to seat n customers of a dish at t tables, by n and t."""
    ways = np.zeros((most + 1, most + 1))
    ways[0, 0] = 1.0
    for n in range(most):
        ways[n + 1] = np.maximum(n - DISCOUNT * np.arange(most + 1), 0) * ways[n]
        ways[n + 1, 1:] += ways[n, :-1]
    with np.errstate(divide="ignore"):
        return np.log(ways)


_WAYS = _seatings(EXACT_CUSTOMERS)


def _seat(counts: np.ndarray, chance: np.ndarray, others: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish's customers, given the other dishes' tables in its restaurant.

    Customers beyond the first ``EXACT_CUSTOMERS`` follow in groups that grow with those seated; within one,
    each opens a table with equal chance.
    """
    tables = np.minimum(counts, 1)
    several = np.flatnonzero(counts > 1)
    first = np.minimum(counts[several], EXACT_CUSTOMERS)
    for n in np.unique(first):
        at = several[first == n]
        opening = np.log((STRENGTH + DISCOUNT * (others[at, None] + np.arange(n))) * chance[at, None])
        weight = _WAYS[n, 1 : n + 1] + np.cumsum(opening, axis=1)
        tables[at] = 1 + np.argmax(weight + draw.gumbel(size=weight.shape), axis=1)
    left, seated = np.flatnonzero(counts > EXACT_CUSTOMERS), np.minimum(counts, EXACT_CUSTOMERS)
    while len(left):
        now, taken = seated[left], tables[left]
        group = np.minimum(counts[left] - now, now // 2)
        opening = (STRENGTH + DISCOUNT * (others[left] + taken)) * chance[left]
        tables[left] = taken + draw.binomial(group, opening / (opening + now - DISCOUNT * taken))
        seated[left] = now + group
        left = left[seated[left] < counts[left]]
    return tables


class Level(NamedTuple):
    """Letter restaurants of one context length: their dishes' own chances, and the weight of their parents."""

    cells: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _parent(cells: np.ndarray, order: int) -> np.ndarray:
    """The same letters in contexts of ``order`` letters."""
    return (cells >> 8 & ((1 << 6 * order) - 1)) << 8 | cells & 255


def fit_letters(cells: np.ndarray, counts: np.ndarray, order: int = ORDER, seed: int = 3) -> list[Level]:
    """Letter restaurants, longest contexts first, from counts by context * 256 + letter."""
    draw = np.random.default_rng(seed)
    own, direct = _merge(cells, counts)
    names = [own]
    for shorter in range(order - 1, -1, -1):
        names.append(np.unique(_parent(names[-1], shorter)))
    places = [np.unique(own >> 8, return_inverse=True) for own in names]
    parents = [np.searchsorted(names[k + 1], _parent(names[k], order - k - 1)) for k in range(order)]
    tables = [np.zeros(len(own), np.int64) for own in names]
    chances = [np.full(len(own), 1 / 256) for own in names]
    totals, weights = [np.zeros(len(own)) for own in names], [np.zeros(len(own)) for own, _ in places]
    for sweep in range(SWEEPS):
        customers, seated = direct, []
        for k, (contexts, at) in enumerate(places):
            parent = chances[k + 1][parents[k]] if k < order else np.full(len(names[k]), 1 / 256)
            others = np.bincount(at, tables[k], len(contexts))[at] - tables[k]
            tables[k] = _seat(customers, parent, others, draw)
            seated.append(customers)
            if k < order:
                customers = np.bincount(parents[k], tables[k], len(names[k + 1])).astype(np.int64)
        for k in range(order, -1, -1):
            contexts, at = places[k]
            size = STRENGTH + np.bincount(at, seated[k], len(contexts))
            weight = (STRENGTH + DISCOUNT * np.bincount(at, tables[k], len(contexts))) / size
            parent = chances[k + 1][parents[k]] if k < order else 1 / 256
            dish = np.maximum(seated[k] - DISCOUNT * tables[k], 0) / size[at]
            chances[k] = dish + weight[at] * parent
            if sweep >= BURN_IN:
                totals[k] += dish / (SWEEPS - BURN_IN)
                weights[k] += weight / (SWEEPS - BURN_IN)
    return [Level(own, total, contexts, weight) for own, total, (contexts, _), weight in zip(names, totals, places, weights)]


def letter_chances(letters: list[Level], cells: np.ndarray) -> np.ndarray:
    """Probability of letters in the longest contexts."""
    out, rest = np.zeros(len(cells)), np.ones(len(cells))
    for k, level in enumerate(letters):
        here = _parent(cells, len(letters) - 1 - k)
        at, known = _look_up(level.cells, here)
        out[known] += rest[known] * level.chances[at[known]]
        at, known = _look_up(level.contexts, here >> 8)
        rest[known] *= level.weights[at[known]]
    return out + rest / 256


def _spell(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of words, each closed by a space, as context * 256 + letter, and the word of each."""
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    signs = np.full(len(word), _SPACE, np.int64)
    inside = place < sizes[word] - 1
    signs[inside] = LOWER[part.data[(starts[word] + place)[inside]]]
    classes = np.concatenate([np.zeros(ORDER, np.int64), _CLASS[signs]])
    context = np.zeros(len(word), np.int64)
    for back in range(ORDER):
        context |= np.where(place > back, classes[ORDER - 1 - back : len(classes) - 1 - back], 0) << 6 * back
    return context << 8 | signs, word


class Vocabulary(NamedTuple):
    """Sorted hashes of the known words, and the training counts of the end sign, new words and known words."""

    words: np.ndarray
    counts: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches):
        hashes = np.concatenate([split_words(part, NOT_SPACE).hashes for part in text_slices(batch.column("text"))])
        names, counts = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["word", "n"])


def _count_letters(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Letters in context of the words that the vocabulary lacks."""
    for batch in _portions(batches):
        for part in text_slices(batch.column("text")):
            words = split_words(part, NOT_SPACE)
            new = ~_look_up(known, words.hashes)[1]
            cells, counts = np.unique(_spell(part, words.starts[new], words.ends[new])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])


_CODED = (
    "doc_id array<long>, training array<boolean>, n_words array<long>, spelled array<double>, ids array<short>, "
    "rare_places array<int>, rare_words array<long>, rare_n array<long>"
)


def _code(batches: Iterator[pa.RecordBatch], known: np.ndarray, letters: list[Level]) -> Iterator[pa.RecordBatch]:
    """One row for each portion: its texts as word numbers, with the log10 chance of spelling their new words."""
    for batch in _portions(batches):
        found = []
        for part in text_slices(batch.column("text")):
            n = part.last - part.first
            words = split_words(part, NOT_SPACE)
            sizes = np.diff(words.bounds)
            at, old = _look_up(known, words.hashes)
            new = np.flatnonzero(~old)
            text = np.repeat(np.arange(n), sizes)[new]
            cells, word = _spell(part, words.starts[new], words.ends[new])
            names, which = np.unique(cells, return_inverse=True)
            spelled = np.bincount(text[word], np.log10(letter_chances(letters, names))[which], n).astype(float)
            order = np.lexsort((words.hashes[new], text))
            text, hashes = text[order], words.hashes[new][order]
            firsts = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(text)])
            ids = np.where(old, at + _FIRST_WORD, _NEW).astype(np.uint16).view(np.int16)
            found.append((sizes, spelled, ids, (text[firsts] + part.first).astype(np.int32), hashes[firsts].view(np.int64), np.diff(np.append(firsts, len(text)))))
        columns = [batch.column("doc_id"), batch.column("training"), *(pa.array(np.concatenate(x)) for x in zip(*found))]
        names = [field.split()[0] for field in _CODED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns], names)


def _pairs(ids: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word and end sign of a portion as preceding number * 2**16 + number, and the text of each."""
    sizes = n_words + 1
    numbers = np.full(int(sizes.sum()), _END, np.int64)
    inside = np.ones(len(numbers), bool)
    inside[np.cumsum(sizes) - 1] = False
    numbers[inside] = ids.view(np.uint16)
    return np.concatenate([[_END], numbers[:-1]]) << 16 | numbers, np.repeat(np.arange(len(sizes)), sizes)


def _parts(counts: np.ndarray) -> np.ndarray:
    """Over how many parts each word's restaurant is dealt."""
    return 1 + counts // PART_CUSTOMERS


def _by_block(pairs: np.ndarray, counts: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts distinct pairs by the block that seats them, and the blocks in that order."""
    before = pairs >> 16
    part = mix(pairs.astype(np.uint64)) % _parts(counts)[before].astype(np.uint64)
    block = (mix(before.astype(np.uint64) | part << np.uint64(16)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    return order, block[order]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _send(batches: Iterator[pa.RecordBatch], counts: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of each portion with their training counts: one row for each block that has any."""
    for batch in batches:
        for i in range(len(batch)):
            row = pa.Table.from_batches([batch.slice(i, 1)])
            pairs, text = _pairs(_values(row["ids"]), _values(row["n_words"]))
            names, at = np.unique(pairs, return_inverse=True)
            n = np.bincount(at, _values(row["training"])[text], len(names)).astype(np.int32)
            order, block = _by_block(names, counts, blocks)
            present, firsts = np.unique(block, return_index=True)
            bounds = np.append(firsts, len(block))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array(np.full(len(present), row["portion"][0].as_py())),
                 _lists(names[order].astype(np.uint32).view(np.int32), bounds), _lists(n[order], bounds)],
                ["block", "portion", "pairs", "n"],
            )


def seat_pairs(pairs: np.ndarray, n: np.ndarray, counts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Own chance of each distinct pair in its restaurant, and the mean number of tables that it takes."""
    draw = np.random.default_rng(seed)
    _, at = np.unique(pairs >> 16, return_inverse=True)
    parent = (counts[pairs & 0xFFFF] + 1) / (counts.sum() + len(counts))
    parts, size = _parts(counts)[pairs >> 16], STRENGTH + counts[pairs >> 16]
    tables, own, taken = np.zeros(len(pairs), np.int64), np.zeros(len(pairs)), np.zeros(len(pairs))
    for sweep in range(SWEEPS):
        tables = _seat(n, parent, parts * np.bincount(at, tables)[at] - tables, draw)
        if sweep >= BURN_IN:
            own += np.maximum(n - DISCOUNT * tables, 0) / size / (SWEEPS - BURN_IN)
            taken += tables / (SWEEPS - BURN_IN)
    return own, taken


def _seat_block(group: pa.Table, counts: np.ndarray) -> pa.Table:
    """Chances of each portion's pairs; the first row also has the tables by word and, from 2**16 on, by context."""
    names, at = np.unique(_values(group["pairs"]).view(np.uint32).astype(np.int64), return_inverse=True)
    own, taken = seat_pairs(names, np.bincount(at, _values(group["n"]), len(names)).astype(np.int64), counts, group["block"][0].as_py())
    sums = np.bincount(np.concatenate([names & 0xFFFF, (names >> 16) + (1 << 16)]), np.concatenate([taken, taken]))
    up = np.flatnonzero(sums)
    bounds = np.concatenate([[0], np.cumsum(group["pairs"].combine_chunks().value_lengths().to_numpy())])
    first = np.minimum(np.arange(len(group) + 1), 1) * len(up)
    return pa.table({
        "portion": group["portion"], "block": group["block"], "own": _lists(own.astype(np.float32)[at], bounds),
        "up": _lists(up, first), "tables": _lists(sums[up], first),
    })


def fit_parent(tables: np.ndarray, seed: int = 5) -> np.ndarray:
    """Chance of each number in any context, from the tables that all restaurants send up."""
    draw, customers = np.random.default_rng(seed), np.rint(tables).astype(np.int64)
    even, own, chances = np.full(len(tables), 1 / len(tables)), np.zeros(len(tables), np.int64), np.zeros(len(tables))
    for sweep in range(SWEEPS):
        own = _seat(customers, even, own.sum() - own, draw)
        if sweep >= BURN_IN:
            chances += customers - DISCOUNT * own + (STRENGTH + DISCOUNT * own.sum()) * even
    return chances / chances.sum()


def _score(texts: pa.Table, seated: pa.Table, counts: np.ndarray, blocks: int, parent: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Model score of each text of a portion, and the base's sums over its end sign and known words."""
    n_words = _values(texts["n_words"])
    pairs, text = _pairs(_values(texts["ids"]), n_words)
    names, at = np.unique(pairs, return_inverse=True)
    chances = np.empty(len(names))
    # The blocks' answers follow the order in which the pairs were sent.
    chances[_by_block(names, counts, blocks)[0]] = _values(seated.sort_by("block")["own"])
    logs = np.log10(chances + weights[names >> 16] * parent[names & 0xFFFF])
    numbers, n = pairs & 0xFFFF, len(n_words)
    seen = counts > 0
    # New words get their own counts later.
    base = np.log10(counts + 1.0)
    base[_NEW], seen[_NEW] = 0, False
    return pa.table({
        "portion": pa.array(np.full(n, texts["portion"][0].as_py())), "place": pa.array(np.arange(n), pa.int32()),
        "doc_id": texts["doc_id"].combine_chunks().flatten(), "training": texts["training"].combine_chunks().flatten(),
        "n_tokens": n_words + 1, "score": np.bincount(text, logs[at], n) + _values(texts["spelled"]),
        "logs": np.bincount(text, base[numbers], n), "known": np.bincount(text, seen[numbers], n).astype(np.int64),
    })


def _vocabulary(word_counts: DataFrame, n_words: int, n_texts: int) -> Vocabulary:
    common = word_counts.where("n > 1").orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    return Vocabulary(words[order], np.concatenate([[n_texts, n_words - n.sum()], n[order]]).astype(np.int64))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the documents that ``training`` picks and score all of them.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score and score, both log10.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(True)).alias("training"), F.coalesce("text", F.lit("")).alias("text")
    )
    n_bytes, n_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("training")).first()
    blocks = max(shuffle_partitions(spark), 1 + n_bytes // PORTION_BYTES)
    learned = texts.where("training").select("text")
    word_counts = learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    n_words, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, counts = _vocabulary(word_counts, n_words, n_texts)
    # Contexts of two letters bound the number of these rows.
    spelled = learned.mapInArrow(partial(_count_letters, known=known), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    letters = fit_letters(spelled["cell"].to_numpy(), spelled["n"].to_numpy())

    coded = texts.mapInArrow(partial(_code, known=known, letters=letters), _CODED)
    coded = coded.withColumn("portion", F.monotonically_increasing_id()).checkpoint()
    sent = coded.select("portion", "training", "n_words", "ids").mapInArrow(
        partial(_send, counts=counts, blocks=blocks), "block long, portion long, pairs array<int>, n array<int>"
    )

    def seat(group: pa.Table) -> pa.Table:
        return _seat_block(group, counts)

    seated = sent.groupBy("block").applyInArrow(seat, "portion long, block long, own array<float>, up array<long>, tables array<double>").checkpoint()
    # One row for each word and each context of the vocabulary.
    sums = seated.select(F.explode(F.arrays_zip("up", "tables")).alias("x")).groupBy("x.up").agg(F.sum("x.tables").alias("n")).toArrow()
    tables = np.zeros(2 << 16)
    tables[sums["up"].to_numpy()] = sums["n"].to_numpy()
    parent = fit_parent(tables[: len(counts)])
    weights = (STRENGTH + DISCOUNT * tables[1 << 16 :][: len(counts)]) / (STRENGTH + counts)

    def score(group: pa.Table, chances: pa.Table) -> pa.Table:
        return _score(group, chances, counts, blocks, parent, weights)

    scored = coded.drop("rare_places", "rare_words", "rare_n").groupBy("portion").cogroup(seated.select("portion", "block", "own").groupBy("portion")).applyInArrow(
        score, "portion long, place int, doc_id long, training boolean, n_tokens long, score double, logs double, known long"
    )
    rare = coded.select("portion", F.explode(F.arrays_zip("rare_places", "rare_words", "rare_n")).alias("x"))
    rare = rare.select("portion", F.col("x.rare_places").alias("place"), F.col("x.rare_words").alias("word"), F.col("x.rare_n").alias("times"))
    rare = rare.join(word_counts, "word").groupBy("portion", "place").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"), F.sum("times").alias("rare_known")
    )
    train_tokens = n_words + n_texts
    unit = float(np.log10(train_tokens + distinct + (n_texts > 0) + 1))
    return scored.join(rare, ["portion", "place"], "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        "score",
    )
