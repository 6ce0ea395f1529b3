"""Find benchmark passages in documents with a Wu-Manber search over words.

Test strings are the windows of ``WINDOW`` consecutive words of every benchmark item. A table of
word pairs tells how far the search may jump without missing an occurrence; where it may not jump,
the pair picks a bucket of test strings that end in it, and their words are compared one by one.

Words are runs of letters, digits and signs beyond ASCII, with A to Z in lower case. A null or
wordless text has no words and no hits; a null item matches nothing; an item without an id marks
words as hit but is not listed. Repeated documents are judged one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import LETTERS_DIGITS, mix, split_words, text_slices

WINDOW = 13
#: A document is contaminated if at least this share of its words is hit (1 in 20).
HIT_SHARE = 20
#: Benchmark characters that a task holds at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 20_000_000
#: Positions that one search pointer covers; many pointers move at once.
_STRIDE = 256
_SLOTS = 1 << 18
_SCAN_SCHEMA = "row long, n_words long, hits array<int>, items array<string>"


class PassageTable(NamedTuple):
    """Test strings of one length, sorted by the hash of their last words."""

    words: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def _pairs(words: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Hash of the last ``width`` (1 or 2) words up to each end."""
    return words[ends] if width == 1 else mix(words[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + words[ends])


def passage_tables(item_ids: list[str | None], texts: list[str | None]) -> list[PassageTable]:
    """The search tables of these benchmark items, one for each length of test string."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for part in text_slices(pa.array(texts, pa.large_string())):
        found = split_words(part, LETTERS_DIGITS)
        for i, (start, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            if end > start:
                own = found.hashes[start:end]
                length = min(len(own), WINDOW)
                rows = np.lib.stride_tricks.sliding_window_view(own, length)
                by_length.setdefault(length, []).append((rows, part.first + i))
    tables = []
    for length, parts in sorted(by_length.items()):
        rows = np.concatenate([rows for rows, _ in parts])
        owner = np.concatenate([np.full(len(rows), item) for rows, item in parts])
        words, which = np.unique(rows, axis=0, return_inverse=True)
        width = min(2, length)
        flat, base = words.ravel(), np.arange(len(words)) * length
        suffixes = _pairs(flat, base + length - 1, width)
        order = np.argsort(suffixes, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        shifts = np.full(_SLOTS, length - width + 1, np.int64)
        for at in range(width - 1, length):
            slots = (_pairs(flat, base + at, width) % np.uint64(_SLOTS)).astype(np.int64)
            np.minimum.at(shifts, slots, length - 1 - at)
        named = np.array([item_ids[i] is not None for i in owner], bool)
        links = np.unique(np.stack([place[which.ravel()][named], owner[named]], axis=1), axis=0)
        bounds = np.searchsorted(links[:, 0], np.arange(len(words) + 1))
        items = np.array([item_ids[i] for i in links[:, 1]], dtype=object)
        tables.append(PassageTable(words[order], suffixes[order], shifts, bounds, items))
    return tables


def occurrences(words: np.ndarray, bounds: np.ndarray, table: PassageTable) -> tuple[np.ndarray, np.ndarray]:
    """Last word positions of all occurrences, and the test strings found there."""
    length = table.words.shape[1]
    width = min(2, length)
    first, last = bounds[:-1] + length - 1, bounds[1:]
    pieces = np.maximum(0, -(-(last - first) // _STRIDE))
    text = np.repeat(np.arange(len(pieces)), pieces)
    at = first[text] + (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * _STRIDE
    stop = np.minimum(at + _STRIDE, last[text])
    stays = []
    while len(at):
        shift = table.shifts[(_pairs(words, at, width) % np.uint64(_SLOTS)).astype(np.int64)]
        stays.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        go_on = at < stop
        at, stop = at[go_on], stop[go_on]
    ends = np.concatenate(stays) if stays else np.empty(0, np.int64)
    suffix = _pairs(words, ends, width) if len(ends) else np.empty(0, np.uint64)
    low, high = np.searchsorted(table.suffixes, suffix), np.searchsorted(table.suffixes, suffix, "right")
    size = high - low
    which = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
    ends = np.repeat(ends, size)
    for back in range(length):
        same = table.words[which, length - 1 - back] == words[ends - back]
        ends, which = ends[same], which[same]
    return ends, which


def _scan(batches: Iterator[pa.RecordBatch], tables: list[PassageTable]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words = split_words(part, LETTERS_DIGITS)
            n_texts = part.last - part.first
            change = np.zeros(len(words.hashes) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for table in tables:
                ends, which = occurrences(words.hashes, words.bounds, table)
                np.add.at(change, ends - table.words.shape[1] + 1, 1)
                np.add.at(change, ends + 1, -1)
                texts = np.searchsorted(words.bounds, ends, "right") - 1
                for text, string in np.unique(np.stack([texts, which], axis=1), axis=0):
                    items.setdefault(int(text), set()).update(
                        table.items[table.item_bounds[string] : table.item_bounds[string + 1]]
                    )
            hits = np.flatnonzero(np.cumsum(change[:-1]))
            cuts = np.searchsorted(hits, words.bounds)
            texts = np.searchsorted(words.bounds, hits, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").slice(part.first, n_texts),
                    pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(
                        pa.array(cuts, pa.int32()), pa.array(hits - words.bounds[texts], pa.int32())
                    ),
                    pa.array([sorted(items.get(i, ())) for i in range(n_texts)], pa.list_(pa.string())),
                ],
                ["row", "n_words", "hits", "items"],
            )


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[PassageTable]]:
    """Search tables of the benchmark, a bounded number of characters at a time."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull())
    for item_id, text in rows.toLocalIterator():
        if texts and size + len(text) > block_chars:
            yield passage_tables(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield passage_tables(ids, texts)


def find_contamination(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated and the item ids found.

    Only a benchmark above ``block_chars`` needs several passes over the documents; their hits are
    then brought together by doc_id, which must be unique in that case.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("row"), "text")
    scans = [source.mapInArrow(partial(_scan, tables=tables), _SCAN_SCHEMA) for tables in _blocks(benchmark, block_chars)]
    found = scans[0]
    if len(scans) > 1:
        found = reduce(DataFrame.union, scans).groupBy("row").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("row").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
        "items",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns; rows without a doc_id stay."""
    found = find_contamination(documents, benchmark)
    tainted = found.where("contaminated").select("doc_id").distinct()
    return documents.join(tainted, "doc_id", "left_anti").select(*documents.columns)
