"""Similarity join of documents on the Jaccard overlap of their word 5-grams.

Documents with equal shingle sets form one class, which its smallest doc_id stands for. Min-hash
bands bring together classes that can be similar. Each such neighbourhood is dealt into tiles of
like-sized sets, since sets of similarity 0.75 differ in size by a third at most. Within a tile,
hashed bitmaps bound each overlap from above, and only pairs that may reach the threshold have their
sorted shingle arrays intersected. Two sets already known to be connected need no further look.

Three min-hashes a band and 24 bands miss a pair at exactly 0.75 once in half a million; more alike
pairs are missed less often still.

A null or wordless text has an empty set and links with nothing. A text of fewer than five words is
one shingle. Rows that repeat a doc_id with the same text count as that document; rows without a
doc_id are scored but never linked. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text_arrays import NOT_SPACE, distinct_sets, mix, split_words, text_slices, windows
from shelfcast.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BANDS = 24
HASHES = 3
#: Most documents of one block; a larger tile is compared block by block, in separate tasks.
BLOCK_DOCUMENTS = 2048

_FACTORS = np.random.default_rng(3).integers(0, 1 << 31, BANDS * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FEATURES = "doc_id long, n_shingles long, set_hash long, set_hash2 long, bands array<long>"


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for part in text_slices(column):
        hashes, bounds = windows(split_words(part, NOT_SPACE), SHINGLE_WORDS)
        yield part.first, part.last, *distinct_sets(hashes, bounds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprints and min-hash bands of every document's shingle set."""
    for batch in batches:
        for first, last, sets, bounds in _shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(full), BANDS), np.uint64)
            sums = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                sums[0, full] = np.add.reduceat(sets, starts)
                sums[1, full] = np.add.reduceat(mix(sets), starts)
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(short * factor, starts)
                    bands[:, k // HASHES] = mix(bands[:, k // HASHES] + least + np.uint64(k))
            lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_hash", "set_hash2", "bands"],
            )


def _similar(overlap, total_size):
    """100 * overlap >= 75 * union, where the union is total_size - overlap."""
    return 7 * overlap >= 3 * total_size


def link_tile(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets that suffice to connect all that are connected."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    width = 1 << max(6, int(sizes[-1]).bit_length())
    bitmaps = np.zeros((len(sets), width), bool)
    for i, own in enumerate(sets):
        bitmaps[i, (own % np.uint64(width)).astype(np.int64)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        first = np.searchsorted(sizes[:i], -(-3 * sizes[i] // 4))
        totals = sizes[first:i] + sizes[i]
        differing = np.bitwise_count(bitmaps[first:i] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        maybe = first + np.flatnonzero(_similar((totals - differing) // 2, totals))
        while len(maybe):
            j, maybe = maybe[-1], maybe[:-1]
            at = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
            if _similar(int((sets[i][at] == sets[j]).sum()), sizes[i] + sizes[j]):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
                maybe = maybe[group[maybe] != group[i]]
    return links


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each tile; a tile's rows follow one another."""
    tile, ids, sets = None, [], []

    def linked() -> pa.RecordBatch:
        links = link_tile(np.array(ids), sets) if len(ids) > 1 else []
        a, b = ([pair[k] for pair in links] for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        tiles, docs = batch.column("tile").to_pylist(), batch.column("doc_id").to_pylist()
        for first, last, joined, bounds in _shingle_sets(batch.column("text")):
            for i in range(first, last):
                if tiles[i] != tile:
                    yield linked()
                    tile, ids, sets = tiles[i], [], []
                ids.append(docs[i])
                sets.append(joined[bounds[i - first] : bounds[i - first + 1]].copy())
    yield linked()


def _tiles(near: DataFrame) -> DataFrame:
    """(doc_id, tile) so that any two members of a neighbourhood of like size share a tile."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(4 / 3)))
    sized = near.select("doc_id", "component", F.explode(F.array(band, band - 1)).alias("band"))
    crowd = F.count("*").over(Window.partitionBy("component", "band"))
    blocks = F.ceil(crowd / BLOCK_DOCUMENTS).cast("int")
    dealt = sized.select("*", crowd.alias("crowd"), blocks.alias("blocks")).where("crowd > 1")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        "doc_id", F.xxhash64("component", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile")
    )


def similarity_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over links."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = texts.mapInArrow(_features, _FEATURES).checkpoint()
    same_set = ["n_shingles", "set_hash", "set_hash2"]
    usable = features.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    chosen = usable.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keys = chosen.select("doc_id", F.posexplode("bands")).select("doc_id", F.xxhash64("pos", "col").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    stars = keys.join(shared, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    near = connected_components(stars)
    near = near.union(near.select("component", "component").distinct())
    near = near.withColumnRenamed("node", "doc_id").join(chosen.select("doc_id", "n_shingles").distinct(), "doc_id")

    tiled = texts.join(_tiles(near), "doc_id").repartition("tile").sortWithinPartitions("tile")
    links = tiled.select("tile", "doc_id", "text").mapInArrow(_link_tiles, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first_id")

    labels = classes.join(groups, "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    return features.join(labels, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with its own columns.

    Rows without a doc_id stay. Of rows that repeat both doc_id and text, one stays.
    """
    kept = similarity_groups(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(documents.where("doc_id is null")).select(*documents.columns)
