"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents are dealt by a hash of their doc_id to packing groups of bounded size, and each group packs
its own sequences, longest documents first. A document goes to the fullest sequence that still holds
it, unless that one already has a near duplicate of it or its even share of the document's source; then the
next fuller ones are tried in turn. Two bitmaps per sequence tell this. If none fits, a new one opens.

Every word is placed: a document longer than a sequence fills sequences of its own, and its rest is
packed like any other. A null or wordless text has length 0 and still gets a place. Repeated rows are
near duplicates of each other. A null source is a source of its own; rows without a doc_id share one group by
their text's hash. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ngram_join import similarity_groups

#: Words of a training sequence.
CAPACITY = 4096
#: Documents expected in a packing group.
GROUP_DOCUMENTS = 8_000
PLACES = "sequence_id string, slot int, doc_id long, first_word long, n_words long"


def pack(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item of at most ``capacity``, for items that may not all share one.

    A bin takes one item of a cluster, and of a source no more than its even share over the bins that
    the items need at least, rounded up.
    """
    bins_needed = max(1, -(-sum(lengths) // capacity))
    lanes, copies = {}, {}
    width = 0
    for source, count in Counter(sources).items():
        share = -(-count // bins_needed)
        if count > 1:
            lanes[source] = ((1 << share) - 1) << width
            width += share
    for cluster, count in Counter(clusters).items():
        if count > 1:
            copies[cluster] = 1 << len(copies)
    room: list[tuple[int, int]] = []  # (residual, bin), in order
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        lane, copy = lanes.get(sources[item], 0), copies.get(clusters[item], 0)
        at = bisect_left(room, (lengths[item], -1))
        while at < len(room):
            found = room[at][1]
            if not cluster_bits[found] & copy and (not lane or source_bits[found] & lane != lane):
                residual = room.pop(at)[0]
                break
            at += 1
        else:
            found, residual = len(source_bits), capacity
            source_bits.append(0)
            cluster_bits.append(0)
        free = lane & ~source_bits[found]
        source_bits[found] |= free & -free
        cluster_bits[found] |= copy
        insort(room, (residual - lengths[item], found))
        placed[item] = found
    return placed


def _pack_group(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("cluster", "ascending")])
    group, docs, lengths = table["group"][0].as_py(), table["doc_id"].to_pylist(), table["n_words"].to_pylist()
    rests = [n % capacity if n % capacity or not n else capacity for n in lengths]
    placed = pack(rests, table["source"].to_pylist(), table["cluster"].to_pylist(), capacity)
    rows, slots = [], Counter()
    next_bin = max(placed, default=-1) + 1
    for doc_id, length, rest, found in zip(docs, lengths, rests, placed):
        for first in range(0, length - rest, capacity):
            rows.append((f"{group}-{next_bin}", 0, doc_id, first, capacity))
            next_bin += 1
        rows.append((f"{group}-{found}", slots[found], doc_id, length - rest, rest))
        slots[found] += 1
    sequence, slot, doc_id, first, n_words = zip(*rows)
    return pa.table(
        {
            "sequence_id": pa.array(sequence), "slot": pa.array(slot, pa.int32()), "doc_id": pa.array(doc_id, pa.int64()),
            "first_word": pa.array(first, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
        }
    )


def pack_documents(
    documents: DataFrame, capacity: int = CAPACITY, group_documents: int = GROUP_DOCUMENTS, deduplicated: bool = False
) -> DataFrame:
    """Places of all documents: sequence_id, slot in it, doc_id, first_word of the piece and its n_words.

    Documents of one similarity group, and wordless ones with equal texts, are kept out of each other's sequences. If
    the documents are ``deduplicated``, each is the only one of its group, so the groups are not looked for again; equal
    texts are still kept apart.
    """
    groups = max(1, -(-documents.count() // group_documents))
    copy = F.coalesce(F.xxhash64(F.lower("text")), F.lit(0))
    key = F.xxhash64("doc_id", F.lower("text"))
    sized = documents.select(
        key.alias("key"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), copy)), F.lit(groups)).alias("group"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_words"),
        F.xxhash64("source").alias("source"),
        copy.alias("copy"),
    )
    if deduplicated:
        sized = sized.withColumn("cluster", F.col("copy"))
    else:
        # Every distinct row is compared under a key of its own, also if its doc_id is missing or repeated.
        alike = similarity_groups(documents.select(key.alias("doc_id"), F.lower("text").alias("text")))
        alike = alike.where("n_shingles > 0").groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component_id"))
        sized = sized.join(alike, "key", "left").withColumn("cluster", F.coalesce("component_id", "copy"))
    sized = sized.drop("key", "copy", "component_id")

    def places(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    return sized.groupBy("group").applyInArrow(places, PLACES)
