"""Nearest neighbours by cosine with a forest of random-projection trees.

The trees are grown on a bounded sample of the vectors; then every vector is put into one leaf of
each. A query walks all trees through one shared queue that always opens the leaf behind the nearest
hyperplane next, until the leaves opened hold enough candidates. Queries and vectors meet leaf by
leaf, a large leaf in blocks that separate tasks compare, and the candidates are ranked by their exact
cosine in double precision.

Equal vectors are searched once, for their smallest ids stand for all. Vectors that are null, zero,
of another length than most, or hold null or non-finite components take no part, nor do rows without
an id. Repeated ids count once. Ties go to the smaller id; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir

#: Vectors that the trees are grown on.
SAMPLE_ROWS = 10_000
TREES = 3
#: Vectors of the sample in a leaf, at most.
LEAF_ROWS = 80
#: Vectors in the leaves that a query opens, as a share of all vectors; those in leaves of several trees count
#: once for each. Vectors without any clusters need this much for a recall of 0.95.
SEARCH_SHARE = 1.0
#: Vectors of a leaf, and queries that open it, that a task is expected to compare at once.
BLOCK_ROWS = 8192


@dataclass
class Forest:
    """Complete binary trees; node i has the children 2i + 1 and 2i + 2."""

    normals: np.ndarray  # tree, node, dimension
    offsets: np.ndarray
    shares: np.ndarray  # tree, leaf

    @property
    def leaves(self) -> int:
        return self.shares.shape[1]


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of an array column, scaled to length 1 in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow_forest(vectors: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> Forest:
    """Split each node at the median of its sample along a random direction between two of its vectors."""
    draw = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, len(vectors)) / leaf_rows))))
    inner, leaves = 2**depth - 1, 2**depth
    normals, offsets = np.zeros((trees, inner, vectors.shape[1])), np.zeros((trees, inner))
    shares = np.zeros((trees, leaves))
    for tree in range(trees):
        members = {0: np.arange(len(vectors))}
        for node in range(inner):
            own = members.pop(node)
            a, b = vectors[draw.choice(own, 2, replace=len(own) < 2)] if len(own) else np.zeros((2, vectors.shape[1]))
            normal = a - b if (a != b).any() else draw.normal(size=vectors.shape[1])
            normal = normal / np.linalg.norm(normal)
            heights = vectors[own] @ normal
            normals[tree, node], offsets[tree, node] = normal, np.median(heights) if len(own) else 0.0
            above = heights > offsets[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]
        shares[tree] = [len(members[inner + leaf]) / max(1, len(vectors)) for leaf in range(leaves)]
    return Forest(normals, offsets, shares)


def leaf_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree, numbered through all trees."""
    out = np.zeros((len(vectors), len(forest.normals)), np.int64)
    for tree, (normals, offsets) in enumerate(zip(forest.normals, forest.offsets)):
        node = np.zeros(len(vectors), np.int64)
        while len(offsets) and node.size and node[0] < len(offsets):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node])
        out[:, tree] = node - len(offsets) + tree * forest.leaves
    return out


def opened_leaves(forest: Forest, query: np.ndarray, share: float) -> list[int]:
    """Leaves in the order in which the shared queue opens them, up to ``share`` of all vectors."""
    heights = forest.normals @ query - forest.offsets
    queue = [(0.0, tree, 0) for tree in range(len(heights))]
    found, held, inner = [], 0.0, heights.shape[1]
    while queue and held < share:
        distance, tree, node = heappop(queue)
        while node < inner:
            height = heights[tree, node]
            heappush(queue, (max(distance, abs(height)), tree, 2 * node + 1 + (height <= 0)))
            node = 2 * node + 1 + (height > 0)
        found.append(node - inner + tree * forest.leaves)
        held += forest.shares[tree, node - inner]
    return found


def _usable(embeddings: DataFrame) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, share: float = SEARCH_SHARE) -> DataFrame:
    """The ``k`` nearest vectors of each query row: query_id, rank, vec_id and score, the cosine.

    ``is_query`` picks the queries by their vec_id; all other rows are candidates, other queries too.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    usable = _usable(embeddings)
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (size["size"] if size else 0))
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # A query may be among the first k + 1 equals itself.
    ids = usable.dropDuplicates(["vec_id"]).withColumn("place", among_equals).where(F.col("place") <= k + 1)
    distinct = ids.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = distinct.checkpoint()
    n = distinct.count()
    place = F.pmod(F.xxhash64("first_id", F.lit("forest")), F.lit(1 << 24)) / F.lit(1 << 24)
    sample = distinct.where(place < min(1.0, SAMPLE_ROWS / max(1, n))).select("first_id", "vector").toArrow().sort_by("first_id")
    vectors = unit_rows(sample.column("vector").combine_chunks()) if len(sample) else np.zeros((0, size["size"] if size else 1))
    forest = grow_forest(vectors)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = leaf_of(forest, unit_rows(batch.column("vector")))
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), leaves.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), rows["ids"], rows["vector"]], ["leaf", "ids", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                opened = [opened_leaves(forest, query, share) for query in unit_rows(batch.column("vector"))]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in opened])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(opened).astype(np.int64)), rows["first_id"], rows["vector"]], ["leaf", "asker", "vector"])

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        best: list[tuple[int, int, float]] = []
        if len(asked) and len(held):
            ids = held.column("ids").to_pylist()
            candidates = unit_rows(held.column("vector").combine_chunks())
            for asker, query in zip(asked.column("asker").to_pylist(), unit_rows(asked.column("vector").combine_chunks())):
                scores = candidates @ query
                floor = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -2.0
                best += [(asker, i, float(scores[row])) for row in np.flatnonzero(scores >= floor) for i in ids[row]]
        a, v, s = zip(*best) if best else ((), (), ())
        return pa.table({"asker": pa.array(a, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    queries = usable.dropDuplicates(["vec_id"]).where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    queries = queries.join(distinct.select("vector", F.col("first_id").alias("asker")), "vector").select("query_id", "asker")
    askers = distinct.join(queries.select(F.col("asker").alias("first_id")).distinct(), "first_id", "left_semi")
    kind = distinct.schema["vector"].dataType.simpleString()
    index = distinct.mapInArrow(put, f"leaf long, ids array<long>, vector {kind}")
    asked = askers.select("first_id", "vector").mapInArrow(ask, f"leaf long, asker long, vector {kind}")
    # Every block of a leaf's vectors meets every block of the queries that open it.
    held_blocks = 1 + n // (forest.leaves * BLOCK_ROWS)
    asked_blocks = 1 + int(askers.count() * share / len(forest.normals)) // BLOCK_ROWS
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    index = index.withColumn("held", F.pmod(F.xxhash64("ids"), F.lit(held_blocks))).select("*", each(asked_blocks).alias("asked"))
    asked = asked.withColumn("asked", F.pmod(F.xxhash64("asker"), F.lit(asked_blocks))).select("*", each(held_blocks).alias("held"))
    tile = ["leaf", "held", "asked"]
    found = asked.groupBy(*tile).cogroup(index.groupBy(*tile)).applyInArrow(rank, "asker long, vec_id long, score double")
    found = found.groupBy("asker", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), "vec_id"]
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy(*order))).where(F.col("place") <= k + 1)
    ranked = queries.join(found, "asker").where("vec_id != query_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
