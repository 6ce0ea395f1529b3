"""Mine hard negatives: rows of another label that score high against an anchor, but clearly below a positive.

Every vector is rotated at random and stored as a few one-bit codes, which together tell each component's place between
the vector's extremes. With them comes the vector's alignment with the code vector that they spell. The codes of two
vectors estimate their inner product from popcounts alone, and by Cauchy and Schwarz the product is off by no more than
the lengths of what the codes leave out allow. An anchor takes from each block of rows only those whose interval can
reach the scores asked for, best first, until no interval left can beat the rows it has; these are scored exactly in
whole numbers. So the codes save work, but never change the result.

Components are scaled and rounded down to whole numbers first. Ties in score go to the smaller vec_id. Rows take no part
if their vec_id or label is null, or if their vector is null, empty, of another length than most, or holds a component
that is null, not finite or so large that scores would not fit a long. Of rows that share a vec_id, the one with the
smallest label and vector counts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.ordered import store

#: Whole numbers that a component of 1.0 spans.
SCALE = 256
#: One-bit codes of a vector. Each halves what is left out.
CODES = 6
#: Rows, and anchors, that a task is expected to compare at once.
BLOCK_ROWS = 8192
#: Largest size of a score.
LARGEST = 2.0**62

CODED = "vec_id long, label long, vector array<long>, codes array<long>, alignment double, remainder double"
WISHES = ["positive_id", "positive_score", "lowest", "highest"]


@dataclass
class Coded:
    """Vectors of whole numbers with their codes (row, code, word), alignments and the lengths of what these leave out."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    alignments: np.ndarray
    remainders: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    @classmethod
    def of(cls, table: pa.Table) -> Coded:
        n = len(table)
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        column = lambda name: table.column(name).to_numpy()
        codes = flat("codes").view(np.uint64).reshape(n, CODES, -1)
        return cls(column("vec_id"), column("label"), flat("vector").reshape(n, -1), codes, column("alignment"), column("remainder"))


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random rotation of ``size`` dimensions into the next multiple of 64, which keeps all inner products."""
    width = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0][:size]


def encode(vectors: np.ndarray, turned_by: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of the rotated vectors, their alignments, and the lengths of the remainders.

    Code k counts 2**k at each component that it holds and -2**k at all others; the sum is the code vector. The
    alignment is what to stretch that by to come nearest to the rotated vector.
    """
    turned = vectors @ turned_by
    extreme = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-300)
    steps = np.minimum((turned / extreme + 1) * 2 ** (CODES - 1), 2**CODES - 1).astype(np.uint8)
    code_vectors = 2.0 * steps - (2**CODES - 1)
    alignments = (turned * code_vectors).sum(axis=1) / (code_vectors**2).sum(axis=1)
    codes = [np.packbits(steps >> code & 1, axis=1, bitorder="little").view(np.uint64) for code in range(CODES)]
    return np.stack(codes, axis=1), alignments, np.linalg.norm(turned - alignments[:, None] * code_vectors, axis=1)


def intervals(anchor: int, anchors: Coded, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each of ``rows`` can have with an anchor, from their codes."""
    width = 64 * rows.codes.shape[2]
    product = np.zeros(len(rows.ids), np.int64)
    for i in range(CODES):
        for k in range(CODES):
            differ = np.bitwise_count(rows.codes[:, k] ^ anchors.codes[anchor, i]).sum(axis=1, dtype=np.int64)
            product += (width - 2 * differ) << (i + k)
    estimate = anchors.alignments[anchor] * rows.alignments * product
    norm, left = anchors.norms[anchor], anchors.remainders[anchor]
    # The coded anchor, which is no longer than the anchor, times a row's remainder; the anchor's remainder times the row.
    off = norm * rows.remainders + left * rows.norms
    off += 1e-9 * norm * rows.norms + 1e-6  # the rounding of the estimate itself
    return estimate - off, estimate + off


def top_scores(anchor: np.ndarray, rows: Coded, chosen: np.ndarray, low: np.ndarray, high: np.ndarray, lowest: int, highest: int, k: int) -> list[tuple[int, int]]:
    """The first ``k`` (score, vec_id) among the ``chosen`` rows with a score from ``lowest`` to ``highest``."""
    able = np.flatnonzero(chosen & (high >= lowest) & (low <= highest))
    able = able[np.argsort(-high[able], kind="stable")]
    best, at, step = [], 0, 4 * k
    while at < len(able) and (len(best) < k or high[able[at]] >= best[-1][0]):
        part = able[at : at + step]
        scores = rows.vectors[part] @ anchor
        fits = (scores >= lowest) & (scores <= highest)
        best = sorted([*best, *zip(scores[fits].tolist(), rows.ids[part][fits].tolist())], key=lambda x: (-x[0], x[1]))[:k]
        at, step = at + step, 2 * step
    return best


def _usable(embeddings: DataFrame) -> DataFrame:
    """One row per vec_id that takes part, its vector in whole numbers."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    bound = F.sqrt(F.lit(LARGEST) / F.greatest(F.size("vector"), F.lit(1))) / SCALE - 1
    # NaN is larger than any number here, so it fails the bound as well.
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < bound)))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("vec_id", "row.label", "row.vector")


def _coded(rows: DataFrame) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned_by = None
        for batch in batches:
            if len(batch):
                vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(np.float64)
                turned_by = rotation(vectors.shape[1]) if turned_by is None else turned_by
                codes, alignments, remainders = encode(vectors, turned_by)
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * (codes.size // len(batch))
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.view(np.int64).ravel()))
                added = [lists, pa.array(alignments), pa.array(remainders)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "codes", "alignment", "remainder"])

    return rows.mapInArrow(code, CODED)


def _first_rows(wishes: DataFrame, rows: DataFrame, same_label: bool, k: int, blocks: tuple[int, int]) -> DataFrame:
    """For each wish, an anchor with a range of scores, its first ``k`` rows of the same label or of others.

    Every block of anchors meets every block of rows in a task, which returns ``k`` rows a wish at most.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            asked = asked.sort_by("vec_id")
            anchors, table = Coded.of(asked), Coded.of(held)
            before = None
            for i, wish in enumerate(asked.select(WISHES).to_pylist()):
                if anchors.ids[i] != before:
                    before = anchors.ids[i]
                    low, high = intervals(i, anchors, table)
                    chosen = ((table.labels == anchors.labels[i]) == same_label) & (table.ids != before)
                best = top_scores(anchors.vectors[i], table, chosen, low, high, wish["lowest"], wish["highest"], k)
                found += [(int(before), wish["positive_id"], wish["positive_score"], row, score) for score, row in best]
        columns = zip(*found) if found else [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    asked = wishes.withColumn("asked", dealt(blocks[0])).select("*", each(blocks[1]).alias("held"))
    held = rows.withColumn("held", dealt(blocks[1])).select("*", each(blocks[0]).alias("asked"))
    held = held.toDF(*held.columns)  # else both sides would have the same columns
    found = asked.groupBy("asked", "held").cogroup(held.groupBy("asked", "held")).applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Hard negatives of (vec_id, label, embedding) for each anchor and each of its first ``positives`` rows of its label.

    ``is_anchor`` picks the anchors by vec_id. A negative has another label and a score between ``least_percent`` and
    ``most_percent`` of the positive's; the first ``negatives`` of them are returned with their rank, all if there are
    fewer: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = store(_coded(_usable(embeddings)), "hard_negatives")
    anchors = rows.where(is_anchor)
    blocks = tuple(1 + n // BLOCK_ROWS for n in (anchors.count(), rows.count()))
    any_score = [F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(-int(LARGEST)), F.lit(int(LARGEST))]
    alike = _first_rows(anchors.withColumns(dict(zip(WISHES, any_score))), rows, True, positives, blocks)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    lowest, highest = F.ceil(share(least_percent)).cast("long"), F.floor(share(most_percent)).cast("long")
    # Shares of a negative score leave no room between them.
    wishes = alike.where("score >= 0").select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), lowest.alias("lowest"), highest.alias("highest")
    )
    found = _first_rows(anchors.join(wishes, "vec_id"), rows, False, negatives, blocks)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
