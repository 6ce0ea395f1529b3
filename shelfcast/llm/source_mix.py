"""Mix documents so that each source contributes a target number of words.

Every source has a weight and may fill its share of all words, but no more than ``most_copies`` times the words that it
has; what it can't fill is shared again among the others by weight. A source's documents are then drawn by systematic
sampling: each is expected as many times as the target holds the source, these expected copies are summed up along the
source, one random offset is added, and a document is taken once for each whole number that its own part of the sum
crosses. Documents lie in order of size, so the words taken differ from the target by less than the source's longest
document; of a few random offsets the one that comes nearest is used. Draws depend on ``seed`` and the documents alone: a rerun takes the same ones, however the table is laid out.

Words are runs of anything but white space. A null source is a source of its own and comes last. A null or wordless
text has size 0 and can be taken like any other. Repeated rows count each time. An empty table gives an empty mix.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.ordered import store_in_order

#: Weights of the sources in code point order, again and again.
WEIGHTS = (5, 2, 1)
#: Times that a document may be taken.
MOST_COPIES = 3
#: Random offsets, evenly apart, of which each source takes the one that brings it nearest to its target.
OFFSETS = 16


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add to one row for each source (source, source_size) its ``target`` number of words."""
    ordered = store_in_order(sources, [F.col("source").asc_nulls_last()], "mix_sources")
    before = ordered.groupBy("slice").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("slice")) - F.col("rows")
    before = before.select("slice", (earlier - F.col("first")).alias("shift"))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("place") + F.col("shift"), F.lit(len(weights))).cast("int"))
    most = F.col("source_size") * most_copies
    weighed = ordered.join(before, "slice").select("source", "source_size", weight.alias("weight"), most.alias("most"))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    # Sources are filled up until none has more than it can hold; all others get the same number of words by weight.
    by_weight = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(by_weight)
        held, free = weighed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = (total - (held or 0)) / free if free else by_weight
        if level <= by_weight:
            break
        by_weight = level
    return weighed.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(by_weight)).alias("target"))


def mix_sources(
    documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, text).

    Returns ``document``, a struct of the columns to ``keep``, with its size, source, source_size, target and copies.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    kept = F.struct(*[F.col(f"`{c}`") for c in keep])
    sized = documents.select(kept.alias("document"), "doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    placed = store_in_order(sized, ["source", "size", "doc_id"], "mix_documents")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)

    # A source's part of each slice, with the number of its documents in earlier ones.
    parts = placed.groupBy("source", "slice").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("source").orderBy("slice")) - F.col("rows")
    parts = _with_source(parts.select("source", "slice", (earlier - F.col("first")).alias("shift")), targets)
    numbered = _with_source(placed, parts, "slice").withColumn("number", F.col("place") + F.col("shift"))

    # All documents of a source are expected equally often, so the sum up to one is a product.
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    crossed = lambda offset: F.floor((F.col("number") + 1) * expected + offset) - F.floor(F.col("number") * expected + offset)
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    shifted = lambda k: F.pmod(start + F.lit(k / OFFSETS), F.lit(1.0))
    tried = [F.struct(F.abs(F.sum(F.col("size") * crossed(shifted(k))) - F.first("target")).alias("off"), F.lit(k).alias("k")) for k in range(OFFSETS)]
    nearest = numbered.groupBy("source").agg(F.least(*tried)["k"].alias("k"))
    copies = crossed(F.pmod(start + F.col("k") / OFFSETS, F.lit(1.0)))
    return _with_source(numbered, nearest).select("document", "source", "size", "source_size", "target", copies.alias("copies"))


def _with_source(rows: DataFrame, of_sources: DataFrame, *also: str) -> DataFrame:
    """Add to ``rows`` what ``of_sources`` holds of their source, a null one included."""
    keys = ("source", *also)
    named = of_sources.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return rows.join(named, same).drop(*[f"_{key}" for key in keys])


def mixed_documents(mix: DataFrame) -> DataFrame:
    """The mixed documents themselves, one row for each time that one is taken."""
    return mix.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")
