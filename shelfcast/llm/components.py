"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node that it is connected to.

    Returns (node, component) for nodes other than the component's smallest. Edges are re-hung in
    turn from each node's larger and smaller neighbours onto its smallest one until every component
    is a star, which takes a few passes; each pass is checkpointed on shared storage. Self-loops and
    repeated edges are harmless.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = pairs.checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        pairs = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        onto_low = pairs.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smallest.select("a", F.col("low").alias("b")).union(onto_low).distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
