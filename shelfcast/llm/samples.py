"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 24


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, training: Column, rows: int) -> pa.Table:
    """About ``rows`` labelled texts (doc_id, text, label) in doc_id order, no text twice.

    ``training`` tells from the label table's doc_id which documents may be learned from. Documents
    are chosen by a hash of their doc_id, at a rate that expects ``rows`` of them. Null and
    contradictory labels are left out.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & training)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )
    share = min(1.0, rows / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("sample")), F.lit(_PARTS)) < int(share * _PARTS)
    texts = documents.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & chosen)
    sample = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(usable.where(chosen), "doc_id")
    first = F.min(F.struct("doc_id", "label")).alias("first")
    return sample.groupBy("text").agg(first).select("first.doc_id", "text", "first.label").toArrow().sort_by("doc_id")
