"""Runnable jobs over a folder of document tables: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    conversation_repair, decontamination, html_text, language_id, language_model, neighbours, ngram_join, packing, quality,
    secret_scan, source_mix, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and whether it is contaminated."""
    return decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of near duplicates that it belongs to."""
    return ngram_join.similarity_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its probability of being toxic, learned without fold 1 of 3."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, data_dir, "labels"), _fold(3) != 1)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


#: Secrets of fewer characters show neither their start nor their hash, from which they could be guessed.
LONG_SECRET = 16


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents; long ones are shown by their first characters and their hash."""
    long = F.length("secret") >= LONG_SECRET
    scanner = secret_scan.fit_scanner(secret_scan.example_findings(spark))
    return secret_scan.find_secrets(_table(spark, data_dir, "documents"), scanner).select(
        "doc_id",
        "position",
        F.when(long, F.concat(F.left("secret", F.lit(4)), F.lit("..."))).alias("starts_with"),
        F.length("secret").alias("n_chars"),
        F.when(long, F.sha2("secret", 256)).alias("secret_sha256"),
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its probability of being of good quality, learned without fold 0 of 5."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels"), _fold(5) != 0)
    return quality.score_quality(documents, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language, learned without fold 2 of 4."""
    documents = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(documents, language_id.fit_languages(documents, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"), html_text.fit_extractor())


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability by the language model and by word frequencies, learned without fold 2 of 7."""
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cost and audit of its repair, and a digest of the repaired turns."""
    report, repaired = conversation_repair.repair_conversations(turns)
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return report.join(conversation_repair.conversation_digests(repaired), "conv_id", "left").select(*report.columns, digest)


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size and the words that the mix of all sources takes from it."""
    mix = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("document.doc_id", "size", "source_size", "target", taken, "source", "copies")
