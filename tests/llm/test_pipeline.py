"""The whole chain from documents to packed sequences, on small tables made up for the tests."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, slot int"


def _run(spark, documents):
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, None), (3, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(f"exam{i}" for i in range(20))), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_runs_over_nulls_copies_and_extra_columns(spark):
    prose = lambda k: " ".join(f"word{k * i % 97}x{k}" for i in range(60))
    rows = [
        (1, prose(1)), (2, prose(2)), (3, prose(2)), (4, prose(2) + " more"), (5, None), (None, prose(5)), (6, ""),
        (7, "so " + " ".join(f"exam{i}" for i in range(20)) + " it went"),
    ]
    documents = spark.createDataFrame([(i, text, None, None, len(text or ""), "x", 3) for i, text in rows], SCHEMA)
    packed = _run(spark, documents).collect()
    placed = sorted((r.doc_id for r in packed), key=lambda i: i or 0)
    assert len(placed) == 5 and None in placed and {1, 5, 6} < set(placed) and len({2, 3, 4} & set(placed)) == 1
    assert sum(r.n_words for r in packed) in (180, 181)


def test_empty_table_gives_an_empty_one(spark):
    assert _run(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_stages_drop_and_keep_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    places = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in places.select("doc_id").collect()} == {row.doc_id for row in docs.select("doc_id").collect()}
