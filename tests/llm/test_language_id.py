"""Language identification against explicitly built long vectors, and on odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm import language_id
from shelfcast.llm.language_id import fit_languages, identify_languages

SENTENCES = {
    "en": "the children were walking through the old town when it started to rain and they ran home",
    "de": "die Kinder gingen durch die alte Stadt als es zu regnen begann und sie liefen nach Hause",
    "el": "τα παιδιά περπατούσαν στην παλιά πόλη όταν άρχισε να βρέχει και έτρεξαν στο σπίτι",
}


def test_tells_languages_apart(spark):
    rows = []
    for n, (language, sentence) in enumerate(SENTENCES.items()):
        words = sentence.split()
        rows += [(100 * n + i, " ".join(words[i % 9 :] + words[: i % 7]), language) for i in range(40)]
    rows += [(900, "the rain", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(1))
    model = fit_languages(table, F.col("doc_id") % 4 != 2)
    found = {row.doc_id: row for row in identify_languages(table, model).collect()}
    assert all(found[i].lang_pred == language for i, _, language in rows if language)

    odd = [(1, None), (2, ""), (3, "123 ?!"), (4, "THE CHILDREN " * 9000), (None, "die Kinder"), (6, "the"), (7, "𝒳𝒴"), (8, "\U0001f3f4\U000e0067\U000e0062\U000e007f"), (9, "𠀀𠀁")]
    got = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [row.lang_pred for row in got[:6]] == ["und", "und", "und", "en", "de", "en"]
    assert got[7].lang_pred == "und"  # a flag, spelled with signs that are no letters
    assert got[6].lang_pred in SENTENCES and got[8].lang_pred in SENTENCES and all(0 <= row.score <= 1 for row in got)
    nothing = fit_languages(table.limit(0), F.lit(True))
    assert {row.lang_pred for row in identify_languages(table, nothing).collect()} == {"und"}


def test_tabled_cosines_are_those_of_long_vectors(spark):
    table = spark.createDataFrame([(i, s, k) for i, (k, s) in enumerate(SENTENCES.items())], "doc_id long, text string, lang string")
    model = fit_languages(table, F.lit(True), seed=9)
    letters = np.random.default_rng(9).choice(np.array([-1, 1], np.float32), (64, language_id.DIMENSIONS))
    vectors = {}
    for language, sentence in SENTENCES.items():
        counts = language_id._profile(pa.array([sentence]))
        seen = np.flatnonzero(counts)
        vectors[language] = counts[seen] @ language_id._vectors(seen, letters)
    for row in identify_languages(table, model).collect():
        own = vectors[model.languages[0] if row.lang_pred == "und" else row.lang_pred]
        assert abs(row.score - own @ own / np.linalg.norm(own) / np.linalg.norm(own)) < 0.12
