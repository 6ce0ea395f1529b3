"""Identify the language of texts with hyperdimensional letter profiles.

Each letter has a random vector of signs. The vector of a trigram binds those of its letters, rotated
by their place, by multiplication; a text or a language is the sum (bundle) of its trigrams' vectors,
and a text gets the language whose prototype makes the smallest angle with it.

The dot product of a text with a prototype is the sum of its trigrams' own dot products, so these are
tabled once, and no text needs its long vector built. Its length follows from the trigram counts, as
random vectors are all but orthogonal.

A text that is null or has no letter is ``und`` with score 0. Equal scores go to the language that
sorts first. Every row is judged by itself; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import TextSlice, text_slices

#: Documents of each language that its prototype is made from.
TRAINING_ROWS = 400
DIMENSIONS = 2048
UNKNOWN = "und"
_LETTERS = 64
_TRIGRAMS = _LETTERS**3
_TABLED = 0x20000


@dataclass
class LanguageModel:
    languages: list[str]
    products: np.ndarray  # of each trigram's vector with each prototype


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """0 for what is no letter; 1 to 26 for a to z in either case; other letters share the rest."""
    numbers = np.zeros(_TABLED, np.uint8)
    for code in range(_TABLED):
        if (sign := chr(code)).isalpha():
            lower = ord(sign.lower()[0])
            numbers[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower * 2654435761 % 2**32 * 37 // 2**32
    return numbers


def _trigrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of a slice and the text of each; every gap between words counts as one sign."""
    data = np.concatenate([part.data, np.zeros(4, np.uint8)]).astype(np.int32)
    at = np.flatnonzero((part.data & 0xC0) != 0x80)
    one, two, three, four = (data[at + k] for k in range(4))
    code = np.where(one < 0x80, one, np.where(one < 0xE0, (one & 31) << 6 | two & 63, (one & 15) << 12 | (two & 63) << 6 | three & 63))
    code = np.where(one >= 0xF0, (one & 7) << 18 | (two & 63) << 12 | (three & 63) << 6 | four & 63, code)
    letters = _letter_numbers()[np.minimum(code, _TABLED - 1)].astype(np.int64)
    if (rare := code >= _TABLED).any():
        names, which = np.unique(code[rare], return_inverse=True)
        letters[rare] = np.array([27 * chr(name).isalpha() for name in names])[which]
    text = np.searchsorted(part.offsets, at, "right") - 1
    before = np.concatenate([[0], letters[:-1]])
    starts = np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]
    keep = (letters > 0) | (before > 0) & ~starts
    letters, text = letters[keep], text[keep]
    same = np.concatenate([[False], text[1:] == text[:-1]])[: len(text)]
    one_back = np.where(same, np.concatenate([[0], letters[:-1]])[: len(text)], 0)
    same_two = same & np.concatenate([[False], same[:-1]])[: len(text)]
    two_back = np.where(same_two, np.concatenate([[0, 0], letters[:-2]])[: len(text)], 0)
    return two_back * _LETTERS**2 + one_back * _LETTERS + letters, text


def _profile(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(_TRIGRAMS)
    for part in text_slices(texts):
        counts += np.bincount(_trigrams(part)[0], minlength=_TRIGRAMS)
    return counts


def _vectors(trigrams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    a, b, c = trigrams // _LETTERS**2, trigrams // _LETTERS % _LETTERS, trigrams % _LETTERS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


def fit_languages(documents: DataFrame, training: Column, rows: int = TRAINING_ROWS, seed: int = 9) -> LanguageModel:
    """Prototypes of all languages, each from about ``rows`` of its documents, chosen by hash."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & training)
    share = known.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 24)) / F.lit(1 << 24)
    # One row a language, of which the model holds far more; so no text is shuffled.
    texts = known.where(F.col("text").isNotNull()).select("doc_id", "lang", "text").join(F.broadcast(share), "lang").where(place < F.col("share"))
    table = texts.select("doc_id", "lang", "text").toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    profiles = np.zeros((len(languages), _TRIGRAMS))
    of = np.array(table.column("lang").to_pylist(), object)
    for i, language in enumerate(languages):
        profiles[i] = _profile(table.column("text").filter(pa.array(of == language)).combine_chunks())
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (_LETTERS, DIMENSIONS))
    seen = np.flatnonzero(profiles.sum(axis=0))
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for some in np.array_split(seen, 1 + len(seen) // 4096):
        prototypes += (profiles[:, some] @ _vectors(some, letters)).astype(np.float32)
    prototypes /= np.maximum(1e-9, np.linalg.norm(prototypes, axis=1, keepdims=True))
    products = np.zeros((_TRIGRAMS, len(languages)), np.float32)
    for some in np.array_split(np.arange(_TRIGRAMS), _TRIGRAMS // 4096):
        products[some] = _vectors(some, letters) @ prototypes.T
    return LanguageModel(languages, products)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        best, score = [np.empty(0, np.int64)], [np.empty(0)]
        for part in text_slices(batch.column("text"), 1 << 19):
            trigrams, text = _trigrams(part)
            n = part.last - part.first
            dots = np.stack([np.bincount(text, products[trigrams], n) for products in model.products.T], axis=1) if model.languages else np.zeros((n, 1))
            keys = np.sort(text * _TRIGRAMS + trigrams)
            firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            counts = np.diff(np.concatenate([firsts, [len(keys)]])).astype(float)
            lengths = np.sqrt(DIMENSIONS * np.bincount(keys[firsts] // _TRIGRAMS, counts**2, n))
            cosine = np.clip(dots.max(axis=1) / np.maximum(lengths, 1e-9), 0, 1)
            known = (lengths > 0) & bool(model.languages)
            best.append(np.where(known, dots.argmax(axis=1), len(model.languages)))
            score.append(np.where(known, cosine, 0.0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
            ["doc_id", "lang_pred", "score"],
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the cosine with that language's prototype."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(partial(_identify, model=model), "doc_id long, lang_pred string, score double")
