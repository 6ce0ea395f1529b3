"""Find toxic passages as maximum-scoring segments and score documents by how rare such passages are.

Each word, and each start that words share, gets the log-odds of occurring in toxic against clean
documents, with a Dirichlet prior spread over words by their overall frequency, shrunk towards zero by
its uncertainty. A word counts by the stronger of the two, and less each time it is repeated. One scan
of a document finds all its maximal segments. Segment scores of clean documents follow an extreme-
value law; it turns a segment's score into the number of such segments that a clean document of that
length would hold by chance. The evidence of all significant segments, calibrated on labelled
documents that the log-odds were not taken from, gives the document's probability.

A null, empty or wordless text has no passages and gets the probability of a document without any.
Every row is scored by itself, so repeated rows get equal scores; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.samples import labelled_texts
from shelfcast.llm.text_arrays import LETTERS, TextSlice, Words, hash_spans, release_memory, split_words, text_slices

#: Labelled documents that the model is fitted on.
TRAINING_ROWS = 8_000
#: Documents from this score on are toxic.
THRESHOLD = 0.7
#: Bytes of a term. A word's first term is its stem; the rest of a long word, or of text without spaces, has terms too.
TERM_BYTES = 6
#: Bytes of the start of a term, which is a term as well: inflected words differ early, and each form alone is rare.
START_BYTES = 4
#: Documents' worth of the Dirichlet prior.
PRIOR = 10.0
#: Standard errors by which log-odds are shrunk.
CAUTION = 2.0
#: What each word costs a segment, so that segments end where toxic words get sparse.
WORD_COST = 0.2
#: A segment is significant if a clean document holds fewer than this many by chance.
MAX_CHANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    decay: float
    rate: float
    intercept: float
    slope: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a sequence, in one pass (Ruzzo and Tompa, 1999)."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    lows, highs, starts, ends, links = [], [], [], [], []
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, start = float(sums[at]), float(sums[at + 1]), at
        while True:
            j = len(lows) - 1
            while j >= 0 and lows[j] >= low:
                j = links[j]
            if j < 0 or highs[j] >= high:
                break
            low, start = lows[j], starts[j]
            del lows[j:], highs[j:], starts[j:], ends[j:], links[j:]
        lows.append(low), highs.append(high), starts.append(start), ends.append(at + 1), links.append(j)
    return [(s, e, h - l) for s, e, h, l in zip(starts, ends, highs, lows)]


def _starts(part: TextSlice, words: Words) -> np.ndarray:
    """Hashes of the first bytes of each term."""
    return hash_spans(part.data, words.starts, np.minimum(words.ends, words.starts + START_BYTES))


def _weights_of(hashes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each hash, 0 for unknown terms."""
    if not len(terms):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, weights[at], 0.0)


def _fade_repeats(odds: np.ndarray, words: Words) -> np.ndarray:
    """Divide a toxic term's odds by how often the text has had it so far: repeating a word adds little evidence."""
    telling = np.flatnonzero(odds > 0)
    text, hashes = np.searchsorted(words.bounds, telling, "right"), words.hashes[telling]
    order = np.lexsort((hashes, text))
    text, hashes, telling = text[order], hashes[order], telling[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    place = np.arange(len(order))
    odds[telling] /= place - np.maximum.accumulate(np.where(new, place, 0)) + 1
    return odds


def _segments(column: pa.Array, terms: np.ndarray, weights: np.ndarray):
    """Per text: its number of words, its segments, and where its words lie in its slice's bytes."""
    for part in text_slices(column):
        words = split_words(part, LETTERS, TERM_BYTES)
        whole, start = (_weights_of(hashes, terms, weights) for hashes in (words.hashes, _starts(part, words)))
        odds = np.where(np.abs(whole) >= np.abs(start), whole, start)
        scores = _fade_repeats(odds, words) - WORD_COST
        rises = np.concatenate([[0], np.cumsum(scores > 0)])
        for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            found = maximal_segments(scores[first:last]) if rises[last] > rises[first] else []
            yield part, i, last - first, found, words.starts[first:last], words.ends[first:last]


def _log_odds(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shrunken log-odds of each word that tells toxic from clean documents, by its hash."""
    terms, labels = [], []
    for part in text_slices(texts):
        words = split_words(part, LETTERS, TERM_BYTES)
        hashes = np.stack([words.hashes, _starts(part, words)])
        for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            own = np.unique(hashes[:, first:last])
            terms.append(own)
            labels.append(np.full(len(own), toxic[part.first + i]))
    names, which = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]), return_inverse=True)
    marks = np.concatenate([np.empty(0, bool), *labels]).astype(bool)
    n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())], float)
    counts = np.stack([np.bincount(which[marks == k], minlength=len(names)) for k in (False, True)]).astype(float)
    prior = PRIOR * (counts.sum(axis=0) + 0.5) / (n.sum() + 1)
    with_word = counts + prior
    without = n[:, None] + PRIOR - np.minimum(with_word, n[:, None] + PRIOR - 0.5)
    odds = np.log(with_word) - np.log(without)
    delta = odds[1] - odds[0]
    error = CAUTION * np.sqrt((1 / with_word + 1 / without).sum(axis=0))
    shrunk = np.sign(delta) * np.maximum(0, np.abs(delta) - error)
    return names[shrunk != 0], shrunk[shrunk != 0]


def _evidence(n_words: int, segments: list[tuple[int, int, float]], decay: float, rate: float) -> tuple[float, list[int]]:
    """Summed -log of the chance counts of the significant segments, and which these are."""
    chances = [rate * max(1, n_words) * np.exp(-decay * score) for _, _, score in segments]
    kept = [i for i, chance in enumerate(chances) if chance < MAX_CHANCE]
    return float(sum(-np.log(max(chances[i], 1e-300)) for i in kept)), kept


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly damped logistic regression, by Newton's method."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        damping = np.diag([1e-3, 1e-2])
        gradient = design.T @ (y - p) - damping @ beta
        beta = beta + np.linalg.solve((design.T * (p * (1 - p))) @ design + damping, gradient)
    return float(beta[0]), float(max(0.0, beta[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Column, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to about ``rows`` labelled documents: log-odds on two thirds, calibration on the rest."""
    table = labelled_texts(documents, labels, "toxic", training, rows)
    texts = table.column("text").combine_chunks()
    toxic = table.column("label").to_numpy().astype(bool)
    holds = np.arange(len(toxic)) % 3 == 0
    terms, weights = _log_odds(texts.filter(pa.array(~holds)), toxic[~holds])
    rest, marks = texts.filter(pa.array(holds)), toxic[holds]
    found = [(int(n_words), segments) for _, _, n_words, segments, _, _ in _segments(rest, terms, weights)]
    lengths = np.array([max(1, n) for n, _ in found], float)
    best = np.array([max((score for _, _, score in segments), default=0.0) for _, segments in found])
    clean = ~marks
    chance = best[clean & (best > 0)]
    decay = 1 / max(0.1, float(chance.mean())) if len(chance) else 1.0
    rate = (len(chance) + 0.5) / (float(lengths[clean].sum()) + 1.0)
    evidence = np.array([_evidence(n, segments, decay, rate)[0] for n, segments in found])
    intercept, slope = _logistic(evidence, marks.astype(float)) if len(marks) else (-3.0, 1.0)
    release_memory()  # the calling process goes on, often for hours
    return ToxicityModel(terms, weights, decay, rate, intercept, slope)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, passages = [], []
        for part, i, n_words, segments, starts, ends in _segments(batch.column("text"), model.terms, model.weights):
            evidence, kept = _evidence(n_words, segments, model.decay, model.rate)
            scores.append(1 / (1 + np.exp(-min(30.0, model.intercept + model.slope * evidence))))
            spans = [(starts[segments[k][0]], ends[segments[k][1] - 1]) for k in kept]
            passages.append([part.data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(pa.string()))],
            ["doc_id", "score", "passages"],
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (probability of being toxic) and its significant passages."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(partial(_score, model=model), "doc_id long, score double, passages array<string>")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with their own columns; rows without a doc_id stay."""
    toxic = score_toxicity(documents, model).where(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)
