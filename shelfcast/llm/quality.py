"""Score document quality with a byte-level convolutional network, trained and run in numpy.

Learned filters of ``WIDTH`` bytes slide over the whole text at half their width, so that chunks
overlap and every byte is covered. Each filter keeps its largest response in the document, and a
logistic layer combines these into one probability.

A null or empty text has one chunk of zero bytes. Every row is scored by itself, so repeated rows get
equal scores; other columns are ignored. Without labels of both kinds the score is their share.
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
from shelfcast.llm.text_arrays import TextSlice, text_slices

#: Labelled documents that the network is trained on.
TRAINING_ROWS = 3_000
#: Documents from this score on are of good quality.
THRESHOLD = 0.3
WIDTH = 8
FILTERS = 16
EPOCHS = 12
_STRIDE = WIDTH // 2
_SLICE_BYTES = 1 << 18


@dataclass
class QualityModel:
    filters: np.ndarray  # response of each filter to each byte at each place of a chunk
    weights: np.ndarray
    bias: np.ndarray


def _chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-chunks of all texts, each text padded with zeros, and the first and last chunk of each."""
    lengths = np.diff(part.offsets)
    halves = np.maximum(1, -(-lengths // _STRIDE)) + 1
    ends = np.cumsum(halves)
    firsts = ends - halves
    padded = np.zeros(int(ends[-1]) * _STRIDE, np.uint8)
    padded[np.arange(len(part.data)) + np.repeat(firsts * _STRIDE - part.offsets[:-1], lengths)] = part.data
    return padded.reshape(-1, _STRIDE), firsts, ends - 1


def _responses(halves: np.ndarray, filters: np.ndarray) -> np.ndarray:
    out = np.zeros((len(halves) - 1, filters.shape[2]), np.float32)
    for k in range(_STRIDE):
        out += filters[k][halves[:-1, k]]
        out += filters[k + _STRIDE][halves[1:, k]]
    return out


def _probability(pooled: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ model.weights + model.bias[0], -30, 30)))


def train_network(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> QualityModel:
    """Adam on the logistic loss; a filter learns from the chunk where it responded most."""
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(
        draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        draw.normal(0, 0.3, FILTERS).astype(np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )
    if not 0 < labels.sum() < len(labels):
        model.weights[:] = 0
        return model
    slices = [(part, *_chunks(part)) for part in text_slices(texts, _SLICE_BYTES)]
    documents = [(halves[a : b + 1], labels[part.first + i]) for part, halves, firsts, lasts in slices for i, (a, b) in enumerate(zip(firsts, lasts))]
    parameters = [model.filters, model.weights, model.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(documents))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            bests, pooled = [], []
            for i in batch:
                response = _responses(documents[i][0], model.filters)
                best = response.argmax(axis=0)
                bests.append(best)
                pooled.append(response[best, np.arange(FILTERS)])
            pooled = np.array(pooled)
            error = (_probability(pooled, model) - np.array([documents[i][1] for i in batch])) / len(batch)
            into = error[:, None] * model.weights * (pooled > 0)
            gradient = np.zeros_like(model.filters)
            for i, best, own in zip(batch, bests, into):
                halves = documents[i][0]
                for k in range(WIDTH):
                    gradient[k, halves[best + k // _STRIDE, k % _STRIDE], np.arange(FILTERS)] += own
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            gradients = [gradient, np.maximum(pooled, 0).T @ error + 1e-4 * model.weights, np.array([error.sum()])]
            for p, g, (m, v) in zip(parameters, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on up to about ``rows`` labelled documents."""
    table = labelled_texts(documents, labels, "quality", training, rows)
    return train_network(table.column("text").combine_chunks(), table.column("label").to_numpy().astype(float))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [np.empty(0)]
        for part in text_slices(batch.column("text"), _SLICE_BYTES):
            halves, firsts, lasts = _chunks(part)
            edges = np.stack([firsts, lasts], axis=1).ravel()
            responses = np.concatenate([_responses(halves, model.filters), np.zeros((1, FILTERS), np.float32)])
            scores.append(_probability(np.maximum.reduceat(responses, edges)[::2], model))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id and score, the probability of good quality."""
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(partial(_score, model=model), "doc_id long, score double")
