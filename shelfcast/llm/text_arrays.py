"""Whole Arrow batches of text as byte arrays: splitting, hashing and shingling without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone. Keeps the working arrays of a task small.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of the words that white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of letters: a to z in either case, and all of any letter or sign beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("a") : ord("z") + 1] = LETTERS[ord("A") : ord("Z") + 1] = LETTERS[0x80:] = True

#: Letters and digits.
LETTERS_DIGITS = LETTERS.copy()
LETTERS_DIGITS[ord("0") : ord("9") + 1] = True


class TextSlice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch: text i has ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def release_memory() -> None:
    """Give back the tables and buffers kept for further texts."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of each span, which ignore the case of A to Z."""
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def split_words(part: TextSlice, word_bytes: np.ndarray, longest: int | None = None) -> Words:
    """Words are the longest runs of ``word_bytes``; their hashes ignore the case of A to Z.

    With ``longest``, a run of more bytes becomes several words: one for each further ``longest`` bytes.
    """
    data, offsets = part.data, part.offsets
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    after = np.zeros(len(data), bool)
    after[1:] = inside[:-1]
    after[edges] = False
    starts = np.flatnonzero(inside & ~after)
    before = np.zeros(len(data), bool)
    before[:-1] = inside[1:]
    before[edges - 1] = False
    ends = np.flatnonzero(inside & ~before) + 1
    if longest is not None and len(starts):
        pieces = -(-(ends - starts) // longest)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + longest * number
        ends = np.minimum(starts + longest, np.repeat(ends, pieces))
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and the bounds of each text's windows.

    A text of fewer words, but not none, has its whole word sequence as its one window.
    """
    counts = np.diff(words.bounds)
    n_windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_windows)])
    text = np.repeat(np.arange(len(counts)), n_windows)
    first = words.bounds[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    length = np.minimum(counts, size)[text]
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        step = padded[first + k]
        if k:
            step = np.where(k < length, step, np.uint64(0))
        hashes = hashes * np.uint64(_MULTIPLIER) + step
    return mix(hashes + length.astype(np.uint64)), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats; returns the joined sets and their bounds."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.searchsorted(text[keep], np.arange(len(bounds)))
