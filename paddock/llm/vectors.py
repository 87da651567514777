"""Latent-semantic vectors of whole texts.

A text is seen in two ways, each with terms of its own. Its shape is its pairs
of neighbouring character kinds (lower case, capitals, digits, each punctuation
mark, white space, other alphabets) and its repeated word runs. Its wording is
its words, dealt by hash into a fixed number of buckets, its pairs of
characters with each small letter by itself, and the repeated runs again; these
three weigh the same. Logarithmic counts are weighted by rarity and projected
on the main directions of a sample. Shape and wording weigh the same, so texts
that are written alike differ by what they say.

These directions are found by subspace iteration. Its products with the
term-by-term matrix are summed by Spark, so no process holds that matrix or
the sample's terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.words import ALNUM, text_bytes, window_hashes, words


def _kinds(letters: int) -> np.ndarray:
    """The kind of each byte, from 0, with small letters dealt into so many kinds."""
    kind = np.zeros(256, np.int64)  # 0: control characters and white space
    kind[0x80:] = 1
    kind[0x41:0x5B] = 2
    kind[0x30:0x3A] = 3
    kind[0x61:0x7B] = 4 + np.arange(26) % letters
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    kind[marks] = np.arange(4 + letters, 4 + letters + len(marks))
    return kind


_KIND, _LETTER = _kinds(1), _kinds(26)
_KINDS, _LETTERS = int(_KIND.max()) + 1, int(_LETTER.max()) + 1
#: Lengths in words of the runs that count as repeated.
_RUNS = (1, 3)
WORD_BUCKETS = 1 << 15
#: First terms of: pairs of kinds, runs; runs again, pairs with letters, words.
_FIRST_RUN = _KINDS * _KINDS
_WORDING = _FIRST_RUN + 2 * len(_RUNS)
_FIRST_LETTER = _WORDING + 2 * len(_RUNS)
_FIRST_WORD = _FIRST_LETTER + _LETTERS * _LETTERS
N_TERMS = _FIRST_WORD + WORD_BUCKETS
#: The group of each term; the terms of a group have length 1 together. The first is the shape.
_GROUP = np.repeat(np.arange(4), np.diff([0, _WORDING, _FIRST_LETTER, _FIRST_WORD, N_TERMS]))
#: Passes over the sample that turn random directions to the main ones.
PASSES = 3
#: Sums are taken of multiples of this step, so that they are exact and the same in any order.
_STEP = 2.0 ** -32


@dataclass
class Terms:
    """The different terms of consecutive texts, by text and term, and their counts."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_rows: int


def _run_counts(column: pa.Array) -> np.ndarray:
    """For each length of ``_RUNS``, how many runs of a text are different and how many repeat one."""
    found, n = words(column), len(column)
    hashes = found.hashes() + found.row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    out = np.zeros((n, 2 * len(_RUNS)), np.int64)
    for k, size in enumerate(_RUNS):
        runs = window_hashes(hashes, size)
        inside = found.row[:len(runs)] == found.row[size - 1:] if len(runs) else np.empty(0, bool)
        own = found.row[:len(runs)][inside]
        _, first = np.unique(runs[inside], return_index=True)
        out[:, 2 * k] = np.bincount(own[first], minlength=n)
        out[:, 2 * k + 1] = np.bincount(own, minlength=n) - out[:, 2 * k]
    return out


def terms_of(column: pa.Array) -> Terms:
    """A null text has no terms, as an empty one."""
    data, at = text_bytes(column)
    row = np.repeat(np.arange(len(column)) * N_TERMS, np.diff(at))
    same = row[:-1] == row[1:]
    pairs = [(row[:-1] + first + kind[data[:-1]] * kinds + kind[data[1:]])[same]
             for first, kind, kinds in ((0, _KIND, _KINDS), (_FIRST_LETTER, _LETTER, _LETTERS))]
    found = words(column, ALNUM, lower=True)
    bucket = (found.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(np.concatenate([*pairs, found.row * N_TERMS + _FIRST_WORD + bucket]), return_counts=True)
    runs = _run_counts(column)
    of, which = np.nonzero(runs)
    for first in (_FIRST_RUN, _WORDING):
        own = of * N_TERMS + first + which
        place = np.searchsorted(keys, own)
        keys, counts = np.insert(keys, place, own), np.insert(counts, place, runs[of, which])
    return Terms(keys // N_TERMS, keys % N_TERMS, counts, len(column))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _orthonormal(axes: np.ndarray) -> np.ndarray:
    return np.vstack([np.linalg.qr(part)[0] for part in (axes[:_WORDING], axes[_WORDING:])]).astype(np.float32)


@dataclass
class LatentSpace:
    """Term weights, and the directions that shape and wording are projected on."""

    weight: np.ndarray
    axes: np.ndarray

    def project(self, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The weighted terms, the row of each in the projections, and these: each text's shape, then its wording."""
        group = 4 * terms.row + _GROUP[terms.term]
        share = terms.count / np.bincount(group, terms.count)[group]
        value = np.log1p(1000 * share) * self.weight[terms.term]
        value = (value / np.maximum(np.sqrt(np.bincount(group, value * value)), 1e-9)[group]).astype(np.float32)
        part = 2 * terms.row + (terms.term >= _WORDING)
        out = np.zeros((2 * terms.n_rows, self.axes.shape[1]), np.float32)
        if len(part):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            out[part[first]] = np.add.reduceat(self.axes[terms.term] * value[:, None], first)
        return value, part, out

    def vectors(self, column: pa.Array) -> np.ndarray:
        """One unit vector per text; a text without known terms has the zero vector."""
        parts = self.project(terms_of(column))[2]
        return _unit(_unit(parts).reshape(len(column), -1))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            terms = terms_of(batch.column("text").slice(i, 1))
            yield pa.RecordBatch.from_arrays([pa.array([a.astype(np.int32).tobytes()], pa.binary())
                                              for a in (terms.term, terms.count)], ["term", "count"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Terms]:
    """One text at a time."""
    for batch in batches:
        for term, count in zip(batch.column("term"), batch.column("count"), strict=True):
            term, count = (np.frombuffer(a.as_buffer(), np.int32).astype(np.int64) for a in (term, count))
            yield Terms(np.zeros(len(term), np.int64), term, count, 1)


def _rows(sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()),
                                       pa.array([s.tobytes() for s in sums], pa.binary())], ["axis", "sums"])


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs, and last how many texts there are."""
    seen = np.zeros((1, N_TERMS + 1))
    for terms in _decode(batches):
        seen[0, terms.term] += 1
        seen[0, -1] += 1
    yield _rows(seen)


def _product(batches: Iterator[pa.RecordBatch], space: LatentSpace) -> Iterator[pa.RecordBatch]:
    """The term-by-term matrices of shape and wording times their axes."""
    out = np.zeros((N_TERMS, space.axes.shape[1]))
    for terms in _decode(batches):
        value, part, projected = space.project(terms)
        out[terms.term] += np.rint(value[:, None] * projected[part] / _STEP)
    yield _rows(np.ascontiguousarray(out.T))


def _add(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(s.as_buffer()) for s in parts.column("sums"))
    return pa.table({"axis": parts.column("axis").slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})


def fit(sample: DataFrame, size: int, tasks: int = 4) -> LatentSpace:
    """The ``size`` main directions of shape and of wording in a bounded sample, which ``tasks`` tasks go through."""
    encoded = sample.select("text").mapInArrow(_encode, "term binary, count binary").checkpoint().coalesce(tasks)

    def summed(task) -> np.ndarray:
        rows = encoded.mapInArrow(task, "axis int, sums binary").groupBy("axis") \
            .applyInArrow(_add, "axis int, sums binary").toArrow().sort_by("axis")
        return np.stack([np.frombuffer(s.as_buffer()) for s in rows.column("sums")])

    seen = summed(_texts_with)[0]
    weight = np.where(seen[:-1] > 0, np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 1, 0).astype(np.float32)
    axes = np.random.default_rng(7).standard_normal((N_TERMS, size))
    for _ in range(PASSES):
        axes = summed(partial(_product, space=LatentSpace(weight, _orthonormal(axes)))).T
    return LatentSpace(weight, _orthonormal(axes))
