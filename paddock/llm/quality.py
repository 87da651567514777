"""Text quality by votes of the most similar labelled documents.

A bounded sample of labelled documents spans a latent-semantic space and is
broadcast as vectors in it. Every document's exact cosine similarity to all
of them is computed in blocks; the nearest vote for their label, weighted by
similarity.

Odd input: a null or empty text has no terms, and its score is the share of
good documents in the sample, as it is for every text when only one label is
known; without any label the score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm import vectors
from paddock.llm.sampling import fold, labelled_sample
from paddock.llm.words import chunks

#: Labelled documents that are compared with; bounds what is broadcast.
MOST_LABELLED = 4096
#: Of the shape and of the wording.
DIMENSIONS = 16
NEIGHBOURS = 15
FOLDS = 5
#: Bytes of text that are scored at once.
CHUNK = 1 << 20
KEEP_FROM = 0.3


@dataclass
class Voters:
    """The labelled vectors and the space they lie in."""

    space: vectors.LatentSpace | None
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if self.space is None:
            return np.full(len(texts), prior)
        likeness = self.space.vectors(texts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 0).astype(float)
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.clip(np.where(total > 0, votes / np.maximum(total, 1e-12), prior), 0, 1)


def _place(batches: Iterator[pa.RecordBatch], space: vectors.LatentSpace) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, most=CHUNK):
            rows = [r.tobytes() for r in space.vectors(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(rows, pa.binary())],
                                             ["doc_id", "label", "vector"])


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
        most: int = MOST_LABELLED) -> Voters:
    """Learn from at most ``most`` labelled documents, those that ``learn`` allows."""
    sample = labelled_sample(documents, labels, "quality", F.lit(True) if learn is None else learn, most) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text").checkpoint()
    known = np.array(sample.orderBy("doc_id").select("label").toArrow().column("label").to_pylist(), float)
    if len(set(known)) < 2:
        return Voters(None, np.empty((0, 0)), known)
    space = vectors.fit(sample, DIMENSIONS)
    rows = sample.mapInArrow(partial(_place, space=space), "doc_id long, label int, vector binary").toArrow().sort_by("doc_id")
    placed = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in rows.column("vector")])
    return Voters(space, placed, np.array(rows.column("label").to_pylist(), float))


def _score(batches: Iterator[pa.RecordBatch], voters: Voters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, most=CHUNK):
            kept = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(voters.scores(part.column("text")))],
                                             [*kept, "score"])


def score_quality(documents: DataFrame, voters: Voters) -> DataFrame:
    """doc_id and score, from 0 (poor) to 1 (good), of every document."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(partial(_score, voters=voters), "doc_id long, score double")


def held_out() -> Column:
    return fold("doc_id", FOLDS) == 0


def digest(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def _accept(batches: Iterator[pa.RecordBatch], voters: Voters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, most=CHUNK):
            yield part.filter(pa.array(voters.scores(part.column("text")) >= KEEP_FROM))


def keep_good(documents: DataFrame, voters: Voters) -> DataFrame:
    """The documents, all columns unchanged, whose score is high enough."""
    return documents.mapInArrow(partial(_accept, voters=voters), documents.schema)
