"""Removal of word windows that an earlier document already holds.

Every run of ``WINDOW`` consecutive words has a Rabin-Karp hash; Spark counts
in which document each hash starts first. Overlapping repeated windows merge
into maximal intervals of words to remove.

Shuffling the hash of every window would move several times the text, so
windows travel in ever smaller parts:

1. Each window names its *anchor*, the run of ``ANCHOR`` words inside it whose
   hash is smallest. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a fifth as many rows tell which anchors occur in more
   than one document. Only windows with such an anchor go on.
2. Neighbouring windows with one anchor form a *stretch*. A stretch that an
   earlier document also holds goes as a whole; long copies end here.
3. The windows of all other stretches are counted one by one. The first
   document with a window is always among them.

The texts are shuffled once, by doc_id, for all three uses.

Odd input: a null or empty text has no words and stays empty; a text shorter
than a window keeps all its words; rows that repeat a doc_id are judged each
and never make each other lose words; a null doc_id keeps its whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import chunks, window_hashes, words
from paddock.session import checkpoint_root

WINDOW = 13
ANCHOR = 5
#: Anchors keep 48 bits: a chance match only sends some windows on to the exact steps.
ANCHOR_SHIFT = 16


class Windows:
    """All windows of a part of a batch, their anchors and stretches."""

    def __init__(self, part: pa.RecordBatch):
        self.part, self.words = part, words(part.column("text"))
        hashes, row = self.words.hashes(), self.words.row
        n = max(len(row) - WINDOW + 1, 0)
        self.row = row[:n]
        self.whole = self.row == row[WINDOW - 1:] if n else np.empty(0, bool)
        self.hashes = window_hashes(hashes, WINDOW)
        grams = window_hashes(hashes, ANCHOR) >> np.uint64(ANCHOR_SHIFT)
        self.anchors = grams[:n].copy()
        for k in range(1, WINDOW - ANCHOR + 1 if n else 0):
            np.minimum(self.anchors, grams[k:k + n], out=self.anchors)
        new = self.whole.copy()
        new[1:] &= ~self.whole[:-1] | (self.anchors[1:] != self.anchors[:-1])
        #: First window of each stretch, and the stretch of each window.
        self.first = np.flatnonzero(new)
        self.stretch = np.cumsum(new) - 1

    def stretch_hashes(self) -> np.ndarray:
        """Equal for stretches of equal windows."""
        if not len(self.first):
            return np.empty(0, np.uint64)
        return np.add.reduceat(np.where(self.whole, self.hashes, np.uint64(0)), self.first)

    def listed(self, name: str, row: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whether each value is in its own row's list in column ``name``."""
        lists, hit = self.part.column(name), np.zeros(len(row), bool)
        at = np.searchsorted(row, np.arange(self.part.num_rows + 1))
        for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
            if at[i] < at[i + 1]:
                wanted = lists[int(i)].values.to_numpy(zero_copy_only=False)
                hit[at[i]:at[i + 1]] = np.isin(values[at[i]:at[i + 1]].view(np.int64), wanted)
        return hit

    def seen_stretches(self) -> np.ndarray:
        return self.listed("stretches", self.row[self.first], self.stretch_hashes())

    def rows(self, at: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values.view(np.int64)), self.part.column("doc_id").take(pa.array(self.row[at]))], ["key", "doc_id"])


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
    return (Windows(part) for batch in batches for part in chunks(batch))


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a document once."""
    for w in _all_windows(batches):
        own = w.anchors[w.first] + w.row[w.first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        at = w.first[np.sort(np.unique(own, return_index=True)[1])]
        yield w.rows(at, w.anchors[at])


def _emit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _all_windows(batches):
        shared = w.listed("anchors", w.row[w.first], w.anchors[w.first])
        yield w.rows(w.first[shared], w.stretch_hashes()[shared])


def _emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _all_windows(batches):
        open_ = w.listed("anchors", w.row[w.first], w.anchors[w.first]) & ~w.seen_stretches()
        at = np.flatnonzero(w.whole)
        at = at[open_[w.stretch[at]]]
        yield w.rows(at, w.hashes[at])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _all_windows(batches):
        found, repeated = w.words, w.listed("windows", w.row, w.hashes) & w.whole
        at = np.flatnonzero(w.whole)
        repeated[at] |= w.seen_stretches()[w.stretch[at]]
        change = np.zeros(len(found.row) + 1, np.int64)
        hit = np.flatnonzero(repeated)
        change[hit] += 1
        change[hit + WINDOW] -= 1
        gone = np.cumsum(change[:-1]) > 0
        first = np.searchsorted(found.row, np.arange(found.n_rows + 1))
        texts, spans = [], []
        for low, high in zip(first[:-1], first[1:], strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[low:high], [False])).astype(np.int8)))
            own = found.data[found.start[low]:found.end[high - 1]].tobytes().split() if low < high else []
            for start, end in reversed(edges.reshape(-1, 2).tolist()):
                del own[start:end]
            spans.append(edges.reshape(-1, 2).tolist())
            texts.append(b" ".join(own).decode())
        yield pa.RecordBatch.from_arrays(
            [w.part.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
             pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "removed", "kept_text"])


def _seen_earlier(rows: DataFrame, name: str) -> DataFrame:
    """Per document, the keys that also occur in one with a smaller id."""
    first = rows.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, "key").where("low < doc_id").groupBy("doc_id").agg(F.collect_set("key").alias(name))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: n_words, the ``removed`` word ranges and the ``kept_text``.

    A word goes if a window over it also starts in a document with a smaller
    doc_id. Windows are judged on the input texts.
    """
    checkpoint_root(documents.sparkSession)
    texts, rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "key long, doc_id long"
    anchors = texts.mapInArrow(_emit_anchors, rows).where("doc_id is not null")
    shared = anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    candidates = anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("anchors")).checkpoint()
    # left joins throughout: each then needs the same shuffle of the texts, which Spark makes once
    stretches = _seen_earlier(texts.join(candidates, "doc_id", "left").mapInArrow(_emit_stretches, rows), "stretches")
    windows = _seen_earlier(texts.join(candidates, "doc_id", "left").join(stretches, "doc_id", "left")
                            .mapInArrow(_emit_windows, rows), "windows")
    return texts.join(stretches, "doc_id", "left").join(windows, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, removed array<array<long>>, kept_text string")


def digest(result: DataFrame) -> DataFrame:
    """One comparable row per document."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return result.select("doc_id", "n_words", n_removed.alias("n_removed"),
                         F.sha2("kept_text", 256).alias("kept_sha256"))
