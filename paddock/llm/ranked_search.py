"""The best matching documents of every query text, ranked by their words.

Only words of the queries can score, so a document is reduced to how often it
has each of these (its bag) and to a whole number for its length. Documents equal
in both score alike and form a class. Each class is scored once against all
queries at the same time, through the queries that hold each word. Tasks keep
only the best classes per query; these are turned back into documents, by
ascending doc_id.

All arithmetic but a word's weight is in whole numbers, so ranks are exact.

Odd input: a null or empty text has no words and is never found; documents
without a doc_id count in the statistics but are never found; rows that repeat a
doc_id are documents of their own. Queries without an id or without words find
nothing, and those that repeat an id count once, as the first of their texts
in code point order. Of equal scores the smaller doc_id comes first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.decontamination import words_of
from paddock.llm.words import chunks
from paddock.session import fresh_folder

TOP = 20
#: Query text that one pass over the documents carries to the executors.
PASS_BYTES = 16 << 20
#: Scores held at once by a task: documents times queries.
CELLS = 4_000_000


@dataclass
class Queries:
    """The words of a pass's queries, and for each word the queries that hold it."""

    ids: pa.Array
    words: dict[bytes, int]
    start: np.ndarray  # of each word's part in the next two; one more at the end
    query: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(ids: pa.Array, texts: list[str]) -> Queries:
        words: dict[bytes, int] = {}
        held = sorted((words.setdefault(word, len(words)), query, times) for query, text in enumerate(texts)
                      for word, times in Counter(words_of(text)).items())
        word, query, times = np.array(held, np.int64).reshape(-1, 3).T
        return Queries(ids, words, np.searchsorted(word, np.arange(len(words) + 1)), query, times)


def _bags(batches: Iterator[pa.RecordBatch], words: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and its bag: pairs of a query word and its uses, ascending."""
    for batch in batches:
        for part in chunks(batch):
            size, found = [], []
            for text in part.column("text").to_pylist():
                own = words_of(text)
                size.append(len(own))
                found.append(np.fromiter((words.get(w, -1) for w in own), np.int64, len(own)))
            span, row = len(words) + 1, np.repeat(np.arange(len(size)), size)
            used, uses = np.unique(row * span + np.concatenate(found) + 1, return_counts=True)
            known = used % span > 0
            used, uses = used[known], uses[known]
            pairs = np.stack([used % span - 1, uses], axis=1).astype("<u4")
            ends = np.searchsorted(used, np.arange(len(size) + 1) * span).astype(np.int32) * 8
            bags = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size, pa.int64()), bags], ["doc_id", "n", "bag"])


def _open(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and uses of every pair in the bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
    size = np.array([len(bag.as_buffer()) // 8 for bag in bags], np.int64)
    return np.repeat(np.arange(len(size)), size), pairs[:, 0], pairs[:, 1]


def _holders(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The documents of a task's classes that hold each word."""
    total = np.zeros(words, np.int64)
    for batch in batches:
        row, word, _ = _open(batch.column("bag"))
        np.add.at(total, word, batch.column("members").to_numpy()[row])
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "documents"])


def _best(query: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best classes."""
    order = np.lexsort((first, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _score(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best classes of a task for every query."""
    n = len(queries.ids)
    kept = np.empty((4, 0), np.int64)  # query, score, first document, class
    least = np.ones(n, np.int64)
    for batch in batches:
        for low in range(0, batch.num_rows, max(1, CELLS // n)):
            part = batch.slice(low, max(1, CELLS // n))
            row, word, uses = _open(part.column("bag"))
            length = part.column("length").to_numpy()[row]
            gain = weight[word] * (1_000_000_000 * uses // (1000 * uses + 12 * length))
            holders = queries.start[word + 1] - queries.start[word]
            at = np.arange(holders.sum()) + np.repeat(queries.start[word] - np.cumsum(holders) + holders, holders)
            scores = np.zeros(part.num_rows * n, np.int64)
            np.add.at(scores, np.repeat(row * n, holders) + queries.query[at], np.repeat(gain, holders) * queries.times[at])
            good = np.flatnonzero(scores.reshape(-1, n) >= least)
            first, name = part.column("first").to_numpy(), part.column("class").to_numpy()
            kept = np.hstack([kept, np.stack([good % n, scores[good], first[good // n], name[good // n]])])
            kept = kept[:, _best(*kept[:3], k)]
            full = np.flatnonzero(np.bincount(kept[0], minlength=n) == k)
            least[full] = kept[1, np.searchsorted(kept[0], full, "right") - 1]
    yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(kept[0])), *map(pa.array, kept[1:])],
                                     ["item_id", "score", "first", "class"])


def _ranked(rows: DataFrame, by: str, *order: Column | str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _search(documents: DataFrame, queries: Queries, id_type: str, folder: str, k: int) -> DataFrame:
    spark = documents.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bags = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(partial(_bags, words=queries.words), "doc_id long, n long, bag binary"), "bags")
    filled, total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # a decimal, since the product of three counts may exceed a long
    length = F.expr(f"75 + (cast(25 as decimal(38, 0)) * n * {filled}) div {max(total, 1)}")
    sized = bags.where(F.octet_length("bag") > 0).select("doc_id", length.alias("length"), "bag") \
        .withColumn("hash", F.xxhash64("length", "bag"))
    # the bags are compared too, so classes with one hash stay apart
    classes = written(sized.groupBy("hash", "length", "bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
                      .withColumn("class", F.monotonically_increasing_id()), "classes")

    holders = classes.select("bag", "members").mapInArrow(partial(_holders, words=len(queries.words)), "word long, documents long") \
        .groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    weight = np.zeros(len(queries.words), np.int64)
    weight[holders.column("word").to_numpy()] = [
        floor(1000 * log((2 * filled + 2) / (2 * n + 1))) for n in holders.column("documents").to_pylist()]

    best = classes.where("first is not null").select("bag", "length", "first", "class").mapInArrow(
        partial(_score, queries=queries, weight=weight, k=k), f"item_id {id_type}, score long, first long, class long")
    best = written(_ranked(best, "item_id", F.desc("score"), "first", k=k).select("item_id", "score", "class"), "best")
    chosen = classes.join(best.select("class").distinct(), "class", "left_semi").select("hash", "length", "bag", "class")
    members = _ranked(sized.where("doc_id is not null").join(chosen, ["hash", "length", "bag"]).select("class", "doc_id"),
                      "class", "doc_id", k=k).drop("rank")
    return written(_ranked(best.join(members, "class"), "item_id", F.desc("score"), "doc_id", k=k)
                   .select("item_id", "rank", "doc_id", "score"), "found")


def search(documents: DataFrame, items: DataFrame, k: int = TOP, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents of every item's text.

    The items are dealt into parts of about ``pass_bytes`` of text. Each is one
    search over all documents, so a task's memory does not grow with the items.
    """
    folder = fresh_folder(documents.sparkSession, "ranked-search")
    asked = items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    id_type, found = items.schema["item_id"].dataType.simpleString(), []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            queries = Queries.of(own.column("item_id").combine_chunks(), own.column("text").to_pylist())
            found.append(_search(documents, queries, id_type, f"{folder}/{part}", k))
    empty = documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else empty
