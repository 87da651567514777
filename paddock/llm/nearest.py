"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each task cuts its candidates into blocks. In a block every dimension has a list
of the candidates sorted by their value in it. A search reads all lists in step,
from the end that its query's sign prefers, and scores what it meets in
full. No unseen candidate can score above the sum of the values reached, so a
query stops once this bound is below its k-th score, which the task carries from
block to block. The queries travel to the candidates, a bounded number in each
pass, and Spark merges the best of every task; candidates are never shuffled.

Odd input: vectors that are null, or hold a null or non-finite component, take
no part; vectors of different lengths are never compared; a row is not its own
candidate, but another row with its id is; ties go to the smaller id; with fewer
than k candidates all are returned. Scores are exact whatever the size of the
components; one outside the range of a long is given as the nearest long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import fresh_folder

TOP = 20
#: Candidates of one block and queries handled at once; bound the memory of a task.
BLOCK, QUERY_BLOCK = 16_384, 2_048
#: Queries that one pass over the candidates carries to the executors.
PASS = 65_536
#: List entries read at first; each later step doubles the depth.
FIRST_DEPTH = 64
_NONE = np.iinfo(np.int64).max


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best per row, ties to the smaller id; order as it comes."""
    if scores.shape[1] <= k:
        return scores, ids
    edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above, level = scores > edge, scores == edge
    room = k - above.sum(axis=1)
    crowded = np.flatnonzero(level.sum(axis=1) > room)
    for i in crowded:
        tied = np.flatnonzero(level[i])
        level[i, tied[np.argsort(ids[i, tied], kind="stable")[room[i]:]]] = False
    kept = above | level
    return scores[kept].reshape(-1, k), ids[kept].reshape(-1, k)


class Block:
    """Candidates of one length, and each dimension's list of them."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray):
        self.vectors, self.rows, self.ids = vectors, rows, ids
        self.order = np.argsort(vectors, axis=0)
        self.ranked = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improve each query's k best ``scores`` and their ids ``found``, in place."""
        k, n = scores.shape[1], len(self.ids)
        seen, active = np.zeros(n, bool), np.arange(len(queries))
        low, depth = 0, FIRST_DEPTH
        while len(active):
            high = min(depth, n)
            # both ends of every list: each query needs one of them, by its sign
            met = np.unique(np.concatenate([self.order[low:high].ravel(), self.order[n - high:n - low].ravel()]))
            fresh = met[~seen[met]]
            seen[fresh] = True
            for at in range(0, len(fresh), 2048):
                some = fresh[at:at + 2048]
                new = queries[active] @ self.vectors[some].T
                new[rows[active][:, None] == self.rows[some][None, :]] = -np.inf
                both = np.hstack([scores[active], new])
                names = np.hstack([found[active], np.broadcast_to(self.ids[some], new.shape)])
                scores[active], found[active] = _best(both, names, k)
            if high == n or seen.all():
                break
            q = queries[active]
            bound = np.maximum(q, 0) @ self.ranked[n - high] + np.minimum(q, 0) @ self.ranked[high - 1]
            active = active[scores[active].min(axis=1) <= bound]
            low, depth = high, depth * 2


def _stacked(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _search(batches: Iterator[pa.RecordBatch], queries: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[pa.RecordBatch]:
    """The k best of a task's candidates for every query."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), _NONE)
    weight = np.abs(queries).sum(axis=1).max(initial=0)

    def meet(held: list[pa.RecordBatch]) -> None:
        nonlocal scores
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = _stacked(table.column("vector").combine_chunks())
        exact = queries
        if weight * np.abs(vectors).max(initial=0) >= 2.0 ** 53 or scores.dtype == object:
            # too large for doubles, so Python's whole numbers take over in this task
            whole = np.frompyfunc(int, 1, 1)
            vectors, exact, scores = whole(vectors), whole(queries), scores.astype(object)
        block = Block(vectors, table.column("row").to_numpy(), table.column("id").to_numpy())
        for low in range(0, len(queries), QUERY_BLOCK):
            part = slice(low, low + QUERY_BLOCK)
            block.search(exact[part], rows[part], scores[part], found[part])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            held.append(batch.slice(low, BLOCK))
            if sum(b.num_rows for b in held) >= BLOCK:
                meet(held)
                held = []
    if held:
        meet(held)
    real = scores > -np.inf
    limit = np.iinfo(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(v, real.sum(axis=1))) for v in (rows, ids)] +
        [pa.array(found[real]), pa.array([min(max(int(s), limit.min), limit.max) for s in scores[real]], pa.int64())],
        ["row", "query_id", "vec_id", "score"])


def integer_vector(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null unless all are finite numbers."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, whole)


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The k best of all other rows for every row that ``is_query`` selects.

    ``vectors`` has vec_id and vector, whole numbers as doubles. Returns
    query_id, rank, vec_id and score.
    """
    spark, path = vectors.sparkSession, f"{fresh_folder(vectors.sparkSession, 'top-k')}/rows"
    vectors.where("vec_id is not null and size(vector) > 0") \
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), "vector",
                F.size("vector").alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")).write.parquet(path)
    rows = spark.read.parquet(path)
    asked, found = rows.where("is_query"), []
    for length, n in asked.groupBy("length").count().collect():
        passes = n // PASS + 1
        for part in range(passes):
            chosen = (F.col("length") == length) & (F.pmod(F.xxhash64("row"), F.lit(passes)) == part)
            queries = asked.where(chosen).select("row", "id", "vector").toArrow().combine_chunks()
            if queries.num_rows:
                search = partial(_search, queries=_stacked(queries.column("vector").combine_chunks()),
                                 rows=queries.column("row").to_numpy(), ids=queries.column("id").to_numpy(), k=k)
                found.append(rows.where(F.col("length") == length).select("row", "id", "vector")
                             .mapInArrow(search, "row long, query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
