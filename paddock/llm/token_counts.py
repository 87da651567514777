"""Token totals by source, language and tokenizer version, kept up by signed changes.

A batch of changes adds the counts of new documents, subtracts those of deleted
ones, and does both for revised ones. Only its net sums are stored, one row per
group. A batch counts once it is in the commit table, and only its first
committed attempt counts: a batch may be run again after any failure, or twice
at once, without changing a total.

Odd input: a null or empty text has no tokens but counts as a document; null
sources and languages are groups of their own; repeated rows count each; an
empty batch commits and changes nothing.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "version")
#: How byte-level BPE rank files expect a text to be split.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TOTALS = "source string, lang string, version string, documents long, tokens long, batch string, attempt string"


def _count(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for batch in batches:
        sizes = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")),
                                          pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "tokens"])


def count_tokens(documents: DataFrame, ranks_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, version and tokens of every document.

    ``ranks_file`` is a tokenizer's rank file, at the same path on every executor.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text") \
        .mapInArrow(partial(_count, ranks_file=ranks_file), "doc_id long, source string, lang string, tokens long") \
        .withColumn("version", F.lit(version))


def net_change(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Signed sums per group of a batch. A revised document is in both tables."""
    signed = added.select(*GROUP, F.lit(1).alias("sign"), "tokens")
    if removed is not None:
        signed = signed.unionByName(removed.select(*GROUP, F.lit(-1).alias("sign"), "tokens"))
    return signed.groupBy(*GROUP).agg(F.sum(F.col("sign").cast("long")).alias("documents"),
                                      F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


class TokenRollup:
    """The stored changes and commits in one folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.changes, self.commits = spark, f"{root}/changes", f"{root}/commits"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def committed(self) -> DataFrame:
        """batch and the attempt that counts."""
        return self._read(self.commits, "batch string, attempt string, at timestamp") \
            .groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))

    def apply(self, batch: str, change: DataFrame) -> bool:
        """Store a batch's net change, unless it is committed already."""
        if self.committed().where(F.col("batch") == batch).head(1):
            return False
        attempt = uuid.uuid4().hex
        change.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(self.changes)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                                   F.current_timestamp().alias("at")).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """documents and tokens per source, lang and version; groups without documents are left out."""
        changes = self._read(self.changes, _TOTALS)
        return changes.join(self.committed(), ["batch", "attempt"], "left_semi").groupBy(*GROUP) \
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
