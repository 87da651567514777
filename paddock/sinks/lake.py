"""Partitioned, insert-only and staged writes of lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def _rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def land(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace, per partition key present in ``df``, what ``path`` held.

    Other keys are left as they were; an empty ``df`` changes nothing.
    """
    writer = (_rebalanced(df, partition_cols).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols))
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)


def replace_table(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Make ``df`` all that ``path`` holds; keys that it lacks are gone."""
    _rebalanced(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_cols).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` with ``schema``, or no rows if nothing was written."""
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        df.limit(1).count()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def publish_absent(df: DataFrame, existing_keys: DataFrame, key_cols: list[str], path: str,
                   partition_cols: list[str], fmt: str = "json") -> DataFrame:
    """Append the rows of ``df`` whose key is not in ``existing_keys``.

    Returns the rows written. A key present in ``existing_keys`` (published
    by any earlier run or listed in the lake) is never written again.
    """
    new = df.join(existing_keys.select(*key_cols).distinct(), key_cols, "left_anti")
    writer = _rebalanced(new, partition_cols).write.mode("append").partitionBy(*partition_cols)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.format(fmt).save(path)
    return new


class Staging:
    """Saved lap pages, kept as generations under ``root``.

    Each run writes generation ``g=<n>`` holding the previous generation's
    rows and the newly staged rows, minus keys that are now published, one
    copy per page. A generation counts only once it is listed in
    ``finished``, which is written after its rows: what a stopped run left
    behind is never read, and the next run overwrites it. Older generations
    stay until an operator removes them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def latest_generation(self) -> int | None:
        finished = read_or_empty(self.spark, f"{self.root}/finished", StructType().add("g", LongType()))
        return finished.agg(F.max("g")).first()[0]

    def _rows_path(self, g: int | None) -> str:
        return f"{self.root}/rows/g={g}"

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._rows_path(self.latest_generation()), self.schema)

    def write_generation(self, rows: DataFrame, published: DataFrame, key_cols: list[str],
                         page_cols: list[str]) -> int:
        """New generation: staged rows plus ``rows``, without ``published`` keys,
        keeping the latest copy (by fetched_at, page_id) of each page."""
        merged = self.read().unionByName(rows.select(*self.schema.fieldNames()))
        merged = merged.join(published.select(*key_cols).distinct(), key_cols, "left_anti")
        rest = [c for c in self.schema.fieldNames() if c not in page_cols]
        latest = merged.groupBy(*page_cols).agg(
            F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("r"))
        g = (self.latest_generation() or 0) + 1
        latest.select(*page_cols, "r.*").write.mode("overwrite").parquet(self._rows_path(g))
        self.spark.range(g, g + 1).toDF("g").write.mode("append").parquet(f"{self.root}/finished")
        return g
