"""One lake object per document, at its exact key.

Spark's file writers name their files ``part-*``; the lake layout needs
``bronze/.../{dataset}.json``. A Python data source writer runs on the
executors and writes each row's text to ``{root}/{object_key}``. Objects appear
whole, so a retried task rewrites the same object and a reader never sees half
a document. ``root`` is a folder that every executor can reach, or a bucket.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from paddock.sinks import files

FORMAT = "lake_objects"
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: A writer holds so many documents in memory; one may be hundreds of kilobytes long.
DOCUMENTS_AT_ONCE = 32


class _Written(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


class _ObjectWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.files = files.Files(root)
        self.files.open()

    def write(self, iterator):
        count = 0
        for row in iterator:
            self.files.write(row["object_key"], row["document"].encode())
            count += 1
        return _Written(count)


class LakeObjects(DataSource):
    """Write-only source: ``df.write.format("lake_objects").option("root", ...)``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "object_key string, document string"

    def writer(self, schema, overwrite):
        return _ObjectWriter(self.options["root"])


def ship_by_value(module_name: str) -> None:
    """Pickle a module's classes and functions by value, so executors run
    them without having this package installed."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def export_objects(docs: DataFrame, root: str) -> None:
    """Write ``docs`` (object_key, document) as one UTF-8 object per row."""
    spark = docs.sparkSession
    ship_by_value(__name__)
    ship_by_value(files.__name__)
    spark.dataSource.register(LakeObjects)
    batch = spark.conf.get(BATCH)
    spark.conf.set(BATCH, DOCUMENTS_AT_ONCE)
    try:
        docs.select("object_key", "document").write.format(FORMAT).option("root", root).mode(
            "append").save()
    finally:
        spark.conf.set(BATCH, batch)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` with its key (the path from ``bronze/``) and text."""
    texts = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .text(root))
    path = F.col("_metadata.file_path")
    return texts.select(F.regexp_extract(path, r"(bronze/.*)$", 1).alias("object_key"),
                        F.col("value").alias("document"))
