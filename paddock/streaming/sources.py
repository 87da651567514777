"""The fetched-pages folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock import schemas


def fetched_pages_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                         ) -> DataFrame:
    """Parquet files of fetched rows under ``source`` (a folder or glob), in
    arrival order; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schemas.API_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
