"""Land fetched pages continuously: one current body per page.

Each micro-batch classifies its rows and appends its own current copies and
its failures, one partition per batch, so a replayed batch overwrites its own
rows only and no batch reads or moves what earlier ones landed. Readers get
the latest copy of each page, by (fetched_at, page_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock import schemas
from paddock.operators import responses
from paddock.operators.keys import PAGE_KEY
from paddock.sinks.lake import land, read_or_empty
from paddock.streaming.sources import fetched_pages_stream

BATCH = StructField("batch_id", LongType())
LANDED = StructType([f for f in schemas.API_PAGES.fields
                     if f.name in PAGE_KEY + ["page_id", "body", "fetched_at"]] + [BATCH])
FAILURES = StructType([*schemas.API_PAGES.fields, StructField("outcome", StringType()), BATCH])


class RawLanding:
    def __init__(self, spark, lake_root: str):
        self.spark = spark
        self.landed_path = f"{lake_root.rstrip('/')}/raw/pages"
        self.failures_path = f"{lake_root.rstrip('/')}/raw/failures"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        classified = responses.classify(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        land(classified.where(F.col("outcome") != "ok").select(*FAILURES.fieldNames()), self.failures_path, ["batch_id"])
        fresh = responses.current_pages(classified).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        land(fresh.select(*LANDED.fieldNames()), self.landed_path, ["batch_id", "dataset"])

    def results(self) -> DataFrame:
        copies = read_or_empty(self.spark, self.landed_path, LANDED)
        latest = copies.groupBy(*PAGE_KEY).agg(
            F.max_by(F.struct("page_id", "body"), F.struct("fetched_at", "page_id")).alias("r"))
        return latest.select(*PAGE_KEY, "r.page_id", "r.body")

    def failures(self) -> DataFrame:
        return read_or_empty(self.spark, self.failures_path, FAILURES)


def run_raw_landing(spark, source: str, lake_root: str, checkpoint: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    job = RawLanding(spark, lake_root)
    stream = fetched_pages_stream(spark, source, files_per_batch)
    query = (stream.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
