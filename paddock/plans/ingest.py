"""All six ingest jobs against one lake, which itself tells what it holds.

Documents lie at their lake keys, one object each. What is published is read
from the object names, so a rerun needs no record of earlier runs: it replaces
calendars, results, pit stops and weather, and leaves laps and tyres alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.paths import object_key
from paddock.operators import targets
from paddock.operators.keys import join_null_safe
from paddock.plans import api_jobs, exports, reports, session_jobs
from paddock.plans.context import Derived
from paddock.session import checkpoint_root
from paddock.sinks.objects import export_objects
from paddock.sources.lake import listing, published_keys
from paddock.sources.tables import Inputs

REPORT_KEY = ["dataset", "series_id", "season", "circuit_id", "session", "session_id"]


def ingest(inputs: Inputs, root: str) -> DataFrame:
    """Run the six jobs, write their documents under ``root`` and return the status report."""
    checkpoint_root(inputs.spark)
    published = published_keys(listing(inputs.spark, root)).checkpoint()
    d = Derived(inputs, published=published)
    weather = session_jobs.weather_job(inputs, d.work_keys)
    tyres = session_jobs.tyres_job(inputs, d.work_keys, targets.pending_keys(d.work_keys, published))
    report = reports.ingest_status_report(d, weather, tyres).checkpoint()
    export_objects(exports.lake_objects(d, api_jobs.laps_status(d), weather, tyres), root)
    return report


def rerun_report(inputs: Inputs, root: str) -> DataFrame:
    """Ingest twice into ``root``: each row's status in both runs and the object that holds it."""
    first = ingest(inputs, root).withColumnRenamed("status", "first_status")
    second = ingest(inputs, root).select(*REPORT_KEY, F.col("status").alias("second_status"))
    key = object_key(F.col("dataset"), F.col("series_id"), F.col("season"), F.col("circuit_id"), F.col("round"))
    status = F.col("first_status")
    written = status.isin("found", "landed", "published") | ((F.col("dataset") == "calendar") & (status == "no_race"))
    rows = join_null_safe(first, second, REPORT_KEY, "left").withColumn("wanted_key", F.when(written, key))
    held = published_keys(listing(inputs.spark, root)).select("object_key")
    return rows.join(held, F.col("wanted_key") == F.col("object_key"), "left").select(
        *REPORT_KEY, "first_status", "second_status", "object_key")
