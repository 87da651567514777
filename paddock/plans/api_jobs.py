"""The four API jobs over all work keys at once.

Each job returns one status row per work key and, given a lake root, writes
its output: calendars, results and pit stops are landed raw (a rerun
replaces the key's pages), laps are published once per key, insert-only,
with unfinished keys' pages staged so a later run resumes from them.

Status columns are computed by left joins of the key table with small
per-key tables (round, reason, plan counts, checks), so every step is an
equi-join or a grouped aggregation on the key; Catalyst and adaptive
execution choose broadcast or shuffle joins from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import documents, laps
from paddock.operators.keys import RACE_KEY, TARGET_KEY, join_null_safe
from paddock.operators.responses import races_of
from paddock.plans.context import Derived
from paddock.sinks.lake import Staging, land, publish_absent, read_or_empty
from paddock.sources.lake import published_laps_keys

LANDED_PAGE_COLUMNS = ["dataset", "series_id", "season", "circuit_id", "round", "page_offset",
                       "page_id", "fetched_at", "body"]


def keys_of(d: Derived, dataset: str) -> DataFrame:
    return d.work_keys.where(F.col("dataset") == dataset).select(*TARGET_KEY).distinct()


# --- calendar -----------------------------------------------------------------------

def calendar_status(d: Derived) -> DataFrame:
    keys = keys_of(d, "calendar")
    read = documents.calendar_seasons_read(d.pages("calendar")).withColumn("__read", F.lit(True))
    counts = documents.season_race_counts(d.pages("calendar"))
    j = (keys.join(read, ["series_id", "season"], "left")
             .join(counts, ["series_id", "season"], "left")
             .join(d.first_race_at_circuit, TARGET_KEY, "left"))
    failed = F.col("__read").isNull()
    status = F.when(failed, "failed").when(F.col("round").isNull(), "no_race").otherwise("found")
    return j.select(*TARGET_KEY, status.alias("status"), "round", "race_name", "race_date",
                    F.when(~failed, F.col("races")).alias("races"))


def calendar_pages_to_land(d: Derived) -> DataFrame:
    """Current calendar pages of every season some calendar key asks for and
    whose offset-0 page was read."""
    seasons = keys_of(d, "calendar").select("series_id", "season").distinct()
    read = documents.calendar_seasons_read(d.pages("calendar"))
    cal = d.pages("calendar")
    return (cal.join(seasons, ["series_id", "season"], "left_semi")
               .join(read, ["series_id", "season"], "left_semi")
               .select(*LANDED_PAGE_COLUMNS))


def calendar_job(d: Derived, lake_root: str | None = None) -> DataFrame:
    if lake_root:
        land(calendar_pages_to_land(d), f"{lake_root}/raw/calendar", ["series_id", "season"])
    return calendar_status(d)


# --- results and pit stops -------------------------------------------------------------

def _race_requests(d: Derived, dataset: str) -> DataFrame:
    """Work keys with their round (null when none was found) and reason."""
    keys = keys_of(d, dataset)
    rounds = d.first_race_at_circuit.select(*TARGET_KEY, "round")
    reasons = d.keys_without_race
    return keys.join(rounds, TARGET_KEY, "left").join(reasons, TARGET_KEY, "left")


def plan_coverage(d: Derived, dataset: str) -> DataFrame:
    """Per request of ``dataset``: planned pages and how many have a current copy."""
    plan = d.plan_of(dataset)
    have = d.pages(dataset).select(
        "dataset", *RACE_KEY, "page_offset").withColumn("__have", F.lit(1))
    cov = join_null_safe(plan, have, ["dataset"] + RACE_KEY + ["page_offset"], "left")
    return cov.groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.count("__have").cast("int").alias("pages_present"))


def _child_job_status(d: Derived, dataset: str, child: str, count_name: str) -> DataFrame:
    req = _race_requests(d, dataset)
    cov = plan_coverage(d, dataset)
    docs = d.planned_docs(dataset)
    r0 = documents.first_race_of(docs)
    counts = docs.groupBy(*RACE_KEY).agg(
        F.sum(F.coalesce(F.size(r0[child]), F.lit(0))).cast("int").alias("n_child"))
    first = documents.current_docs(d.pages(dataset), dataset).where(F.col("page_offset") == 0)
    head = first.select(*RACE_KEY, (F.coalesce(F.size(races_of(F.col("doc"))), F.lit(0)) == 0
                                    ).alias("__empty"),
                        documents.first_race_of(first)["raceName"].alias("__name"))
    j = (req.join(cov, RACE_KEY, "left").join(counts, RACE_KEY, "left")
            .join(head, RACE_KEY, "left"))
    status = (F.when(F.col("reason") == "no_calendar", "no_calendar")
               .when(F.col("reason") == "no_match", "no_race")
               .when(F.col("pages").isNull() | (F.col("pages_present") < F.col("pages")),
                     "fetch_failed")
               .when(F.col("__empty"), "empty_races")
               .otherwise("landed"))
    landed = status == "landed"
    return j.select(*TARGET_KEY, "round", status.alias("status"),
                    F.when(landed, F.col("pages")).alias("pages"),
                    F.when(landed, F.coalesce("n_child", F.lit(0))).alias(count_name),
                    F.when(landed, F.col("__name")).alias("race_name"))


def results_status(d: Derived) -> DataFrame:
    return _child_job_status(d, "results", "Results", "results")


def pit_stops_status(d: Derived) -> DataFrame:
    return _child_job_status(d, "pit_stops", "PitStops", "stops")


def landed_pages(d: Derived, dataset: str, status: DataFrame) -> DataFrame:
    """Every planned page body of the landed keys."""
    landed = status.where(F.col("status") == "landed").select(*RACE_KEY)
    return d.pages(dataset).where("planned").join(landed, RACE_KEY, "left_semi").select(*LANDED_PAGE_COLUMNS)


def child_job(d: Derived, dataset: str, lake_root: str | None = None) -> DataFrame:
    status = results_status(d) if dataset == "results" else pit_stops_status(d)
    if lake_root:
        land(landed_pages(d, dataset, status), f"{lake_root}/raw/{dataset}",
             ["series_id", "season", "circuit_id"])
    return status


def results_job(d: Derived, lake_root: str | None = None) -> DataFrame:
    return child_job(d, "results", lake_root)


def pit_stops_job(d: Derived, lake_root: str | None = None) -> DataFrame:
    return child_job(d, "pit_stops", lake_root)


# --- laps ----------------------------------------------------------------------------------

def laps_candidates(d: Derived) -> DataFrame:
    """Pending laps keys with a round and a usable race length."""
    totals = d.open_races.expected_laps.where(F.col("status") == "ok").select(*RACE_KEY)
    return d.open_laps_keys.join(totals, RACE_KEY, "left_semi")


def laps_fetch_failed(d: Derived, keys: DataFrame) -> DataFrame:
    """Race keys whose offset-0 lap page, or some planned lap page, has no
    current copy (a key never fetched at all has none)."""
    cov = plan_coverage(d.open_races, "laps")
    first = d.open_races.pages("laps").where(F.col("page_offset") == 0).select(
        *RACE_KEY).withColumn("__first", F.lit(True))
    reqs = keys.select(*RACE_KEY).distinct().join(cov, RACE_KEY, "left").join(first, RACE_KEY, "left")
    failed = F.col("__first").isNull() | F.coalesce(F.col("pages_present") < F.col("pages"),
                                                     F.lit(False))
    return reqs.where(failed).select(*RACE_KEY)


def fail_fast_keys(d: Derived) -> DataFrame:
    """Per (series, circuit), seasons after the first failed fetch are not
    processed; invalid metadata or a failed check never stop later seasons."""
    cand = laps_candidates(d)
    failed = laps_fetch_failed(d, cand).withColumn("__failed", F.lit(True))
    marked = cand.join(failed, RACE_KEY, "left").withColumn(
        "__failed", F.coalesce("__failed", F.lit(False)))
    first_fail = marked.where("__failed").groupBy("series_id", "circuit_id").agg(
        F.min("season").alias("__first"))
    j = marked.join(first_fail, ["series_id", "circuit_id"], "left")
    state = (F.when(F.col("__first").isNull() | (F.col("season") < F.col("__first")),
                    "before_failure")
              .when(F.col("season") == F.col("__first"), "fetch_failed")
              .otherwise("not_reached"))
    return j.select("series_id", "circuit_id", "season", "round", state.alias("state"))


STAGED_STATUSES = ("fetch_failed", "bad_page_metadata", "bad_lap_number", "missing",
                   "count_mismatch", "no_header_field")


def laps_status(d: Derived, fail_fast: bool = True) -> DataFrame:
    """One status row per laps work key, first reason that applies.

    Published keys are told apart first: their results and laps are not read,
    so their counts are null. No lap is merged here (see ``laps_documents``).
    """
    keys, races = keys_of(d, "laps"), d.open_races
    pending = d.pending.where(F.col("dataset") == "laps").select(*TARGET_KEY).distinct().withColumn(
        "__pending", F.lit(True))
    rounds = d.first_race_at_circuit.select(*TARGET_KEY, "round")
    totals = races.expected_laps.where(F.col("status") == "ok").select(
        *RACE_KEY, F.col("total").alias("total_laps"))
    if fail_fast:
        ff = fail_fast_keys(d).select(*RACE_KEY, F.col("state").alias("__ff"))
    else:
        ff = laps_fetch_failed(d, d.open_laps_keys).withColumn("__ff", F.lit("fetch_failed"))
    first_meta = races.meta("laps").where(F.col("page_offset") == 0).select(*RACE_KEY, F.col("valid").alias("__valid"))
    bad = races.bad_lap_requests.withColumn("__bad", F.lit(True))
    comp = races.lap_completeness.select(*RACE_KEY, F.col("status").alias("__check"),
                                         F.col("n_found").alias("laps_found"))
    header = races.race_header.select(*RACE_KEY, F.col("ok").alias("__head_ok"))
    j = (keys.join(pending, TARGET_KEY, "left").join(rounds, TARGET_KEY, "left")
             .join(d.keys_without_race, TARGET_KEY, "left").join(totals, RACE_KEY, "left")
             .join(ff, RACE_KEY, "left").join(first_meta, RACE_KEY, "left")
             .join(bad, RACE_KEY, "left").join(comp, RACE_KEY, "left")
             .join(races.missing_lists, RACE_KEY, "left").join(header, RACE_KEY, "left"))
    status = (F.when(F.col("__pending").isNull(), "already_published")
               .when(F.col("reason") == "no_calendar", "no_calendar")
               .when(F.col("reason") == "no_match", "no_race")
               .when(F.col("total_laps").isNull(), "no_results")
               .when(F.col("__ff").isin("not_reached", "fetch_failed"), F.col("__ff"))
               .when(~F.coalesce("__valid", F.lit(True)), "bad_page_metadata")
               .when(F.col("__bad"), "bad_lap_number")
               .when(F.col("__check").isin("missing", "count_mismatch"), F.col("__check"))
               .when(~F.coalesce("__head_ok", F.lit(False)), "no_header_field")
               .otherwise("published"))
    return j.select(*TARGET_KEY, "round", status.alias("status"), "total_laps",
                    F.when(F.col("total_laps").isNotNull(), F.col("laps_found")).alias("laps_found"),
                    F.when(F.col("total_laps").isNotNull(), F.col("missing")).alias("missing"))


def laps_documents(d: Derived, status: DataFrame) -> DataFrame:
    """The laps documents of the keys that ``status`` publishes; only their laps are merged."""
    races, done = d.open_races, status.where(F.col("status") == "published").select(*RACE_KEY)
    fragments, checked = (t.join(done, RACE_KEY, "left_semi") for t in (races.fragments, races.lap_completeness))
    docs = laps.laps_document(checked, races.race_header, laps.merged_laps(fragments, races.bad_lap_requests))
    return docs.select(*laps_document_schema().fieldNames())


def laps_document_schema():
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    return StructType([
        StructField("series_id", StringType()), StructField("season", IntegerType()),
        StructField("circuit_id", StringType()), StructField("round", StringType()),
        StructField("raceName", StringType()), StructField("circuit", schemas.CIRCUIT),
        StructField("date", StringType()), StructField("time", StringType()),
        StructField("totalLaps", IntegerType()), StructField("Laps", schemas.LAPS_DOCUMENT_LAPS)])


class LapsLake:
    """Where the laps job keeps its published documents and staged pages."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.documents_path = f"{self.root}/published/laps"
        self.staging = Staging(spark, f"{self.root}/staging/laps", schemas.API_PAGES)

    def published_documents(self) -> DataFrame:
        return read_or_empty(self.spark, self.documents_path, laps_document_schema())

    def published_keys(self) -> DataFrame:
        """This lake's published laps keys in the shape of a listing's
        published keys (dataset, key columns)."""
        return self.published_documents().select(
            F.lit("laps").alias("dataset"), *RACE_KEY)


def with_own_published(listing_published: DataFrame, own: DataFrame) -> DataFrame:
    """Published keys of the listing plus those this lake published."""
    cols = ["dataset", "series_id", "season", "circuit_id", "round"]
    return listing_published.select(*cols).unionByName(own.select(*cols))


def run_laps_job(inputs, lake_root: str, api_pages: DataFrame | None = None,
                 fail_fast: bool = True) -> DataFrame:
    """Run the laps job against ``lake_root`` and return its status table.

    Staged pages of earlier runs are restored and combined with the fetched
    rows; keys published earlier (in the listing or in this lake) are
    skipped; complete keys are published insert-only; pages of keys that
    failed a fetch or a check are staged; then staging is rewritten without
    any published key. The status table is written to the lake and returned
    with the laps documents of this run.
    """
    spark = inputs.spark
    ll = LapsLake(spark, lake_root)
    from paddock.sources import lake as lake_source
    own = ll.published_keys()
    published = with_own_published(lake_source.published_keys(inputs.lake_listing), own)
    fresh = api_pages if api_pages is not None else inputs.api_pages
    staged = ll.staging.read()
    restored = staged.join(fresh.select("page_id"), "page_id", "left_anti")
    api = fresh.unionByName(restored.select(*fresh.columns))
    d = Derived(inputs, api_pages=api, published=published)
    report_path = f"{lake_root}/reports/laps/{_run_tag()}"
    laps_status(d, fail_fast=fail_fast).write.parquet(report_path)
    status = spark.read.parquet(report_path)

    docs = laps_documents(d, status).checkpoint()
    publish_absent(docs, published.where(F.col("dataset") == "laps"), RACE_KEY, ll.documents_path,
                   ["series_id", "season"], "parquet")

    to_stage = status.where(F.col("status").isin(*STAGED_STATUSES)).select(*RACE_KEY)
    pages = d.open_races.pages("laps").join(to_stage, RACE_KEY, "left_semi")
    stage_rows = api.join(pages.select("page_id"), "page_id", "left_semi")
    now_published = with_own_published(lake_source.published_keys(inputs.lake_listing),
                                       ll.published_keys())
    ll.staging.write_generation(stage_rows, published_laps_keys(now_published),
                                RACE_KEY, RACE_KEY + ["dataset", "page_offset"])
    return status.join(docs.select(*RACE_KEY, F.col("raceName").alias("race_name"), F.col("date").alias("race_date"),
                                   F.col("time").alias("race_time"), F.col("Laps").alias("laps")), RACE_KEY, "left"
                       ).select(*status.columns, "race_name", "race_date", "race_time", "laps")


def _run_tag() -> str:
    import time
    import uuid
    return f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
