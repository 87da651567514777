"""Reports over one data folder, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``{name}.parquet``. Each function
reads what it needs, builds its plan from the operators and returns a lazy
DataFrame with flat, named columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import documents, drivers, inventory, laps, paging, race_pace, responses, sessions, standings
from paddock.operators.keys import RACE_KEY
from paddock.plans.context import Derived
from paddock.sinks.lake import read_or_empty, replace_table
from paddock.sources import lake
from paddock.sources.tables import Inputs


def derived(spark: SparkSession, data_dir: str, materialize: bool = True) -> Derived:
    """Derived tables, kept for reuse unless the query reads each only once."""
    return Derived(Inputs(spark, data_dir), materialize=materialize)


# --- fetched rows --------------------------------------------------------------

def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_documents(responses.with_probe(Inputs(spark, data_dir).api_pages))


def unwrap_races_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.unwrap_races_strict(responses.with_probe(Inputs(spark, data_dir).api_pages))


def unwrap_races_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.unwrap_races_lenient(responses.with_probe(Inputs(spark, data_dir).api_pages))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(Inputs(spark, data_dir).api_pages)


def page_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.page_meta(derived(spark, data_dir).classified)


def invalid_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.invalid_page_metadata(derived(spark, data_dir).classified)


def combine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.combine_pages(derived(spark, data_dir).current)


def repeated_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.repeated_page_fetches(derived(spark, data_dir).current)


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.refetch_requests(derived(spark, data_dir).classified)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.run_totals(derived(spark, data_dir).classified)


def first_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.first_race(derived(spark, data_dir).classified)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.record_counts(derived(spark, data_dir).current_meta)


# --- paging ----------------------------------------------------------------------

def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).plan


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.page_chain(derived(spark, data_dir).current_meta)


def page_echo_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.page_echo_drift(derived(spark, data_dir).current_meta)


# --- calendars and rounds ----------------------------------------------------------

def calendar_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir, materialize=False).calendar_races


def races_at_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).races_at_circuit.select(
        "series_id", "season", "circuit_id", "page_offset", "pos", "round")


def first_race_at_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).first_race_at_circuit


def keys_without_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).keys_without_race


def result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.result_rows(derived(spark, data_dir, materialize=False).pages("results"))


def pit_stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.pit_stop_rows(derived(spark, data_dir, materialize=False).pages("pit_stops"))


# --- laps ------------------------------------------------------------------------

def lap_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return laps.lap_fragments(derived(spark, data_dir).fragments)


def timing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return laps.timing_rows(derived(spark, data_dir).fragments)


def lap_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).lap_numbers


def expected_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).expected_laps


def laps_found(spark: SparkSession, data_dir: str) -> DataFrame:
    d = derived(spark, data_dir)
    return laps.laps_found(d.lap_numbers, d.bad_lap_requests)


def missing_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).missing_laps


def lap_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).lap_completeness


def merged_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).merged_laps


def race_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).race_header


def laps_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).laps_document


def to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return laps.to_documents(derived(spark, data_dir).laps_document)


def document_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    back = laps.read_documents(laps.to_documents(derived(spark, data_dir).laps_document))
    return back.select("series_id", "circuit_id", "season", "round", "raceName", "date", "time",
                       "totalLaps", "Laps")


# --- lake listing ------------------------------------------------------------------

def published_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.published_keys(Inputs(spark, data_dir).lake_listing)


def staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = Inputs(spark, data_dir).lake_listing
    return lake.staged_keys(listing, lake.published_keys(listing))


def stale_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = Inputs(spark, data_dir).lake_listing
    return lake.stale_staging_keys(listing, lake.published_keys(listing))


def work_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).work_keys


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived(spark, data_dir).pending


def late_pages_after_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    d = derived(spark, data_dir)
    pub = d.published.where(F.col("dataset") == "laps").select(
        *RACE_KEY, F.col("modified_at").alias("published_at"))
    rows = d.classified.where(F.col("dataset") == "laps").join(pub, RACE_KEY, "inner")
    return rows.where(F.col("fetched_at") > F.col("published_at")).select(
        "page_id", *RACE_KEY, "page_offset", "outcome", "fetched_at", "published_at")


# --- sessions ------------------------------------------------------------------------

def session_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_header(Inputs(spark, data_dir).session_meta)


def event_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.event_date_text(Inputs(spark, data_dir).session_meta)


def session_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sessions.session_location_mismatch(i.session_meta, i.circuits)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.nan_to_null_temps(Inputs(spark, data_dir).weather_samples)


def total_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.total_seconds(Inputs(spark, data_dir).weather_samples)


def iso_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.iso_sample_times(Inputs(spark, data_dir).weather_samples)


def normalised_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.normalised_weather(Inputs(spark, data_dir).weather_samples)


def empty_weather_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sessions.empty_weather_sessions(i.session_meta, i.weather_samples)


def _no_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "session_id bigint, seq bigint, Driver string, DriverNumber string, "
            "LapNumber double, Stint double, Compound string, TyreLife double, FreshTyre boolean")


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sessions.select_available(Inputs(spark, data_dir).session_laps)
    return rows if rows is not None else _no_rows(spark)


def drop_unnumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sessions.select_available(Inputs(spark, data_dir).session_laps)
    return sessions.drop_unnumbered(rows) if rows is not None else _no_rows(spark)


def normalised_tyre_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sessions.normalised_tyre_laps(Inputs(spark, data_dir).session_laps)
    return rows if rows is not None else _no_rows(spark)


def tyre_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sessions.tyre_compounds(i.session_meta, sessions.normalised_tyre_laps(i.session_laps))


def tyre_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sessions.tyre_row_counts(i.session_meta, i.session_laps)


def tyre_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.tyre_preview(normalised_tyre_laps(spark, data_dir))


# --- races, from the API and the session export ----------------------------------------

def driver_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_match(derived(spark, data_dir).matched_drivers)


def lap_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    d = derived(spark, data_dir)
    return drivers.lap_source_check(d.matched_drivers, laps.readable(d.fragments, d.bad_lap_requests),
                                    d.inputs.session_laps)


def lap_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return drivers.lap_weather(i.session_laps, i.weather_samples)


def tyre_degradation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.tyre_degradation(Inputs(spark, data_dir).session_laps)


def race_strategy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = derived(spark, data_dir)
    return drivers.race_strategy(d.matched_drivers, documents.pit_stop_rows(d.pages("pit_stops")), d.inputs.session_laps)


def race_lap_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of timed laps to a fresh lake and read it back."""
    d, root = derived(spark, data_dir), f"{_lake(spark)}/race_laps"
    rows = drivers.race_lap_table(d.fragments, d.whole_races,
                                  documents.pit_stop_rows(d.pages("pit_stops")), d.matched_drivers,
                                  d.inputs.session_laps, d.inputs.weather_samples)
    replace_table(rows, root, ["series_id", "season"])
    return read_or_empty(spark, root, rows.schema).select(*rows.columns)


def race_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_pace.race_gaps(derived(spark, data_dir).whole_races_laps)


def pit_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = derived(spark, data_dir)
    return race_pace.pit_loss(d.whole_races_laps, documents.pit_stop_rows(d.pages("pit_stops")))


def season_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.season_standings(result_rows(spark, data_dir))


def driver_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.driver_strength(result_rows(spark, data_dir))


def api_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.field_inventory(Inputs(spark, data_dir).api_pages)


# --- jobs ------------------------------------------------------------------------------

def _lake(spark: SparkSession) -> str:
    from paddock.session import fresh_folder
    return fresh_folder(spark, "lake")


def calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from paddock.plans import api_jobs
    return api_jobs.calendar_job(derived(spark, data_dir), _lake(spark))


def results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from paddock.plans import api_jobs
    return api_jobs.results_job(derived(spark, data_dir), _lake(spark))


def pit_stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from paddock.plans import api_jobs
    return api_jobs.pit_stops_job(derived(spark, data_dir), _lake(spark))


def fail_fast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from paddock.plans import api_jobs
    return api_jobs.fail_fast_keys(derived(spark, data_dir))


def laps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from paddock.plans import api_jobs
    return api_jobs.run_laps_job(Inputs(spark, data_dir), _lake(spark))


def stage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the laps job on a fresh lake and return what it staged."""
    from paddock.plans import api_jobs
    from paddock.operators.keys import RACE_KEY
    lake_root = _lake(spark)
    api_jobs.run_laps_job(Inputs(spark, data_dir), lake_root)
    staged = api_jobs.LapsLake(spark, lake_root).staging.read()
    return staged.select(*RACE_KEY, "page_offset", "page_id")


def _tyres_pending(d: Derived, own_published: DataFrame | None = None) -> DataFrame:
    from paddock.operators import targets
    pub = d.published.select("dataset", "series_id", "season", "circuit_id")
    if own_published is not None:
        pub = pub.unionByName(own_published.select("dataset", "series_id", "season", "circuit_id"))
    return targets.pending_keys(d.work_keys, pub)


def ingest_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs twice on a fresh lake and compare their statuses."""
    from paddock.plans import ingest
    return ingest.rerun_report(Inputs(spark, data_dir), _lake(spark))


def lake_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one lake version per year of fetches and list what each holds."""
    from paddock.plans import lake_versions
    return lake_versions.yearly_versions(Inputs(spark, data_dir), _lake(spark))


def stored_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all fetched rows by page and list the current copies that page plans need."""
    import uuid

    from paddock.operators.keys import PAGE_KEY
    from paddock.sources.page_store import PageStore
    inputs = Inputs(spark, data_dir)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = PageStore(spark, f"{_lake(spark)}/pages", f"pages_{uuid.uuid4().hex[:12]}", buckets)
    store.add(inputs.api_pages)
    return store.planned().select(*PAGE_KEY, "page_id", "copies", "same_body")
