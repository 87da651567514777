"""Each query with SQL beside its code gives the same rows as that SQL in DuckDB."""

import math

import duckdb
import pandas as pd
import pytest

from paddock.operators import laps, responses, sessions, targets
from paddock.plans import queries as q
from paddock.sources import lake

TABLES = ["api_pages", "ingest_targets", "lake_listing", "circuits", "session_meta",
          "weather_samples", "session_laps"]

CASES = {
    "work_keys": targets.WORK_KEYS_SQL, "pending_keys": targets.PENDING_KEYS_SQL,
    "published_keys": lake.PUBLISHED_KEYS_SQL, "staged_keys": lake.STAGED_KEYS_SQL,
    "stale_staging_keys": lake.STALE_STAGING_KEYS_SQL,
    "classify_responses": responses.CLASSIFY_RESPONSES_SQL, "run_totals": responses.RUN_TOTALS_SQL,
    "combine_pages": responses.COMBINE_PAGES_SQL,
    "repeated_page_fetches": responses.REPEATED_PAGE_FETCHES_SQL,
    "refetch_requests": responses.REFETCH_REQUESTS_SQL, "page_meta": responses.PAGE_META_SQL,
    "event_date_text": sessions.EVENT_DATE_TEXT_SQL, "session_header": sessions.SESSION_HEADER_SQL,
    "session_location_mismatch": sessions.SESSION_LOCATION_MISMATCH_SQL,
    "nan_to_null": sessions.NAN_TO_NULL_SQL, "total_seconds": sessions.TOTAL_SECONDS_SQL,
    "iso_text": sessions.ISO_TEXT_SQL, "normalised_weather": sessions.NORMALISED_WEATHER_SQL,
    "empty_weather_sessions": sessions.EMPTY_WEATHER_SESSIONS_SQL,
    "select_available": sessions.SELECT_AVAILABLE_SQL, "drop_unnumbered": sessions.DROP_UNNUMBERED_SQL,
    "normalised_tyre_laps": sessions.NORMALISED_TYRE_LAPS_SQL,
    "tyre_compounds": sessions.TYRE_COMPOUNDS_SQL, "tyre_row_counts": sessions.TYRE_ROW_COUNTS_SQL,
    "tyre_preview": sessions.TYRE_PREVIEW_SQL,
    "lap_completeness": laps.lap_completeness_sql(), "missing_laps": laps.missing_laps_sql(),
    "expected_laps": laps.expected_laps_sql(), "page_plan": laps.page_plan_sql(),
    "stored_pages_job": laps.stored_pages_sql(),
}


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(_canon(x) for x in v)
    return v


def _rows(df):
    return sorted((tuple(_canon(v) for v in row) for row in df.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, con, folder, name):
    got = getattr(q, name)(spark, folder).toPandas()
    exp = con.execute(CASES[name]).df()
    assert list(got.columns) == list(exp.columns)
    assert _rows(got) == _rows(exp)
