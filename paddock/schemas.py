"""Declared schemas of the input tables and of the documents they carry.

API bodies are read with these schemas through ``from_json``. Every served
value is declared as STRING: the API writes numbers as text, and a JSON
number read into a STRING field keeps its text, so nothing is reformatted.
Fields the jobs never read are still declared where a published document
copies them (the circuit object, the timing entries).
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


API_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("run_id", LongType()),
    StructField("dataset", StringType()),
    StructField("series_id", StringType()),
    StructField("season", IntegerType()),
    StructField("circuit_id", StringType()),
    StructField("round", StringType()),
    StructField("page_offset", LongType()),
    StructField("attempt", IntegerType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", TimestampType()),
])

INGEST_TARGETS = StructType([
    StructField("target_id", LongType()),
    StructField("series_id", StringType()),
    StructField("dataset", StringType()),
    StructField("circuit_id", StringType()),
    StructField("first_season", IntegerType()),
    StructField("last_season", IntegerType()),
    StructField("session", StringType()),
    StructField("enabled", BooleanType()),
    StructField("requested_at", TimestampType()),
])

LAKE_LISTING = StructType([
    StructField("object_key", StringType()),
    StructField("dataset", StringType()),
    StructField("series_id", StringType()),
    StructField("season", IntegerType()),
    StructField("circuit_id", StringType()),
    StructField("round", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])

CIRCUITS = StructType([
    StructField("circuit_id", StringType()),
    StructField("circuit_name", StringType()),
    StructField("locality", StringType()),
    StructField("country", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

SESSION_META = StructType([
    StructField("session_id", LongType()),
    StructField("series_id", StringType()),
    StructField("season", IntegerType()),
    StructField("round", IntegerType()),
    StructField("circuit_id", StringType()),
    StructField("session", StringType()),
    StructField("grand_prix", StringType()),
    StructField("circuit", StringType()),
    StructField("session_name", StringType()),
    StructField("event_name", StringType()),
    StructField("location", StringType()),
    StructField("event_date", TimestampNTZType()),
])

WEATHER_SAMPLES = StructType([
    StructField("session_id", LongType()),
    StructField("season", IntegerType()),
    StructField("circuit_id", StringType()),
    StructField("session", StringType()),
    StructField("seq", LongType()),
    StructField("session_time_us", LongType()),
    StructField("sampled_at", TimestampNTZType()),
    StructField("air_temp", DoubleType()),
    StructField("track_temp", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("pressure", DoubleType()),
    StructField("rainfall", BooleanType()),
    StructField("wind_direction", LongType()),
    StructField("wind_speed", DoubleType()),
    StructField("note", StringType()),
])

SESSION_LAPS = StructType([
    StructField("session_id", LongType()),
    StructField("season", IntegerType()),
    StructField("circuit_id", StringType()),
    StructField("session", StringType()),
    StructField("seq", LongType()),
    StructField("Driver", StringType()),
    StructField("DriverNumber", StringType()),
    StructField("LapNumber", DoubleType()),
    StructField("Stint", DoubleType()),
    StructField("Compound", StringType()),
    StructField("TyreLife", DoubleType()),
    StructField("FreshTyre", BooleanType()),
    StructField("LapTime_us", LongType()),
    StructField("LapStartDate", TimestampNTZType()),
    StructField("TrackStatus", StringType()),
])

TABLES = {
    "api_pages": API_PAGES,
    "ingest_targets": INGEST_TARGETS,
    "lake_listing": LAKE_LISTING,
    "circuits": CIRCUITS,
    "session_meta": SESSION_META,
    "weather_samples": WEATHER_SAMPLES,
    "session_laps": SESSION_LAPS,
}

# --- API documents -----------------------------------------------------------

TIMING = StructType(_s("driverId", "position", "time"))
LAP = StructType([StructField("number", StringType()),
                  StructField("Timings", ArrayType(TIMING))])
LOCATION = StructType(_s("lat", "long", "locality", "country"))
CIRCUIT = StructType(_s("circuitId", "url", "circuitName")
                     + [StructField("Location", LOCATION)])
DRIVER = StructType(_s("driverId", "code", "givenName", "familyName", "nationality"))
CONSTRUCTOR = StructType(_s("constructorId", "name"))
RESULT = StructType(_s("number", "position", "positionText", "points")
                    + [StructField("Driver", DRIVER),
                       StructField("Constructor", CONSTRUCTOR)]
                    + _s("grid", "laps", "status"))
PIT_STOP = StructType(_s("driverId", "lap", "stop", "time", "duration"))

CHILD_LISTS = {
    "results": ("Results", RESULT),
    "pit_stops": ("PitStops", PIT_STOP),
    "laps": ("Laps", LAP),
}


def race_schema(dataset: str | None) -> StructType:
    """A race object with the child list of ``dataset``: none for calendars,
    every child list for ``"all"``."""
    fields = (_s("season", "round", "url", "raceName")
              + [StructField("Circuit", CIRCUIT)] + _s("date", "time"))
    children = list(CHILD_LISTS) if dataset == "all" else [dataset]
    for child in children:
        if child in CHILD_LISTS:
            name, element = CHILD_LISTS[child]
            fields.append(StructField(name, ArrayType(element)))
    return StructType(fields)


def envelope_schema(race: StructType) -> StructType:
    """``{"MRData": {paging fields, "RaceTable": {"Races": [race]}}}``."""
    race_table = StructType(_s("season", "round")
                            + [StructField("Races", ArrayType(race))])
    mrdata = StructType(_s("series", "url", "limit", "offset", "total")
                        + [StructField("RaceTable", race_table)])
    return StructType([StructField("MRData", mrdata),
                       StructField("_corrupt_record", StringType())])


# The narrow schema used to classify every fetched row: paging fields and the
# race list, each race without its child list.
PROBE = envelope_schema(race_schema(None))


def page_schema(dataset: str | None) -> StructType:
    return envelope_schema(race_schema(dataset))


LAPS_DOCUMENT_LAPS = ArrayType(LAP)
