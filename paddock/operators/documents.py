"""Race lists of current pages: calendars, circuit lookup, results and stops.

Bodies of current copies are parsed with the schema of their dataset only
(a lap page is never parsed for results), after the copy is chosen, so each
body is parsed once per use and repeated fetches are not parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.documents import parse
from paddock.operators.keys import PAGE_KEY, RACE_KEY, TARGET_KEY, join_null_safe
from paddock.operators.responses import races_of

API_DATASETS = ("calendar", "results", "pit_stops", "laps")


def current_docs(current: DataFrame, dataset: str) -> DataFrame:
    """Current copies of one dataset with ``doc`` parsed by its schema."""
    return (current.where(F.col("dataset") == dataset)
                   .withColumn("doc", parse(F.col("body"), schemas.page_schema(dataset))))


def at_planned_offsets(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Keep the copies whose offset is in their request's page plan."""
    return join_null_safe(docs, plan, PAGE_KEY, "left_semi")


def first_race_of(docs: DataFrame):
    return F.get(races_of(F.col("doc")), 0)


def calendar_races(current: DataFrame) -> DataFrame:
    """One row per race of each current calendar page, text as served."""
    docs = current_docs(current, "calendar")
    exploded = docs.select("series_id", "season", "page_offset",
                           F.posexplode(F.coalesce(races_of(F.col("doc")), F.array())).alias("pos", "r"))
    circuit = F.col("r.Circuit")
    return exploded.select(
        "series_id", "season", "page_offset", "pos",
        F.col("r.round").alias("round"), F.col("r.raceName").alias("race_name"),
        F.col("r.date").alias("race_date"), F.col("r.time").alias("race_time"),
        circuit["circuitId"].alias("circuit_id"), circuit["circuitName"].alias("circuit_name"),
        circuit["Location"]["locality"].alias("locality"),
        circuit["Location"]["country"].alias("country"))


def season_race_counts(current: DataFrame) -> DataFrame:
    """Races listed over all current calendar pages of each season."""
    cal = current.where(F.col("dataset") == "calendar")
    races = F.col("mrdata")["RaceTable"]["Races"]
    return cal.groupBy("series_id", "season").agg(
        F.sum(F.coalesce(F.size(races), F.lit(0))).cast("int").alias("races"))


def target_keys(work_keys: DataFrame) -> DataFrame:
    """Distinct (series_id, season, circuit_id) of the API datasets' keys."""
    return work_keys.where(F.col("dataset").isin(*API_DATASETS)).select(*TARGET_KEY).distinct()


def races_at_circuit(keys: DataFrame, cal_races: DataFrame) -> DataFrame:
    """Each key's calendar races at its circuit, compared exactly."""
    races = cal_races.where(F.col("circuit_id").isNotNull()).select(
        *TARGET_KEY, "page_offset", "pos", "round", "race_name", "race_date")
    return keys.join(races, TARGET_KEY, "inner")


def first_race_at_circuit(matches: DataFrame) -> DataFrame:
    """The match with the smallest (page_offset, pos) per key."""
    first = F.min_by(F.struct("round", "race_name", "race_date"), F.struct("page_offset", "pos"))
    return matches.groupBy(*TARGET_KEY).agg(first.alias("f")).select(
        *TARGET_KEY, "f.round", "f.race_name", "f.race_date")


def calendar_seasons_read(current: DataFrame) -> DataFrame:
    """(series_id, season) whose offset-0 calendar page has a successful copy."""
    return current.where((F.col("dataset") == "calendar") & (F.col("page_offset") == 0)).select(
        "series_id", "season").distinct()


def keys_without_race(keys: DataFrame, first: DataFrame, current: DataFrame) -> DataFrame:
    """Keys with no race at their circuit: no readable calendar, or no match."""
    unmatched = keys.join(first, TARGET_KEY, "left_anti")
    seasons = calendar_seasons_read(current).withColumn("__read", F.lit(True))
    return unmatched.join(seasons, ["series_id", "season"], "left").select(
        *TARGET_KEY, F.when(F.col("__read"), "no_match").otherwise("no_calendar").alias("reason"))


def _child_rows(current: DataFrame, dataset: str, child: str) -> DataFrame:
    docs = current_docs(current, dataset)
    return docs.select(*RACE_KEY, "page_offset",
                       F.posexplode(F.coalesce(first_race_of(docs)[child], F.array())).alias("pos", "x"))


def result_rows(current: DataFrame) -> DataFrame:
    """One row per classified driver on each current results page."""
    rows = _child_rows(current, "results", "Results")
    x = F.col("x")
    return rows.select(*RACE_KEY, "page_offset", "pos",
                       x["Driver"]["driverId"].alias("driver_id"), x["number"].alias("number"),
                       x["position"].alias("position"), x["grid"].alias("grid"),
                       x["laps"].alias("laps"), x["points"].alias("points"),
                       x["status"].alias("status"),
                       x["Constructor"]["constructorId"].alias("constructor_id"))


def pit_stop_rows(current: DataFrame) -> DataFrame:
    """One row per stop on each current pit-stop page, every offset."""
    rows = _child_rows(current, "pit_stops", "PitStops")
    x = F.col("x")
    return rows.select(*RACE_KEY, "page_offset", "pos", x["driverId"].alias("driver_id"),
                       x["lap"].alias("lap"), x["stop"].alias("stop"), x["time"].alias("time"),
                       x["duration"].alias("duration"))


def record_counts(current_meta: DataFrame) -> DataFrame:
    """Records on each current page (its child list), lap timings, and total."""
    doc = parse(F.col("body"), schemas.page_schema("all"))
    races = races_of(F.col("doc"))
    r0 = F.get(races, 0)

    def n(arr):
        return F.coalesce(F.size(arr), F.lit(0))

    d = F.col("dataset")
    records = (F.when(d == "calendar", F.coalesce(F.size(races), F.lit(0)))
                .when(d == "results", n(r0["Results"]))
                .when(d == "pit_stops", n(r0["PitStops"]))
                .when(d == "laps", n(r0["Laps"]))
                .otherwise(F.lit(0)))
    timings = F.when(d == "laps", F.aggregate(
        F.coalesce(r0["Laps"], F.array()), F.lit(0),
        lambda acc, lap: acc + F.coalesce(F.size(lap["Timings"]), F.lit(0))))
    return current_meta.withColumn("doc", doc).select(
        *PAGE_KEY, records.cast("int").alias("records"), timings.cast("int").alias("timings"),
        F.col("total"))
