"""Races told by both the API and the session export, on hand-made rows."""

# All drivers, laps and documents in this module are made up for the tests.

import os
from datetime import datetime, timedelta

import pytest
from made_up_api import api_rows, envelope, race

from paddock import schemas
from paddock.operators import documents, drivers, inventory
from paddock.plans import queries
from paddock.plans.context import Derived
from paddock.sources.tables import Inputs

START = datetime(2024, 3, 1, 12)
NAN = float("nan")


def entry(driver, number, code, **more):
    return {"number": number, "Driver": {"driverId": driver, "code": code}, "laps": "3"} | more


def export_row(seq, driver="ANA", number="7", lap=1.0, **more):
    row = {"session_id": 5, "season": 2024, "circuit_id": "c1", "session": "R", "seq": seq, "Driver": driver,
           "DriverNumber": number, "LapNumber": lap, "Stint": 1.0, "Compound": "SOFT", "TyreLife": lap, "FreshTyre": True,
           "LapTime_us": 90_000_000, "LapStartDate": START + timedelta(seconds=90 * seq), "TrackStatus": "1"} | more
    return tuple(row[f] for f in schemas.SESSION_LAPS.fieldNames())


@pytest.fixture
def folder(spark, tmp_path):
    """One race of two drivers, with a session export in which one lap has another number."""
    def timing(driver, time):
        return {"driverId": driver, "position": "1", "time": time}

    laps = [{"number": n, "Timings": [timing("ana", "1:31.042"), timing("bo", "x")]} for n in ("1", "02", "3")]
    results = [entry("ana", "7", "ANA", grid="2", position="1"), entry("bo", "8", "BO"), entry("cy", "9", "CY"),
               entry("dup", "1", "DUP"), entry("dup", "2", "DU2"), entry("eve", "5", None)]
    stops = [{"driverId": "ana", "lap": "2", "duration": "21.5"}, {"driverId": "ana", "lap": "02", "duration": "1:00.25"},
             {"driverId": "ana", "lap": "3", "duration": "?"}]
    api_rows(spark, [
        {"page_id": 1, "dataset": "results", "body": envelope([race(Results=results)], total="6")},
        {"page_id": 2, "dataset": "pit_stops", "body": envelope([race(PitStops=stops)], total="3")},
        {"page_id": 3, "dataset": "laps", "body": envelope([race(Laps=laps)], total="6")},
    ]).write.parquet(f"{tmp_path}/api_pages.parquet")
    meta = [(i, "s1", 2024, 1, "c1", "R", "g", "c", "Race", "e", "l", START) for i in (6, 5, 5)]
    spark.createDataFrame(meta, schemas.SESSION_META).write.parquet(f"{tmp_path}/session_meta.parquet")
    rows = [export_row(0), export_row(1, lap=2.0, Compound=None), export_row(1, lap=2.0, Compound=None),
            export_row(2, lap=4.0, Stint=2.0, Compound="HARD"), export_row(3, lap=NAN), export_row(4, lap=5.0, Stint=NAN),
            export_row(5, "BO", "8", lap=1.0), export_row(6, "CY", "99", lap=1.0), export_row(7, "DUP", "1")]
    spark.createDataFrame(rows, schemas.SESSION_LAPS).write.parquet(f"{tmp_path}/session_laps.parquet")
    samples = [(5, 2024, "c1", "R", i, 0, at, temp, 30.0, 50.0, 1000.0, None, 1, 2.0, None) for i, at, temp in
               [(0, None, 1.0), (1, START + timedelta(seconds=90), 20.0), (2, START + timedelta(seconds=90), NAN),
                (3, START + timedelta(seconds=200.5), 22.0)]]
    spark.createDataFrame(samples, schemas.WEATHER_SAMPLES).write.parquet(f"{tmp_path}/weather_samples.parquet")
    return str(tmp_path)


def test_only_drivers_known_to_both_sides_match(spark, folder):
    rows = queries.driver_match(spark, folder).collect()
    assert {(r.driver_id, r.session_id, r.driver_number, r.driver_code) for r in rows} == {
        ("ana", 5, "7", "ANA"), ("bo", 5, "8", "BO")}


def test_lap_sources_are_compared_by_number(spark, folder):
    rows = {r.driver_id: r[5:] for r in queries.lap_source_check(spark, folder).collect()}
    assert rows == {"ana": (3, 4, [3], [4.0, 5.0]), "bo": (3, 1, [2, 3], [])}


def test_strategy_lists_stints_in_order(spark, folder):
    rows = {r.driver_id: r for r in queries.race_strategy_job(spark, folder).collect()}
    ana = rows["ana"]
    assert (ana.grid, ana.finish, ana.laps, ana.pit_stops, ana.pit_time_s) == (2, 1, 3, 3, 81.75)
    assert [tuple(s) for s in ana.stints] == [(1.0, "SOFT", 1.0, 2.0, 2), (2.0, "HARD", 4.0, 4.0, 1)]
    assert (rows["bo"].grid, rows["bo"].pit_stops, rows["bo"].pit_time_s) == (None, 0, 0.0)


def test_lap_takes_the_last_sample_before_it(spark, folder):
    rows = {r.seq: r for r in queries.lap_weather(spark, folder).collect()}
    assert len(rows) == 8
    assert rows[0].sample_seq is None
    assert (rows[1].sample_seq, rows[1].sample_age_s, rows[1].air_temp, rows[1].track_temp) == (2, 0.0, None, 30.0)
    assert rows[2].sample_seq == 2
    assert (rows[3].sample_seq, rows[3].sample_age_s) == (3, 69.5)


def test_lap_table_keeps_every_timing_once(spark, folder):
    rows = queries.race_lap_table_job(spark, folder).collect()
    assert len(rows) == 6
    ana = {r.lap: r for r in rows if r.driver_id == "ana"}
    assert (ana[1].pos, ana[1].lap_time_s, ana[1].compound, ana[1].pit_stops) == (0, 91.042, "SOFT", 0)
    assert (ana[2].pit_stops, ana[2].track_temp, ana[3].pit_stops, ana[3].stint) == (2, 30.0, 1, None)
    assert all(r.lap_time_s is None for r in rows if r.driver_id == "bo")


def test_lap_table_moves_timings_only_to_their_race(spark, folder):
    d = Derived(Inputs(spark, folder))
    stops = documents.pit_stop_rows(d.pages("pit_stops"))
    rows = drivers.race_lap_table(d.fragments, d.whole_races, stops, d.matched_drivers, d.inputs.session_laps, d.inputs.weather_samples)
    single_timings, _, _ = rows._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "Generate" in single_timings and "Join" not in single_timings


def test_tyre_wear_ignores_how_fast_a_stint_is(spark):
    rows = []
    for stint, base in ((1.0, 80.0), (2.0, 95.0)):
        for age in range(1, 6):
            seconds = base + 0.25 * age
            rows.append(export_row(len(rows), lap=float(age), Stint=stint, Compound=" soft ", LapTime_us=int(seconds * 1e6)))
    rows += [rows[0], export_row(50, Compound="HARD"), export_row(51, TrackStatus="2"), export_row(52, lap=NAN)]
    found = {r.compound: r for r in drivers.tyre_degradation(spark.createDataFrame(rows, schemas.SESSION_LAPS)).collect()}
    assert set(found) == {"SOFT", "HARD"}
    assert (found["SOFT"].laps, found["SOFT"].stints, found["HARD"].loss_s) == (10, 2, None)
    assert found["SOFT"].loss_s == pytest.approx(0.25)


def test_clock_text(spark):
    texts = {"1:31.042": 91.042, "1:02:03.5": 3723.5, "59": 59.0, "": None, "1:": None, "-3": None, "1:2:3:4": None, "a": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    found = {r.t: r.s for r in rows.select("t", drivers.clock_seconds(rows.t).alias("s")).collect()}
    assert found == texts | {None: None}


def test_inventory_counts_values_and_pages(spark):
    bodies = ['{"a":[1,null,2]}', '{"a":[1],"b":{"é.c":true}}', '{"a":', "[1]", None, "{}"]
    rows = api_rows(spark, [{"page_id": i, "dataset": "laps", "body": b} for i, b in enumerate(bodies)])
    found = {(r.path, r.type): (r.found, r.pages) for r in inventory.field_inventory(rows).collect()}
    assert found == {("a", "array"): (2, 2), ("a[]", "number"): (3, 2), ("a[]", "null"): (1, 1),
                     ("b", "object"): (1, 1), ("b.é.c", "boolean"): (1, 1)}


def test_weather_matches_a_search_per_lap(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    samples = {}
    for s in spark.read.parquet(f"{folder}/weather_samples.parquet").where("sampled_at is not null").collect():
        samples.setdefault(s.session_id, set()).add((s.sampled_at, s.seq))
    laps = {(r.session_id, r.seq): r.LapStartDate for r in spark.read.parquet(f"{folder}/session_laps.parquet").collect()}
    expected = {}
    for (session, seq), start in laps.items():
        before = [s for s in samples.get(session, ()) if start is not None and s[0] <= start]
        expected[session, seq] = max(before)[1] if before else None
    assert {(r.session_id, r.seq): r.sample_seq for r in queries.lap_weather(spark, folder).collect()} == expected


def test_a_task_holds_no_second_table_of_its_laps(spark, folder):
    plan = queries.lap_weather(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
