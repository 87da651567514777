"""Jobs and reports over one small folder whose right results are known."""

# Every race, page, session and lake object in this module is made up for the tests.

from datetime import datetime, timedelta

import pytest
from made_up_api import T0, api_rows, envelope, race

from paddock import schemas
from paddock.plans import queries as q

RACE = ["season", "circuit_id", "round"]


def lap(number, *drivers):
    return {"number": number, "Timings": [{"driverId": d, "position": "1", "time": "1:31.447"} for d in drivers]}


def result(laps):
    return {"number": "44", "position": "1", "laps": laps, "Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "k"}}


def pages():
    """2024 has three races; 2025's laps lack a page; 2026 has no calendar; 2027 is whole."""
    def page(i, dataset, season, circuit=None, round_=None, body=None, offset=0):
        return {"page_id": i, "dataset": dataset, "season": season, "circuit_id": circuit, "round": round_,
                "body": body, "page_offset": offset, "status": 200 if body else 500}

    races = [race("9", "c1"), race("3", "c1"), race("4", "c2"), race("5", "c3")]
    two_laps = envelope([race(Laps=[lap("1", "d1"), lap("2", "d1")])], total="2")
    return [
        page(1, "calendar", 2024, body=envelope(races, total="4")),
        page(2, "calendar", 2025, body=envelope([race("1", "c1")], total="1")),
        page(3, "calendar", 2026),
        page(4, "calendar", 2027, body=envelope([race("1", "c1")], total="1")),
        page(11, "results", 2024, "c1", "9", envelope([race("9", Results=[result("2")])], total="1")),
        page(12, "results", 2025, "c1", "1", envelope([race(Results=[result("2")])], total="1")),
        page(13, "results", 2027, "c1", "1", envelope([race(Results=[result("2")])], total="1")),
        page(14, "results", 2024, "c2", "4", envelope([race("4", Results=[result("1")])], total="1")),
        page(21, "laps", 2024, "c1", "9", envelope([race("9", Laps=[lap("1", "d1"), lap("02", "d1")])], total="3", limit="2")),
        page(22, "laps", 2024, "c1", "9", envelope([race("9", Laps=[lap("2", "d2")])], total="3", limit="2", offset="2"), 2),
        page(23, "laps", 2025, "c1", "1", envelope([race(Laps=[lap("1", "d1")])], total="2", limit="1")),
        page(24, "laps", 2025, "c1", "1", offset=1),
        page(25, "laps", 2027, "c1", "1", two_laps),
        page(26, "laps", 2024, "c2", "4", envelope([race("4", Laps=[lap("7a", "d1")])], total="1")),
        page(31, "pit_stops", 2024, "c1", "9", envelope([race("9", PitStops=[{"driverId": "d1", "lap": "1", "stop": "1"}])], total="2", limit="1")),
        page(32, "pit_stops", 2024, "c1", "9", envelope([race("9", PitStops=[{"driverId": "d2", "lap": "1", "duration": "22.1"}])], total="2", limit="1", offset="1"), 1),
        page(33, "pit_stops", 2025, "c1", "1", envelope([], total="0")),
        page(100, "laps", 2024, "c3", "5", envelope([race("5", Laps=[lap("1")])], total="1", limit="0")),
        page(101, "laps", 2024, "c3", "5"),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")

    def save(name, rows):
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).write.parquet(
            f"{root}/{name}.parquet")

    api_rows(spark, pages()).write.parquet(f"{root}/api_pages.parquet")
    wanted = [(d, c, None) for d in ("calendar", "results", "pit_stops", "laps") for c in ("c1", "c2")]
    wanted += [("laps", "c3", None), ("weather", "c1", "R"), ("tyres", "c1", "R")]
    save("ingest_targets", [
        {"target_id": i, "series_id": "s1", "dataset": d, "circuit_id": c, "session": s, "enabled": True,
         "first_season": 2024, "last_season": 2024 if c == "c3" else 2025 if s else 2027} for i, (d, c, s) in enumerate(wanted)])
    objects = [("laps", "c3", 2024, "5", "bronze/laps/s1/2024/c3/5/laps.json"),
               ("laps_staging", "c1", 2024, "9", "staged-9"), ("laps_staging", "c1", 2025, "1", "staged-1")]
    save("lake_listing", [
        {"dataset": d, "series_id": "s1", "circuit_id": c, "season": y, "round": r, "object_key": k, "size_bytes": 1,
         "modified_at": T0 + timedelta(seconds=100)} for d, c, y, r, k in objects])
    session = {"session_id": 1, "series_id": "s1", "season": 2024, "circuit_id": "c1", "session": "R"}
    save("session_meta", [session | {"round": 9, "grand_prix": "G", "event_name": "E", "event_date": datetime(2024, 3, 2)}])
    save("weather_samples", [session | {"seq": n, "air_temp": t, "session_time_us": n * 500_000}
                             for n, t in ((2, float("nan")), (1, 20.5))])
    save("session_laps", [session | {"seq": n, "Driver": "A", "DriverNumber": "1", "LapNumber": number, "Compound": c}
                          for n, number, c in ((3, 2.0, "SOFT"), (1, 1.0, "HARD"), (2, float("nan"), "WET"))])
    return str(root)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_calendar(spark, folder):
    assert rows(q.calendar_races(spark, folder).where("season = 2024"), "pos", "round", "circuit_id", "locality") == [
        (0, "9", "c1", "São Paulo"), (1, "3", "c1", "São Paulo"), (2, "4", "c2", "São Paulo"), (3, "5", "c3", "São Paulo")]
    assert rows(q.races_at_circuit(spark, folder).where("season = 2024 and circuit_id = 'c1'"), "round") == [("3",), ("9",)]
    assert rows(q.first_race_at_circuit(spark, folder), *RACE) == [
        (2024, "c1", "9"), (2024, "c2", "4"), (2024, "c3", "5"), (2025, "c1", "1"), (2027, "c1", "1")]
    assert rows(q.keys_without_race(spark, folder), "season", "circuit_id", "reason") == [
        (2025, "c2", "no_match"), (2026, "c1", "no_calendar"), (2026, "c2", "no_calendar"), (2027, "c2", "no_match")]


def test_rows_of_pages(spark, folder):
    assert rows(q.result_rows(spark, folder).where("circuit_id = 'c2'"), "pos", "driver_id", "laps", "grid", "constructor_id") == [
        (0, "d1", "1", None, "k")]
    assert rows(q.pit_stop_rows(spark, folder), "page_offset", "pos", "driver_id", "stop", "duration") == [
        (0, 0, "d1", "1", None), (1, 0, "d2", None, "22.1")]
    assert rows(q.lap_fragments(spark, folder).where("season = 2024 and circuit_id = 'c1'"), "page_offset", "pos", "number", "timings") == [
        (0, 0, "1", 1), (0, 1, "02", 1), (2, 0, "2", 1)]
    assert rows(q.timing_rows(spark, folder).where("page_offset = 2"), "lap_pos", "tpos", "number", "driver_id", "time") == [
        (0, 0, "2", "d2", "1:31.447")]
    assert rows(q.lap_number_parse(spark, folder).where("season = 2024 and page_offset = 0 and circuit_id != 'c3'"),
                "circuit_id", "lap_number", "canonical", "ok") == [
        ("c1", 1, "1", True), ("c1", 2, "2", True), ("c2", None, None, False)]
    assert rows(q.laps_found(spark, folder).where("season = 2024"), "circuit_id", "laps_found", "min_lap", "max_lap") == [
        ("c1", 2, 1, 2)]
    counts = q.record_counts(spark, folder).where("season = 2024 and (dataset = 'calendar' or circuit_id = 'c1')")
    assert rows(counts, "dataset", "page_offset", "records", "timings", "total") == [
        ("calendar", 0, 4, None, 4), ("laps", 0, 2, 2, 3), ("laps", 2, 1, 1, 3), ("pit_stops", 0, 1, None, 2),
        ("pit_stops", 1, 1, None, 2), ("results", 0, 1, None, 1)]
    assert rows(q.first_race(spark, folder).where("page_id in (11, 33)"), "page_id", "has_race", "round", "race_date") == [
        (11, True, "9", "2024-03-01"), (33, False, None, None)]
    assert (22, 0, "9", "Made-up Grand Prix") in rows(q.unwrap_races_lenient(spark, folder), "page_id", "pos", "round", "race_name")
    assert rows(q.invalid_page_metadata(spark, folder), "page_id", "problem") == [(100, "bad_limit")]
    assert rows(q.late_pages_after_publish(spark, folder), "page_id", "outcome") == [(101, "http_error")]


def test_landing_jobs(spark, folder):
    assert rows(q.calendar_job(spark, folder).where("circuit_id = 'c1'"), "season", "status", "round", "races") == [
        (2024, "found", "9", 4), (2025, "found", "1", 1), (2026, "failed", None, None), (2027, "found", "1", 1)]
    assert rows(q.results_job(spark, folder), "season", "circuit_id", "status", "pages", "results") == [
        (2024, "c1", "landed", 1, 1), (2024, "c2", "landed", 1, 1), (2025, "c1", "landed", 1, 1), (2025, "c2", "no_race", None, None),
        (2026, "c1", "no_calendar", None, None), (2026, "c2", "no_calendar", None, None), (2027, "c1", "landed", 1, 1),
        (2027, "c2", "no_race", None, None)]
    assert rows(q.pit_stops_job(spark, folder).where("circuit_id = 'c1'"), "season", "status", "pages", "stops") == [
        (2024, "landed", 2, 2), (2025, "empty_races", None, None), (2026, "no_calendar", None, None), (2027, "fetch_failed", None, None)]
