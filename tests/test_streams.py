"""Streams of fetched pages: waiting pages, replayed batches, late rows."""

# The calendars, races and laps in this module are made up for the tests.

import pytest
from made_up_api import api_rows, envelope, race

from paddock import schemas
from paddock.plans.api_jobs import run_laps_job
from paddock.sources.tables import Inputs
from paddock.streaming.laps_stream import TYPES, LapsStream, Page, complete_race
from paddock.streaming.raw_landing import RawLanding, run_raw_landing


def lap(number, driver="d"):
    return {"number": number, "Timings": [{"driverId": driver, "position": "1", "time": "1:00.0"}]}


@pytest.fixture
def inputs(spark, tmp_path):
    target = {"target_id": 1, "dataset": "laps", "series_id": "s1", "circuit_id": "c1", "first_season": 2024,
              "last_season": 2025, "enabled": True}
    row = [tuple(target.get(f.name) for f in schemas.TABLES["ingest_targets"].fields)]
    spark.createDataFrame(row, schemas.TABLES["ingest_targets"]).write.parquet(f"{tmp_path}/ingest_targets.parquet")
    spark.createDataFrame([], schemas.TABLES["lake_listing"]).write.parquet(f"{tmp_path}/lake_listing.parquet")
    return Inputs(spark, str(tmp_path))


def pages_of_a_race():
    """Calendar, results and the first of two lap pages; the second lap page."""
    return [{"page_id": 1, "dataset": "calendar", "body": envelope([race("1")], total="1")},
            {"page_id": 2, "dataset": "results", "body": envelope([race(Results=[{"laps": "2"}])], total="1")},
            {"page_id": 3, "dataset": "laps", "body": envelope([race(Laps=[lap("1")])], total="2", limit="1")}], [
            {"page_id": 5, "dataset": "laps", "page_offset": 1,
             "body": envelope([race(Laps=[lap("2")])], total="2", limit="1", offset="1")}]


def test_races_are_published_once_complete_whatever_is_replayed(spark, inputs, tmp_path):
    source, checkpoint = f"{tmp_path}/in", f"{tmp_path}/checkpoint"
    first, rest = pages_of_a_race()
    no_race_yet = [{"page_id": 4, "dataset": "calendar", "season": 2025, "body": envelope([race("1", circuit="other")], total="1")}]
    late = [{"page_id": 6, "dataset": "laps", "body": envelope([race(Laps=[lap("1", "late")])], total="1")}]
    for rows, races in ((first, 0), (no_race_yet, 0), (rest, 1), (late, 1)):
        api_rows(spark, rows).write.mode("append").parquet(source)
        stream = LapsStream(inputs, f"{tmp_path}/lake")  # a new process that continues from the checkpoint
        stream.run(source, checkpoint)
        published = stream.results().collect()
        assert [(r.season, r.circuit_id, r.total_laps) for r in published] == [(2024, "c1", 2)] * races
    assert [(x.number, [t.driverId for t in x.Timings]) for x in published[0].laps] == [("1", ["d"]), ("2", ["d"])]
    pages = spark.read.parquet(f"{tmp_path}/lake/complete_pages").where("batch = 2").drop("batch")
    pages = spark.createDataFrame(pages.collect(), pages.schema)
    stream.publish(pages, 2)
    assert stream.results().collect() == published


def test_stream_publishes_what_the_batch_job_does(spark, data_root, tmp_path):
    tables = Inputs(spark, f"{data_root}/odd")
    stream = LapsStream(tables, f"{tmp_path}/stream")
    tables.api_pages.repartition(3).write.parquet(f"{tmp_path}/in")
    stream.run(f"{tmp_path}/in", f"{tmp_path}/checkpoint", files_per_batch=2)
    job = run_laps_job(tables, f"{tmp_path}/job", fail_fast=False).where("status = 'published'")
    rows = [sorted(map(str, df.select(*stream.results().columns).collect())) for df in (stream.results(), job)]
    assert rows[0] == rows[1] and rows[0]


def facts(dataset, offset=0, round_="1", **fields):
    empty = {"bigint": 0, "boolean": False, "array<int>": [], "string": None}
    page = Page(**{name: empty[kind] for name, kind in TYPES.items()})
    usual = {"valid": True, "readable": True, "whole_header": True, "total": 1, "echo_limit": 100}
    return page._replace(dataset=dataset, page_offset=offset, round=round_, **usual | fields)


@pytest.mark.parametrize("change, complete", [
    ({}, True),
    ({"numbers": [1, 1, 2, 3]}, True),  # a lap split over two fragments
    ({"numbers": [1, 3]}, False),  # a missing lap
    ({"numbers": [1, 2, 3, 4]}, False),  # a lap too many
    ({"readable": False}, False),
    ({"valid": False}, False),
    ({"whole_header": False}, False),
    ({"total": 101}, False),  # a second page is still to come
    ({"total": 2**62, "echo_limit": 1}, False),
    ({"page_offset": 100}, False),  # no first page
    ({"round": "2"}, False)])
def test_when_a_race_is_complete(change, complete):
    calendar = [facts("calendar", 0, "", listed=False), facts("calendar", 30, "", listed=True, race_round="1"),
                facts("calendar", 60, "", listed=True, race_round="2")]
    lap_page = facts("laps", numbers=[1, 2, 3])._replace(**change)
    race_ = complete_race([*calendar, facts("results", numbers=[3, 2]), lap_page])
    assert (race_ and race_[:2]) == (("1", 3) if complete else None)


def test_landing_keeps_the_latest_body_and_every_failure(spark, tmp_path):
    source, lake, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "lake", "checkpoint"))
    old, new = envelope([race("1")], total="1"), envelope([race("2")], total="1")
    batches = [[{"page_id": 5, "dataset": "calendar", "body": new}, {"page_id": 2, "dataset": "results", "status": 500}],
               [{"page_id": 1, "dataset": "calendar", "body": old}, {"page_id": 6, "dataset": "calendar", "status": 429}]]
    for rows in batches:
        api_rows(spark, rows).write.mode("append").parquet(source)
        run_raw_landing(spark, source, lake, checkpoint)
    landing = RawLanding(spark, lake)
    landing.process(api_rows(spark, batches[1]), 1)  # a replay
    assert [(r.page_id, r.body) for r in landing.results().collect()] == [(5, new)]
    assert sorted((r.page_id, r.outcome) for r in landing.failures().collect()) == [(2, "http_error"), (6, "rate_limited")]
