"""Lake versions: whole or not there, and earlier ones stay readable."""

# The calendars, races and laps in this module are made up for the tests.

from datetime import datetime, timezone

import pytest
from made_up_api import api_rows, envelope, race

from paddock import schemas
from paddock.plans import api_jobs
from paddock.plans.lake_versions import LapsVersions, yearly_versions
from paddock.sources.tables import Inputs


def test_a_race_moves_from_saved_pages_to_its_document(spark, tmp_path):
    lap = lambda number: {"number": number, "Timings": [{"driverId": "d", "position": "1", "time": "1:00.0"}]}
    result = envelope([race(Results=[{"laps": "2"}])], total="1")
    early, late = (datetime(y, 6, 1, tzinfo=timezone.utc) for y in (2024, 2025))
    api_rows(spark, [
        {"page_id": 1, "dataset": "calendar", "body": envelope([race("1"), race("2", "c2")], total="2"), "fetched_at": early},
        {"page_id": 2, "dataset": "results", "body": result, "fetched_at": early},
        {"page_id": 3, "dataset": "laps", "body": envelope([race(Laps=[lap("1")])], total="2", limit="1"), "fetched_at": early},
        {"page_id": 4, "dataset": "laps", "page_offset": 1, "body": envelope([race(Laps=[lap("2")])], total="2", limit="1", offset="1"),
         "fetched_at": late},
        {"page_id": 5, "dataset": "results", "circuit_id": "c2", "round": "2", "body": result, "fetched_at": late},
        {"page_id": 6, "dataset": "laps", "circuit_id": "c2", "round": "2", "body": envelope([race("2", "c2", Laps=[lap("1")])], total="1"),
         "fetched_at": late}]).write.parquet(f"{tmp_path}/api_pages.parquet")
    targets = [(i, "s1", "laps", c, 2024, 2024, None, True, early) for i, c in enumerate(("c1", "c2"))]
    spark.createDataFrame(targets, schemas.INGEST_TARGETS).write.parquet(f"{tmp_path}/ingest_targets.parquet")
    inputs, root = Inputs(spark, str(tmp_path)), f"{tmp_path}/lake"
    wanted = {(2024, "c1", "staged", 1), (2025, "c1", "published", 2), (2025, "c2", "staged", 1)}
    for _ in range(2):  # the second run finds both versions made
        rows = yearly_versions(inputs, root).collect()
        assert {(r["version"], r["circuit_id"], r["state"], r["items"]) for r in rows} == wanted and len(rows) == 3
    assert LapsVersions(inputs, root).documents(2024).count() == 0


def test_only_races_with_new_pages_are_judged_again(spark, tmp_path, monkeypatch):
    first = datetime(2024, 6, 1, tzinfo=timezone.utc)
    page = lambda i, circuit: {"page_id": i, "dataset": "laps", "circuit_id": circuit, "round": circuit[1], "body": envelope([race()], total="1")}
    result = lambda i, circuit: page(i, circuit) | {"dataset": "results", "body": envelope([race(Results=[{"laps": "1"}])], total="1")}
    rows = api_rows(spark, [{"page_id": 1, "dataset": "calendar", "body": envelope([race("1"), race("2", "c2")], total="2")},
                            result(2, "c1"), page(3, "c1"), result(4, "c2"), page(5, "c2"), page(6, "c2")])
    targets = [(i, "s1", "laps", c, 2024, 2024, None, True, first) for i, c in enumerate(("c1", "c2"))]
    spark.createDataFrame(targets, schemas.INGEST_TARGETS).write.parquet(f"{tmp_path}/ingest_targets.parquet")
    judged, status = [], api_jobs.laps_status

    def watched(d, fail_fast):
        judged.append({r["circuit_id"] for r in d.open_races.api.collect()})
        return status(d, fail_fast=fail_fast)

    monkeypatch.setattr(api_jobs, "laps_status", watched)
    lake = LapsVersions(Inputs(spark, str(tmp_path)), f"{tmp_path}/lake")
    for version, last in enumerate((5, 6)):
        lake.publish(version, rows.where(f"page_id <= {last}"))
    assert judged == [{"c1", "c2"}, {"c2"}]
    saved = lambda version: sorted(r["page_id"] for r in lake.staged(version).collect())
    assert (saved(0), saved(1)) == ([3, 5], [3, 6])
