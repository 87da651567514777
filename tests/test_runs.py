"""Whole runs: fetching from work keys, and ingesting twice into one lake."""

# The responses in this module are made up for the tests.

import os

from made_up_api import api_rows, envelope, race

from paddock.operators.keys import PAGE_KEY, join_null_safe
from paddock.plans.fetch_run import fetch_run
from paddock.plans.ingest import rerun_report
from paddock.sources.lake import listing
from paddock.sources.tables import Inputs


def requested(rows):
    return {(r.dataset, r.circuit_id, r.page_offset) for r in rows}


def test_fetch_run_asks_only_for_what_it_needs(spark, tmp_path):
    lap = {"number": "1", "Timings": []}
    calendar = envelope([race("4", "c1"), race("5", "c2"), race("6", "c3"), race("7", "c1")], total="4")

    def result(n):
        return envelope([race(Results=[{"laps": n}])], total="1")

    def answer(i, dataset, circuit, round_, body, offset=0):
        return {"page_id": i, "dataset": dataset, "circuit_id": circuit, "round": round_, "body": body,
                "page_offset": offset, "status": 200 if body else 500}

    first = [answer(1, "calendar", None, None, calendar), answer(2, "results", "c1", "4", result("1")),
             answer(3, "results", "c2", "5", None), answer(4, "results", "c3", "6", result("?")),
             answer(5, "laps", "c1", "4", envelope([race(Laps=[lap])], total="150")),
             answer(6, "laps", "c1", "4", None, 100)]
    repaired = [answer(7, "results", "c2", "5", result("1")), answer(8, "laps", "c2", "5", envelope([race(Laps=[lap])], total="1"))]
    keys = spark.createDataFrame([("laps", "s1", 2024, c, None) for c in ("c1", "c2", "c3", "c4", "c5")],
                                 "dataset string, series_id string, season int, circuit_id string, session string")
    published = spark.createDataFrame([("laps", "s1", 2024, "c5")], "dataset string, series_id string, season int, circuit_id string")
    asked = []

    def api(answers):
        rows = api_rows(spark, answers)

        def fetch(requests):
            asked.extend(requests.collect())
            return join_null_safe(rows, requests, PAGE_KEY, "left_semi")
        return fetch

    table = f"{tmp_path}/api_pages"
    report = {(r.dataset, r.circuit_id, r.page_offset): (r.answers, r.page_id)
              for r in fetch_run(keys, published, api(first), table).collect()}
    assert report == {("calendar", None, 0): (1, 1), ("results", "c1", 0): (1, 2), ("results", "c2", 0): (1, None),
                      ("results", "c3", 0): (1, 4), ("laps", "c1", 0): (1, 5), ("laps", "c1", 100): (1, None)}
    assert requested(asked) == set(report) and len(asked) == len(report)
    assert {r.url.split("/", 3)[3] for r in asked if r.dataset == "laps"} == {
        "s1/2024/4/laps/?limit=100&offset=0", "s1/2024/4/laps/?limit=100&offset=100"}

    asked.clear()
    again = fetch_run(keys, published, api(repaired), table)
    assert requested(asked) == {("results", "c2", 0), ("laps", "c1", 100), ("laps", "c2", 0)}
    assert {(r.dataset, r.circuit_id): r.page_id for r in again.where("page_offset = 0").collect()}["laps", "c2"] == 8
    assert spark.read.parquet(table).count() == 8


def test_second_ingest_leaves_published_laps_and_tyres(spark, data_root, tmp_path):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    rows = rerun_report(inputs, str(tmp_path)).collect()
    for r in rows:
        once = r.first_status == "published" and r.dataset in ("laps", "tyres")
        assert r.second_status == ("already_published" if once else r.first_status)
        written = r.first_status in ("found", "landed", "published") or (r.dataset, r.first_status) == ("calendar", "no_race")
        assert (r.object_key is not None) == written
    objects = {r.object_key for r in listing(spark, str(tmp_path)).collect()}
    assert {r.object_key for r in rows if r.object_key} <= objects
