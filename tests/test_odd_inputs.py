"""Inputs that depart from the usual: bodies that are not strict JSON, null keys, absent columns."""

import os

import pytest
from made_up_api import api_rows, envelope, race

from paddock.operators import responses
from paddock.plans import api_jobs, queries
from paddock.sinks.objects import export_objects


def test_only_one_strict_json_object_is_a_document(spark):
    good = envelope([race()], total="1")
    # deliberately broken bodies, made up for the test
    bodies = [good, f" \n{good} ", "{}", good + good, good + " junk}", good.replace('"', "'"), '{"MRData": NaN}',
              f"[{good}]", f"{good},{good}", '{"MRData": {"RaceTable": {"Races": ["x"]}}}', ""]
    table = api_rows(spark, [{"page_id": i, "dataset": "calendar", "body": b} for i, b in enumerate(bodies)])
    rows = {r["page_id"]: r for r in responses.parse_documents(responses.with_probe(table)).collect()}
    assert [i for i in rows if rows[i]["is_json"]] == [0, 1, 2, 9]
    assert [i for i in rows if rows[i]["has_envelope"]] == [0, 1, 9]


def save(spark, folder, rows):
    api_rows(spark, rows).write.parquet(f"{folder}/api_pages.parquet")


def test_races_with_a_null_round_are_judged(spark, tmp_path):
    lap = lambda n: {"number": n, "Timings": [{"driverId": "d", "position": "1", "time": "1:00.0"}]}
    results = envelope([race(None, Results=[{"laps": "2", "Driver": {"driverId": "d"}}])], total="1")
    rows = []
    for i, (circuit, laps) in enumerate([("c1", ["2", "01"]), ("c2", ["1", "7a"])]):
        key = {"circuit_id": circuit, "round": None}
        rows += [{"page_id": 2 * i, "dataset": "results", "body": results} | key,
                 {"page_id": 2 * i + 1, "dataset": "laps", "body": envelope([race("1", Laps=[lap(n) for n in laps])], total="2")} | key]
    save(spark, tmp_path, rows)
    found = queries.lap_completeness(spark, str(tmp_path)).collect()
    assert [(r["circuit_id"], r["round"], r["status"]) for r in found] == [("c1", None, "complete")]
    documents = queries.laps_document(spark, str(tmp_path)).collect()
    assert [r["circuit_id"] for r in documents] == ["c1"]
    merged = queries.merged_laps(spark, str(tmp_path)).collect()
    assert {r["circuit_id"] for r in merged} == {"c1"}


@pytest.mark.parametrize("dropped", [["LapNumber"], ["LapNumber", "Stint", "Compound", "TyreLife", "FreshTyre", "Driver", "DriverNumber"]])
def test_absent_lap_columns_stay_absent(spark, data_root, tmp_path, dropped):
    small = os.path.join(data_root, "sf0.001")
    laps = spark.read.parquet(f"{small}/session_laps.parquet")
    laps.drop(*dropped).write.parquet(f"{tmp_path}/session_laps.parquet")
    spark.read.parquet(f"{small}/session_meta.parquet").write.parquet(f"{tmp_path}/session_meta.parquet")
    rows = queries.drop_unnumbered(spark, str(tmp_path))
    if len(dropped) == 1:
        assert "LapNumber" not in rows.columns
        assert rows.count() == laps.count()
        counts = queries.tyre_row_counts(spark, str(tmp_path))
        assert counts.where("rows_dropped != 0").count() == 0
        assert counts.where("rows_kept > 0").count() > 0
    else:
        assert rows.count() == 0


def test_published_races_are_not_read_again(spark, data_root):
    d = queries.derived(spark, os.path.join(data_root, "sf0.01"))
    key = ["series_id", "season", "circuit_id"]
    published = {tuple(r) for r in d.published.where("dataset = 'laps'").select(*key).collect()}
    read = {tuple(r) for r in d.open_races.api.select(*key).distinct().collect()}
    assert published and read and not published & read
    for r in api_jobs.laps_status(d).where("status = 'already_published'").collect():
        assert (r.total_laps, r.laps_found, r.missing) == (None, None, None)


def test_objects_are_not_written_to_stores_that_cannot_be_opened(spark):
    with pytest.raises(Exception, match="mounted folder"):
        export_objects(spark.createDataFrame([("k", "{}")], "object_key string, document string"), "hdfs://node/lake")
