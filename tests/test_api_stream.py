"""The paged API as a stream, with a made-up API of a few requests."""

import json
import os
import sys
from collections import Counter

import made_up_api
import pytest
from pyspark import cloudpickle
from paddock.streaming.api_pages import page_stream

for module in (sys.modules[__name__], made_up_api):  # executors do not have the tests
    cloudpickle.register_pickle_by_value(module)

REQUEST = "dataset string, series_id string, season int, circuit_id string, round string, url string"


def answering(log):
    """Pages of 100 records; r1 has 250 of them, r2 fails once at its second page, r3 always."""
    def ask(address):
        with open(log, "a") as out:
            out.write(address + "\n")
        with open(log) as asked:
            times = Counter(asked.read().split())[address]
        request, offset = address.split("?")[0], int(address.split("offset=")[1])
        if request == "r3" or (request == "r2" and offset == 100 and times == 1):
            return 500, None, "500 made up"
        return 200, made_up_api.envelope([made_up_api.race()], total={"r1": "250", "r2": "101"}.get(request, "5"), offset=str(offset)), None
    return ask


@pytest.fixture
def run(spark, tmp_path):
    requests = spark.createDataFrame([("results", "s1", 2024, "c1", str(i), f"r{i}?limit=100") for i in range(1, 6)], REQUEST)
    log = tmp_path / "asked"
    log.touch()

    def one_batch(handle):
        """Start the stream on its checkpoint, let it do what is open now, and stop."""
        stream = page_stream(spark, requests, answering(str(log)), str(tmp_path / "waves"), pages=3, workers=2, pause_s=0)
        query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", str(tmp_path / "checkpoint")) \
            .trigger(availableNow=True).start()
        query.awaitTermination()
    return one_batch, lambda: Counter(log.read_text().split())


def test_goes_on_where_it_stopped_and_asks_for_no_page_twice(run):
    one_batch, asked = run
    rows, failed = [], []

    def handle(batch, number):
        got = batch.collect()
        if number == 1 and not failed:
            failed.append(number)
            raise RuntimeError("stopped after the pages were fetched")
        rows.extend(got)

    for _ in range(9):
        try:
            one_batch(handle)
        except Exception as stop:
            assert "stopped after" in str(stop)
    assert failed
    assert asked() == {"r1?limit=100&offset=0": 1, "r1?limit=100&offset=100": 1, "r1?limit=100&offset=200": 1,
                       "r2?limit=100&offset=0": 1, "r2?limit=100&offset=100": 2, "r3?limit=100&offset=0": 3,
                       "r4?limit=100&offset=0": 1, "r5?limit=100&offset=0": 1}
    assert len(rows) == asked().total() == len({r["page_id"] for r in rows})
    good = sorted((r["round"], r["page_offset"], r["attempt"]) for r in rows if r["status"] == 200)
    assert good == [("1", 0, 1), ("1", 100, 1), ("1", 200, 1), ("2", 0, 1), ("2", 100, 2), ("4", 0, 1), ("5", 0, 1)]
    assert all(json.loads(r["body"])["MRData"] for r in rows if r["status"] == 200)
