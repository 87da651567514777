"""Workers that share one request budget, with a made-up API and a clock that does not wait."""

import json
import sys

import made_up_api
import pyarrow as pa
import pytest
from made_up_api import envelope, race
from pyspark import cloudpickle

from paddock.operators.keys import PAGE_KEY
from paddock.sources import shared_budget
from paddock.sources.shared_budget import Live, SharedBudget, SimulatedClock

for module in (sys.modules[__name__], made_up_api):  # executors do not have the tests
    cloudpickle.register_pickle_by_value(module)


@pytest.fixture
def requests(spark):
    rows = [("results", "s1", 2024, "c1", str(i), 0, f"u{i}") for i in range(40)]
    return spark.createDataFrame(rows, "dataset string, series_id string, season int, circuit_id string, round string, "
                                       "page_offset bigint, url string")


def answers(url):
    """Every fourth page tells its reader to wait; every tenth never answers."""
    number = int(url[1:])
    if number % 10 == 9:
        return None, None, "timeout"
    return (429, None, "too many") if number % 4 == 0 else (200, envelope([race()], total="1"), None)


def stops_at_page_20(url):
    if url == "u20":
        raise RuntimeError("stopped")
    return answers(url)


def test_all_workers_keep_one_pace_and_go_on_after_a_stop(spark, requests, tmp_path, monkeypatch):
    monkeypatch.setattr(shared_budget, "TURN", 4)
    budget = lambda api: SharedBudget(Live(api), str(tmp_path / "journal"), SimulatedClock(), attempts=2)
    with pytest.raises(Exception, match="stopped"):
        budget(stops_at_page_20).fetch(requests)
    before = {tuple(r) for r in budget(answers).answers(spark).select(*PAGE_KEY, "attempt", "page_id", "fetched_at").collect()}
    assert before

    rows = budget(answers).fetch(requests).collect()
    assert before <= {(*(r[c] for c in PAGE_KEY), r["attempt"], r["page_id"], r["fetched_at"]) for r in rows}
    asked = sorted((r["round"], r["attempt"]) for r in rows)
    assert asked == sorted((str(i), k) for i in range(40) for k in (1, 2) if k == 1 or i % 10 == 9 or i % 4 == 0)
    rows.sort(key=lambda r: r["fetched_at"])
    for one, following in zip(rows, rows[1:]):
        gap = (following["fetched_at"] - one["fetched_at"]).total_seconds()
        assert gap >= (30 if one["status"] == 429 else 2)
    assert budget(stops_at_page_20).fetch(requests).count() == len(rows)  # nothing is open any more
