"""Classification, current copies, paging fields, page plans and chains."""

# All rows, documents and names in this module are made up for the tests.

from pyspark.sql import functions as F

from paddock.operators import paging, responses
from paddock.plans.context import Derived

from made_up_api import api_rows, envelope, race


def _derived(spark, rows):
    return Derived(None, api_pages=api_rows(spark, rows), materialize=False)


def test_outcomes_first_that_applies(spark):
    rows = [
        {"page_id": 1, "dataset": "laps", "status": 429, "body": None},
        {"page_id": 2, "dataset": "laps", "status": None, "body": None},
        {"page_id": 3, "dataset": "laps", "status": 500, "body": "<html>500</html>"},
        {"page_id": 4, "dataset": "laps", "body": "<html><title>Maintenance</title></html>"},
        {"page_id": 5, "dataset": "laps", "body": "{}"},
        {"page_id": 6, "dataset": "laps", "body": envelope([], total="0")},
        {"page_id": 7, "dataset": "results", "body": envelope([], total="0")},
        {"page_id": 8, "dataset": "laps", "body": envelope([race(Laps=[])], total="0")},
        {"page_id": 9, "dataset": "laps", "body": '{"MRData": {"RaceTable": {"Races": []}}'},
        {"page_id": 10, "dataset": "calendar", "body": '  ' + envelope([race()]) + '\n'},
    ]
    got = {r.page_id: r.outcome for r in
           responses.classify_responses(api_rows(spark, rows)).collect()}
    assert got == {1: "rate_limited", 2: "timeout", 3: "http_error", 4: "bad_body",
                   5: "no_envelope", 6: "no_race", 7: "ok", 8: "ok", 9: "bad_body", 10: "ok"}


def test_current_copy_is_latest_success(spark):
    body_a, body_b = envelope([race()], total="1"), envelope([race(round_="1 ")], total="1")
    rows = [
        {"page_id": 1, "dataset": "results", "body": body_a},
        {"page_id": 2, "dataset": "results", "body": body_b},
        {"page_id": 3, "dataset": "results", "status": 500, "body": "<html/>"},
    ]
    cur = responses.combine_pages(_derived(spark, rows).current).collect()
    assert len(cur) == 1
    assert (cur[0].page_id, cur[0].copies, cur[0].same_body) == (2, 2, False)


def test_page_meta_defaults_and_validity(spark):
    rows = [
        {"page_id": 1, "dataset": "results", "page_offset": 30,
         "body": '{"MRData": {"RaceTable": {"Races": []}}}'},
        {"page_id": 2, "dataset": "results", "body": envelope([], total=" 15 ", limit="0")},
        {"page_id": 3, "dataset": "results", "body": envelope([], total="7.0")},
    ]
    got = {r.page_id: (r.total, r.echo_offset, r.echo_limit, r.valid)
           for r in responses.page_meta(responses.classify(api_rows(spark, rows))).collect()}
    assert got == {1: (0, 30, 100, True), 2: (15, 0, 0, False), 3: (None, 0, 100, False)}


def _plan(spark, total, limit="100"):
    rows = [{"page_id": 1, "dataset": "laps", "body": envelope([race(Laps=[])], total=total, limit=limit)}]
    d = _derived(spark, rows)
    return sorted(r.page_offset for r in d.plan.collect())


def test_page_plan_examples(spark):
    assert _plan(spark, "0") == [0]
    assert _plan(spark, "100") == [0]
    assert _plan(spark, "101") == [0, 100]
    assert _plan(spark, "250") == [0, 100, 200]
    assert _plan(spark, "70", limit="30") == [0, 30, 60]
    assert _plan(spark, None) == [0]
    assert _plan(spark, "10", limit="0") == []


def test_page_chain_ends(spark):
    def chain(pages):
        rows = [{"page_id": i + 1, "dataset": "laps", "page_offset": off,
                 "body": envelope([race(Laps=[])], total=t, offset=str(echo), limit=lim)}
                for i, (off, echo, lim, t) in enumerate(pages)]
        d = _derived(spark, rows)
        (r,) = paging.page_chain(d.current_meta).collect()
        return r.offsets, r.end, r.next_offset
    assert chain([(0, 0, "100", "250"), (100, 100, "100", "250"), (200, 200, "100", "250")]) == \
        ([0, 100, 200], "complete", None)
    assert chain([(0, 0, "100", "250")]) == ([0], "broken", 100)
    assert chain([(0, 0, "100", "250"), (100, 0, "100", "250")]) == ([0, 100], "loop", None)
    assert chain([(0, 0, "0", "250")]) == ([0], "bad_limit", None)
    assert chain([(0, 0, "30", "70"), (30, 30, "30", "70"), (60, 60, "30", "70")]) == \
        ([0, 30, 60], "complete", None)


def test_drift_found(spark):
    rows = [{"page_id": 1, "dataset": "laps", "body": envelope([race(Laps=[])], total="250")},
            {"page_id": 2, "dataset": "laps", "page_offset": 100,
             "body": envelope([race(Laps=[])], total="260", offset="100")}]
    got = paging.page_echo_drift(_derived(spark, rows).current_meta).collect()
    assert [(r.page_offset, r.first_total, r.total) for r in got] == [(100, 250, 260)]


def test_unwrap_strict_errors(spark):
    rows = [{"page_id": 1, "dataset": "calendar", "body": "{}"},
            {"page_id": 2, "dataset": "calendar", "body": '{"MRData": {}}'},
            {"page_id": 3, "dataset": "calendar", "body": '{"MRData": {"RaceTable": {"Races": null}}}'},
            {"page_id": 4, "dataset": "calendar", "body": "<html/>"},
            {"page_id": 5, "dataset": "calendar", "body": envelope([])},
            {"page_id": 6, "dataset": "calendar", "body": envelope([race("9"), race("3")])}]
    got = sorted((r.page_id, r.pos, r.round, r.error) for r in responses.unwrap_races_strict(
        responses.with_probe(api_rows(spark, rows))).collect())
    assert got == [(1, None, None, "missing MRData"), (2, None, None, "missing RaceTable"),
                   (3, None, None, "missing Races"), (4, None, None, "not json"),
                   (6, 0, "9", None), (6, 1, "3", None)]
    assert F is not None


def test_pages_know_whether_their_request_needs_them(spark):
    """The first page sets where a request starts, its step and its end; the rest is not needed."""
    pages = {"1": ("0", "2", "5", [0, 1, 2, 4, 5, 6]), "2": ("3", "2", "6", [0, 3, 4, 5, 7]), "3": ("0", "0", "5", [0, 1]),
             "4": ("0", "2", "0", [0, 2]), "5": ("0", "2", "5", [2])}
    rows = [{"page_id": 100 * int(r) + o, "dataset": "laps", "round": r, "page_offset": o,
             "body": envelope([race()], total=total, offset=start, limit=limit)}
            for r, (start, limit, total, offsets) in pages.items() for o in offsets]
    found = responses.request_pages(responses.classify(api_rows(spark, rows)))
    planned = {(r["round"], r["page_offset"]) for r in found.where("planned").collect()}
    assert planned == {("1", 0), ("1", 2), ("1", 4), ("2", 3), ("2", 5), ("4", 0)}
    assert found.count() == len(rows)
    before_moving = found._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "Scan" in before_moving and "Aggregate" not in before_moving and "Sort" not in before_moving
