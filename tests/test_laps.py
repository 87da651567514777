"""Lap merge, lap numbers, race length and completeness on hand-made pages."""

# All rows, documents and names in this module are made up for the tests.

from paddock.plans.context import Derived

from made_up_api import api_rows, envelope, race


def timing(d):
    return {"driverId": d, "position": "1", "time": "1:31.447"}


def lap(number, *drivers, timings=True):
    out = {"number": number}
    if timings:
        out["Timings"] = [timing(d) for d in drivers]
    return out


def derived_for(spark, lap_pages, laps_values, total_timings=None):
    """Lap pages [(offset, [laps])] with a results page whose laps are given."""
    results = [{"driverId": f"d{i}", "laps": v} if v is not None else {"driverId": f"d{i}"}
               for i, v in enumerate(laps_values)]
    rows = [{"page_id": 1, "dataset": "results", "body": envelope([race(Results=results)], total=str(len(results)))}]
    n = total_timings if total_timings is not None else 100 * len(lap_pages)
    for i, (off, laps) in enumerate(lap_pages):
        rows.append({"page_id": 10 + i, "dataset": "laps", "page_offset": off,
                     "body": envelope([race(Laps=laps)], total=str(n), offset=str(off))})
    return Derived(None, api_pages=api_rows(spark, rows), materialize=False)


def merged(d):
    return {r.number: [t.driverId for t in r.Timings] for r in d.merged_laps.collect()}


def test_split_lap_is_joined_in_page_order(spark):
    d = derived_for(spark, [(0, [lap("1", "a", "b"), lap("2", "a")]),
                            (100, [lap("2", "b"), lap("3", "a")])], ["3"], total_timings=200)
    assert merged(d) == {"1": ["a", "b"], "2": ["a", "b"], "3": ["a"]}
    (c,) = d.lap_completeness.collect()
    assert (c.total, c.n_found, c.n_missing, c.status) == (3, 3, 0, "complete")


def test_lap_numbers_are_numeric(spark):
    d = derived_for(spark, [(0, [lap("10", "a"), lap("02", "b"), lap("2", "c"), {"Timings": []}])],
                    ["10"])
    assert merged(d) == {"2": ["b", "c"], "10": ["a"]}
    (doc,) = d.laps_document.collect() or [None]
    assert doc is None or [x.number for x in doc.Laps] == ["2", "10"]


def test_numeric_maximum_of_laps(spark):
    d = derived_for(spark, [(0, [])], ["9", "10", None])
    (e,) = d.expected_laps.collect()
    assert (e.total, e.status) == (10, "ok")
    d = derived_for(spark, [(0, [])], ["9", "x"])
    (e,) = d.expected_laps.collect()
    assert (e.total, e.status) == (None, "bad_laps")


def test_gap_extra_and_empty(spark):
    d = derived_for(spark, [(0, [lap("1", "a"), lap("3", "a"), lap("4", "a")])], ["3"])
    (c,) = d.lap_completeness.collect()
    assert (c.status, c.n_missing) == ("missing", 1)
    assert [r.lap_number for r in d.missing_laps.collect()] == [2]
    d = derived_for(spark, [(0, [lap("1", "a"), lap("2", "a"), lap("3", "a")])], ["2"])
    assert d.lap_completeness.collect()[0].status == "count_mismatch"
    d = derived_for(spark, [(0, [lap("1", timings=False)])], ["1"])
    assert d.lap_completeness.collect()[0].status == "complete"
    assert merged(d) == {"1": []}
    d = derived_for(spark, [(0, [])], ["0"])
    assert d.lap_completeness.collect()[0].status == "complete"


def test_bad_lap_number_blocks_request(spark):
    d = derived_for(spark, [(0, [lap("1", "a"), lap("7a", "b")])], ["1"])
    assert d.lap_completeness.collect() == []
    assert {r.ok for r in d.lap_numbers.collect()} == {True, False}


def test_repeated_page_counts_once(spark):
    rows = [{"page_id": 1, "dataset": "results", "body": envelope([race(Results=[{"laps": "1"}])], total="1")},
            {"page_id": 2, "dataset": "laps", "body": envelope([race(Laps=[lap("1", "a")])], total="1")},
            {"page_id": 3, "dataset": "laps", "body": envelope([race(Laps=[lap("1", "a")])], total="1")}]
    d = Derived(None, api_pages=api_rows(spark, rows), materialize=False)
    assert merged(d) == {"1": ["a"]}


def test_header_field_missing(spark):
    r = race(Laps=[lap("1", "a")])
    del r["time"]
    rows = [{"page_id": 1, "dataset": "results", "body": envelope([race(Results=[{"laps": "1"}])], total="1")},
            {"page_id": 2, "dataset": "laps", "body": envelope([r], total="1")}]
    d = Derived(None, api_pages=api_rows(spark, rows), materialize=False)
    (h,) = d.race_header.collect()
    assert (h.ok, h.missing_field) == (False, "time")
    assert d.laps_document.collect() == []
