"""Value conversions and the session tables' operators on hand-made rows."""

# All rows, documents and names in this module are made up for the tests.

import datetime as dt
import json

from pyspark.sql import functions as F

from paddock.functions.values import header_date_text, int_text, iso_text, micros_to_seconds, nan_to_null
from paddock.operators import sessions


def test_conversions(spark):
    df = spark.createDataFrame(
        [(62_500_000, dt.datetime(2024, 1, 1, 0, 0, 7), float("nan")),
         (1, dt.datetime(2024, 1, 1, 0, 0, 7, 100000), float("inf")),
         (None, None, None)],
        "us bigint, at timestamp_ntz, x double")
    got = df.select(micros_to_seconds(F.col("us")).alias("s"), iso_text(F.col("at")).alias("t"),
                    header_date_text(F.col("at")).alias("h"), nan_to_null(F.col("x")).alias("x")).collect()
    assert [tuple(r) for r in got] == [
        (62.5, "2024-01-01T00:00:07", "2024-01-01 00:00:07", None),
        (1e-06, "2024-01-01T00:00:07.100000", "2024-01-01 00:00:07.100000", float("inf")),
        (None, None, None, None)]


def test_int_text(spark):
    vals = ["07", " 7 ", "+7", "-3", "7.0", "7a", "", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.n for r in df.select(int_text(F.col("v"), "int").alias("n")).collect()]
    assert got == [7, 7, 7, -3, None, None, None, None, None]


def _laps(spark, rows, columns=None):
    schema = ("session_id bigint, seq bigint, Driver string, DriverNumber string, LapNumber double, "
              "Stint double, Compound string, TyreLife double, FreshTyre boolean, TrackStatus string")
    df = spark.createDataFrame(rows, schema)
    return df.select(*columns) if columns else df


def test_compounds_example(spark):
    nan = float("nan")
    rows = [(1, i, "AAA", "1", lapno, 1.0, comp, nan, True, "1")
            for i, (lapno, comp) in enumerate([(1.0, "SOFT"), (2.0, None), (nan, "WET"),
                                               (3.0, "HARD"), (4.0, "SOFT")])]
    meta = spark.createDataFrame([(1,), (2,)], "session_id bigint")
    norm = sessions.normalised_tyre_laps(_laps(spark, rows))
    got = {r.session_id: (r.compounds, r.lap_records) for r in sessions.tyre_compounds(meta, norm).collect()}
    assert got == {1: (["HARD", "SOFT"], 4), 2: ([], 0)}
    assert all(r.TyreLife is None for r in norm.collect())
    assert "TrackStatus" not in norm.columns


def test_missing_columns(spark):
    rows = [(1, 0, "AAA", "1", float("nan"), 1.0, "SOFT", 2.0, True, "1")]
    no_lap = _laps(spark, rows, ["session_id", "seq", "Driver", "Compound"])
    assert sessions.drop_unnumbered(sessions.select_available(no_lap)).count() == 1
    assert sessions.select_available(_laps(spark, rows, ["session_id", "seq", "TrackStatus"])) is None


def test_preview_takes_first_ten_by_seq(spark):
    rows = [(1, 20 - i, "AAA", "1", float(i), 1.0, "SOFT", 1.0, True, "1") for i in range(15)]
    got = sessions.tyre_preview(sessions.normalised_tyre_laps(_laps(spark, rows))).collect()
    assert [(r.rank, r.seq) for r in sorted(got, key=lambda r: r.rank)] == [(k + 1, 6 + k) for k in range(10)]


def test_header_keeps_text(spark):
    meta = spark.createDataFrame(
        [(1, "s", 2024, 3, "c1", "R", "Made-up GP", "Autódromo", "Race", "Made-up GP", "São Paulo",
          dt.datetime(2024, 3, 2))] * 2,
        "session_id bigint, series_id string, season int, round int, circuit_id string, session string, "
        "grand_prix string, circuit string, session_name string, event_name string, location string, "
        "event_date timestamp_ntz")
    (h,) = sessions.session_header(meta).collect()
    assert (h.location, h.event_date) == ("São Paulo", "2024-03-02 00:00:00")
    text = sessions.session_header(meta).select(F.to_json(F.struct("location")).alias("j")).first().j
    assert json.loads(text) == {"location": "São Paulo"} and "São" in text
