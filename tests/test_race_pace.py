"""Gaps, pit stops, standings and strengths, against plain loops over made-up races."""

import random
from decimal import Decimal
from math import log
from statistics import median

from paddock import schemas
from paddock.operators.race_pace import pit_loss, race_gaps
from paddock.operators.standings import driver_strength, season_standings

RACE = ("s1", 2024, "c1", "1")
STOPS = "series_id string, season int, circuit_id string, round string, driver_id string, lap string"
RESULTS = ("series_id string, season int, circuit_id string, round string, driver_id string, position string, points string")


def merged(spark, laps, race=RACE):
    """laps: {number: [(driver, time), ...]}"""
    timing = schemas.TIMING.simpleString()
    rows = [(*race, n, [(d, None, t) for d, t in timings]) for n, timings in laps.items()]
    return spark.createDataFrame(rows, "series_id string, season int, circuit_id string, round string, lap_number int, "
                                       f"Timings array<{timing}>")


def test_gaps_share_places_and_end_with_the_first_unreadable_lap(spark):
    laps = {1: [("a", "1:30.000"), ("b", "1:31.5009"), ("c", "91.5"), ("d", "1:35"), ("e", "x"), (None, "1:00")],
            2: [("a", "1:30.0"), ("b", "1:28.5"), ("c", "1:30"), ("c", "1:30"), ("d", None), ("e", "1:30")],
            3: [("a", "1:30.0"), ("b", "1:31"), ("c", "1:30"), ("d", "1:30")]}
    rows = race_gaps(merged(spark, laps)).collect()
    assert sorted((r["lap"], r["driver_id"], r["elapsed_ms"], r["place"], r["gap_ms"], r["interval_ms"]) for r in rows) == [
        (1, "a", 90000, 1, 0, None), (1, "b", 91500, 2, 1500, 1500), (1, "c", 91500, 2, 1500, 1500), (1, "d", 95000, 4, 5000, 3500),
        (2, "a", 180000, 1, 0, None), (2, "b", 180000, 1, 0, None), (3, "a", 270000, 1, 0, None), (3, "b", 271000, 2, 1000, 1000)]


def test_pit_loss_equals_a_plain_count(spark):
    rng = random.Random(3)
    times = {d: {n: rng.randint(88000, 93000) for n in range(1, 21)} for d in "abcd"}
    pits = {("a", 1), ("a", 5), ("a", 12), ("a", 13), ("b", 7), ("b", 20), ("c", 9), ("d", 4), ("d", 10)}
    unreadable = {("c", 10), ("d", 3)}
    laps = {n: [(d, "?" if (d, n) in unreadable else f"{times[d][n] // 1000}.{times[d][n] % 1000:03}") for d in "abcd"] for n in range(1, 21)}
    losses = []
    for d in "abcd":
        usable = {n for n in range(2, 21) if (d, n) not in unreadable}
        normal = median(times[d][n] for n in usable if not {(d, n), (d, n - 1)} & pits)
        losses += [times[d][n] + times[d][n + 1] - 2 * normal for n in usable if (d, n) in pits and n + 1 in usable and (d, n + 1) not in pits]
    stops = spark.createDataFrame([(*RACE, d, f" 0{n}") for d, n in pits] + [(*RACE, "a", "5"), (*RACE, None, "6"), (*RACE, "a", "x")], STOPS)
    assert [tuple(r) for r in pit_loss(merged(spark, laps), stops).collect()] == [("c1", len(losses), median(losses))]


def test_pit_marks_are_not_sent_whole_to_every_task(spark):
    stops = spark.createDataFrame([(*RACE, "a", "5")], STOPS)
    plan = pit_loss(merged(spark, {5: [("a", "1:30")]}), stops)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_standings_keep_absent_drivers_and_count_missing_rounds(spark):
    rows = [("1", "a", "1", "25"), ("1", "b", "2", " 18.5 "), ("1", None, "3", "15"), ("03", "b", "1", "25"), ("3", "b", "2", "26"),
            ("3", "c", "4", "1e3"), ("x", "a", "1", "25"), ("10", "a", "1", "8.5"), ("10", "c", "x", "1234567")]
    table = spark.createDataFrame([("s1", 2024, "c1", r, d, p, n) for r, d, p, n in rows], RESULTS)
    found = season_standings(table).collect()
    assert sorted((r["round"], r["standing"], r["driver_id"], r["points"], r["wins"], r["rounds"]) for r in found) == [
        (1, 1, "a", Decimal("25.00"), 1, 1), (1, 2, "b", Decimal("18.50"), 0, 1),
        (3, 1, "b", Decimal("44.50"), 1, 2), (3, 2, "a", Decimal("25.00"), 1, 2), (3, 3, "c", Decimal("0.00"), 0, 2),
        (10, 1, "b", Decimal("44.50"), 1, 3), (10, 2, "a", Decimal("33.50"), 2, 3), (10, 3, "c", Decimal("0.00"), 0, 3)]


def test_strengths_solve_their_equations(spark):
    rng, rows = random.Random(5), [("s1", 2020, "c", "99", "alone", "1", None), ("s1", 2020, "c", "1", None, "1", None), ("s1", 2020, "c", "1", "x", "-", None)]
    for n in range(40):
        field = rng.sample("abcdefgh", 5)
        rows += [("s1", 2020 + n % 3, "c", str(n), d, str(min(i, 3)), None) for i, d in enumerate(sorted(field, key=lambda d: ord(d) + rng.random() * 5))]
    found = {r["driver_id"]: r for r in driver_strength(spark.createDataFrame(rows, RESULTS)).collect()}
    assert (found["alone"]["races"], found["alone"]["wins"], found["alone"]["strength"]) == (1, 0, 1.0) and "x" not in found
    p = {d: r["strength"] for d, r in found.items()}
    rest = {d: found[d]["wins"] - log(p[d]) for d in p}
    losses = dict.fromkeys(p, 0)
    races = {}
    for _, season, _, n, d, place, _ in rows[3:]:
        races.setdefault((season, n), []).append((int(place), d))
    for field in races.values():
        for place, d in field:
            for other, e in field:
                if place != other:
                    rest[d] -= p[d] / (p[d] + p[e])
                    losses[d] += other < place
    assert max(map(abs, rest.values())) < 1e-8
    assert losses == {d: r["losses"] for d, r in found.items()}
    assert abs(sum(map(log, p.values()))) < 1e-9
