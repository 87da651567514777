"""The paged API as a table, with a made-up API of a few requests."""

import sys

import made_up_api
from pyspark import cloudpickle

from paddock.sources.api_table import api_table

for module in (sys.modules[__name__], made_up_api):  # executors do not have the tests
    cloudpickle.register_pickle_by_value(module)

REQUEST = "dataset string, series_id string, season int, circuit_id string, round string, url string"


def answering(log):
    """2023 has 150 records on two pages, 2024 has 5, 2025 always fails."""
    def ask(address):
        with open(log, "a") as out:
            out.write(address + "\n")
        season, offset = address.split("?")[0], address.split("offset=")[1]
        if season == "2025":
            return 500, None, "500 made up"
        return 200, made_up_api.envelope([made_up_api.race()], total={"2023": "150"}.get(season, "5"), offset=offset), None
    return ask


def test_filters_reduce_the_requests_made(spark, tmp_path):
    requests = spark.createDataFrame([("results", "s1", y, None, "1", f"{y}?limit=100") for y in (2023, 2024, 2025)], REQUEST)
    log = tmp_path / "asked"

    def pages(condition):
        log.write_text("")
        table = api_table(spark, requests, answering(str(log)), workers=2, pause_s=0, attempts=2)
        rows = table.where(condition).collect()
        assert len(rows) == len({r["page_id"] for r in rows})
        return sorted((r["season"], r["page_offset"], r["attempt"], r["status"]) for r in rows), len(log.read_text().split())

    first, second, failed = [(2023, 0, 1, 200), (2023, 100, 1, 200)], [(2024, 0, 1, 200)], [(2025, 0, 1, 500), (2025, 0, 2, 500)]
    assert pages("true") == (first + second + failed, 5)
    assert pages("season = 2023") == (first, 2)
    assert pages("season in (2024, 2025) and status = 200") == (second, 3)
    assert pages("season = 1999") == ([], 0)
    assert pages("circuit_id = 'c1'") == ([], 0)
