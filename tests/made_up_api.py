"""API documents and fetched rows for the tests. All races, drivers and places in them are made up."""

import json
from datetime import datetime, timedelta, timezone

from paddock import schemas

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def envelope(races, total=None, offset="0", limit="100", **extra):
    mr = {"limit": limit, "offset": offset, "RaceTable": {"Races": races}}
    if total is not None:
        mr["total"] = total
    mr.update(extra)
    return json.dumps({"MRData": mr}, ensure_ascii=False)


def race(round_="1", circuit="c1", **children):
    r = {"season": "2024", "round": round_, "raceName": "Made-up Grand Prix",
         "Circuit": {"circuitId": circuit, "url": "u", "circuitName": "n",
                     "Location": {"lat": "1", "long": "2", "locality": "São Paulo", "country": "X"}},
         "date": "2024-03-01", "time": "12:00:00Z"}
    r.update(children)
    return r


def api_rows(spark, rows):
    """rows: dicts with page_id, dataset, body and optional key fields."""
    full = []
    for r in rows:
        full.append((r["page_id"], r.get("run_id", 1), r["dataset"], r.get("series_id", "s1"),
                     r.get("season", 2024), r.get("circuit_id", "c1" if r["dataset"] != "calendar" else None),
                     r.get("round", "1" if r["dataset"] != "calendar" else None),
                     r.get("page_offset", 0), r.get("attempt", 1), r.get("status", 200),
                     r.get("body"), r.get("error"), r.get("fetched_at", T0 + timedelta(seconds=r["page_id"]))))
    return spark.createDataFrame(full, schemas.API_PAGES)
