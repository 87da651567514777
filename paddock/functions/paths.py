"""Request URLs and lake object keys built from key columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API path segment of each paged dataset.
ENDPOINTS = {"results": "results", "pit_stops": "pitstops", "laps": "laps"}

# The per-key datasets published under their race key.
RACE_DATASETS = ("results", "pit_stops", "laps", "weather", "tyres")


def endpoint(dataset: Column) -> Column:
    expr = None
    for name, segment in ENDPOINTS.items():
        expr = (F.when(dataset == name, F.lit(segment)) if expr is None
                else expr.when(dataset == name, F.lit(segment)))
    return expr


def request_url(base: str, dataset: Column, series_id: Column, season: Column,
                round_: Column, limit: Column | int = 100,
                offset: Column | int = 0) -> Column:
    """``{base}/{series}/{season}/races/`` for calendars, else
    ``{base}/{series}/{season}/{round}/{endpoint}/``, then limit and offset."""
    limit = F.lit(limit) if isinstance(limit, int) else limit
    offset = F.lit(offset) if isinstance(offset, int) else offset
    season_text = season.cast("string")
    path = F.when(dataset == "calendar",
                  F.concat_ws("/", series_id, season_text, F.lit("races"))
                  ).otherwise(F.concat_ws("/", series_id, season_text, round_, endpoint(dataset)))
    return F.concat(F.lit(base.rstrip("/") + "/"), path, F.lit("/?limit="),
                    limit.cast("string"), F.lit("&offset="), offset.cast("string"))


def object_key(dataset: Column, series_id: Column, season: Column,
               circuit_id: Column, round_: Column,
               page_offset: Column | None = None) -> Column:
    """``bronze/calendar/{series}/{season}/calendar.json`` or
    ``bronze/{dataset}/{series}/{season}/{circuit}/{round}/{dataset}.json``.

    With ``page_offset``, a page at offset k > 0 adds ``_k`` before ``.json``.
    Any null part gives a null key.
    """
    season_text = season.cast("string")
    suffix = F.lit("")
    if page_offset is not None:
        suffix = F.when(page_offset > 0, F.concat(F.lit("_"), page_offset.cast("string"))
                        ).otherwise(F.lit(""))
    calendar = F.concat(F.lit("bronze/calendar/"), series_id, F.lit("/"), season_text,
                        F.lit("/calendar"), suffix, F.lit(".json"))
    race = F.concat(F.lit("bronze/"), dataset, F.lit("/"), series_id, F.lit("/"),
                    season_text, F.lit("/"), circuit_id, F.lit("/"), round_,
                    F.lit("/"), dataset, suffix, F.lit(".json"))
    return F.when(dataset == "calendar", calendar).otherwise(race)
