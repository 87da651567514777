"""Raw landing of fetched pages, replacing per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sinks.lake import land, read_or_empty

CALENDAR_LANDED = "series_id string, season int, page_offset bigint, page_id bigint, body string"


def land_calendar_pages(pages: DataFrame, path: str) -> None:
    """Replace, per (series_id, season) in ``pages``, the pages landed there."""
    land(pages, path, ["series_id", "season"])


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string
    return read_or_empty(spark, path, _parse_datatype_string(schema))


