"""Key column lists and null-safe joins on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

REQUEST_KEY = ["dataset", "series_id", "season", "circuit_id", "round"]
PAGE_KEY = REQUEST_KEY + ["page_offset"]
RACE_KEY = ["series_id", "season", "circuit_id", "round"]
SEASON_KEY = ["series_id", "season"]
WORK_KEY = ["dataset", "series_id", "season", "circuit_id", "session"]
TARGET_KEY = ["series_id", "season", "circuit_id"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of the keys.

    Spark plans ``<=>`` conditions as ordinary equi-join keys (hash or
    sort-merge), so this costs the same as an equality join.
    """
    r = right
    renamed = {}
    for k in keys:
        alias = f"__r_{k}"
        r = r.withColumnRenamed(k, alias)
        renamed[k] = alias
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())
