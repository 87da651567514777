"""Work keys from ingest targets, and which of them still need work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import WORK_KEY
from paddock.sources.lake import PUBLISHED_KEYS_SQL

INSERT_ONLY = ("laps", "tyres")


def work_keys(targets: DataFrame) -> DataFrame:
    """One row per (dataset, series_id, season, circuit_id, session) that an
    enabled target covers, seasons inclusive; empty ranges give nothing."""
    enabled = targets.where(F.col("enabled") & (F.col("last_season") >= F.col("first_season")))
    seasons = enabled.select(
        "dataset", "series_id", "circuit_id", "session",
        F.explode(F.sequence("first_season", "last_season")).alias("season"))
    return seasons.select(*WORK_KEY).distinct()


def pending_keys(keys: DataFrame, published: DataFrame) -> DataFrame:
    """Keys of the insert-only datasets with no published object yet; a key
    published under any round counts as published."""
    pub = published.where(F.col("dataset").isin(*INSERT_ONLY)).select(
        "dataset", "series_id", "season", "circuit_id").distinct()
    return keys.where(F.col("dataset").isin(*INSERT_ONLY)).join(
        pub, ["dataset", "series_id", "season", "circuit_id"], "left_anti").select(*WORK_KEY)


# DuckDB SQL over the input tables (as views) stating what these queries return;
# the tests compare each query with it.
WORK_KEYS_SQL = """
SELECT DISTINCT t.dataset, t.series_id, s.season, t.circuit_id, t.session
FROM ingest_targets t, LATERAL (SELECT unnest(range(t.first_season, t.last_season + 1)) AS season) s
WHERE t.enabled AND t.last_season >= t.first_season
"""

PENDING_KEYS_SQL = """
WITH wk AS (""" + WORK_KEYS_SQL + """),
pub AS (""" + PUBLISHED_KEYS_SQL + """)
SELECT w.* FROM wk w
WHERE w.dataset IN ('laps', 'tyres')
  AND NOT EXISTS (SELECT 1 FROM pub p WHERE p.dataset = w.dataset AND p.series_id = w.series_id
                  AND p.season = w.season AND p.circuit_id = w.circuit_id)
"""
