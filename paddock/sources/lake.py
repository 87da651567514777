"""What the lake already holds, from a listing of its objects.

A listing has one row per object with its dataset and key columns. An
object counts as published only when its path is exactly the published form
for its own key columns, so staging files, ``_tmp_`` leftovers and objects
filed under another key are not mistaken for published documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.paths import RACE_DATASETS, object_key

STAGING = "laps_staging"
STAGE_KEY = ["series_id", "season", "circuit_id", "round"]


def published_form(listing: DataFrame) -> F.Column:
    d = F.col("dataset")
    expected = object_key(d, F.col("series_id"), F.col("season"), F.col("circuit_id"), F.col("round"))
    calendar_ok = (d == "calendar") & F.col("circuit_id").isNull() & F.col("round").isNull()
    race_ok = d.isin(*RACE_DATASETS)
    return F.coalesce((calendar_ok | race_ok) & (F.col("object_key") == expected), F.lit(False))


def published_keys(listing: DataFrame) -> DataFrame:
    """Listing rows whose path is the published form of their own key."""
    return listing.where(published_form(listing)).select(
        "object_key", "dataset", "series_id", "season", "circuit_id", "round",
        "size_bytes", "modified_at")


def staging_objects(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("dataset") == STAGING)


def published_laps_keys(published: DataFrame) -> DataFrame:
    return published.where(F.col("dataset") == "laps").select(*STAGE_KEY).distinct()


def staged_keys(listing: DataFrame, published: DataFrame) -> DataFrame:
    """Laps keys with staged progress: files, bytes, latest change, published."""
    agg = staging_objects(listing).groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max("modified_at").alias("last_modified"))
    pub = published_laps_keys(published).withColumn("published", F.lit(True))
    return agg.join(pub, STAGE_KEY, "left").select(
        *STAGE_KEY, "files", "bytes", "last_modified",
        F.coalesce(F.col("published"), F.lit(False)).alias("published"))


def stale_staging_keys(listing: DataFrame, published: DataFrame) -> DataFrame:
    """Staging objects whose laps key is already published."""
    return staging_objects(listing).join(published_laps_keys(published), STAGE_KEY, "left_semi").select(
        "object_key", *STAGE_KEY, "size_bytes")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object paths under ``root`` with size and modification time.

    A missing root is an empty lake; any other listing failure is raised, so
    a lake that cannot be read is never taken for an empty one.
    """
    empty = spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root).select("path", "length", "modificationTime"))
        files.limit(1).count()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty
        raise
    return files


def listing(spark: SparkSession, root: str) -> DataFrame:
    """The objects under ``{root}/bronze`` as a lake listing, keys read from their paths."""
    key = F.regexp_extract("path", r"/(bronze/[^/]+/.*)$", 1)
    part = F.split("object_key", "/")
    race = F.size(part) == 7
    return list_objects(spark, f"{root.rstrip('/')}/bronze").select(
        key.alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    ).select("object_key", F.get(part, 1).alias("dataset"), F.get(part, 2).alias("series_id"),
             F.get(part, 3).try_cast("int").alias("season"), F.when(race, F.get(part, 4)).alias("circuit_id"),
             F.when(race, F.get(part, 5)).alias("round"), "size_bytes", "modified_at")


# DuckDB SQL over the input tables (as views) stating what these queries return;
# the tests compare each query with it.
PUBLISHED_KEYS_SQL = """
SELECT object_key, dataset, series_id, season, circuit_id, round, size_bytes, modified_at
FROM lake_listing
WHERE (dataset = 'calendar' AND circuit_id IS NULL AND round IS NULL
       AND object_key = 'bronze/calendar/' || series_id || '/' || CAST(season AS VARCHAR) || '/calendar.json')
   OR (dataset IN ('results', 'pit_stops', 'laps', 'weather', 'tyres')
       AND object_key = 'bronze/' || dataset || '/' || series_id || '/' || CAST(season AS VARCHAR)
                        || '/' || circuit_id || '/' || round || '/' || dataset || '.json')
"""

STAGED_KEYS_SQL = """
WITH pub AS (""" + PUBLISHED_KEYS_SQL + """),
st AS (SELECT series_id, season, circuit_id, round, count(*) AS files,
              sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS last_modified
       FROM lake_listing WHERE dataset = 'laps_staging' GROUP BY ALL)
SELECT st.*, EXISTS (SELECT 1 FROM pub p WHERE p.dataset = 'laps' AND p.series_id = st.series_id
                     AND p.season = st.season AND p.circuit_id = st.circuit_id
                     AND p.round = st.round) AS published
FROM st
"""

STALE_STAGING_KEYS_SQL = """
WITH pub AS (""" + PUBLISHED_KEYS_SQL + """)
SELECT s.object_key, s.series_id, s.season, s.circuit_id, s.round, s.size_bytes
FROM lake_listing s
WHERE s.dataset = 'laps_staging'
  AND EXISTS (SELECT 1 FROM pub p WHERE p.dataset = 'laps' AND p.series_id = s.series_id
              AND p.season = s.season AND p.circuit_id = s.circuit_id AND p.round = s.round)
"""
