"""Exported session tables: headers, weather samples and per-lap tyre use.

Sessions are keyed by ``session_id``; their metadata may be exported twice
(identical rows), so it is deduplicated before use. Samples and laps keep
their export order in ``seq``, which orders the records of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from paddock.functions.values import (header_date_text, iso_text, micros_to_seconds,
                                      nan_to_null, normalise)

HEADER_COLUMNS = ["session_id", "series_id", "season", "round", "circuit_id", "session",
                  "grand_prix", "circuit", "session_name", "event_name", "location",
                  "event_date"]

# The per-lap tyre columns a tyre document keeps, in this order.
TYRE_COLUMNS = ["Driver", "DriverNumber", "LapNumber", "Stint", "Compound", "TyreLife",
                "FreshTyre"]

WEATHER_COLUMNS = ["seq", "session_time_s", "sampled_at", "air_temp", "track_temp",
                   "humidity", "pressure", "rainfall", "wind_direction", "wind_speed", "note"]


def sessions(meta: DataFrame) -> DataFrame:
    """One row per session_id (copies of a session's metadata are identical)."""
    return meta.dropDuplicates(["session_id"])


def session_header(meta: DataFrame) -> DataFrame:
    return sessions(meta).select(
        *HEADER_COLUMNS[:-1], header_date_text(F.col("event_date")).alias("event_date"))


def event_date_text(meta: DataFrame) -> DataFrame:
    return sessions(meta).select("session_id",
                                 header_date_text(F.col("event_date")).alias("event_date"))


def session_location_mismatch(meta: DataFrame, circuits: DataFrame) -> DataFrame:
    """Sessions whose returned location or event name is not the one asked for."""
    c = circuits.select("circuit_id", "locality")
    j = meta.dropDuplicates().join(c, "circuit_id", "left")
    loc_ok = F.col("location").eqNullSafe(F.col("locality"))
    event_ok = F.col("event_name").eqNullSafe(F.col("grand_prix"))
    return j.select("session_id", "circuit_id", "location", "locality", "event_name",
                    "grand_prix", loc_ok.alias("location_ok"), event_ok.alias("event_ok")
                    ).where(~F.col("location_ok") | ~F.col("event_ok"))


# --- weather -----------------------------------------------------------------------

def nan_to_null_temps(samples: DataFrame) -> DataFrame:
    return samples.select("session_id", "seq", nan_to_null(F.col("air_temp")).alias("air_temp"),
                          nan_to_null(F.col("track_temp")).alias("track_temp"))


def total_seconds(samples: DataFrame) -> DataFrame:
    return samples.select("session_id", "seq",
                          micros_to_seconds(F.col("session_time_us")).alias("session_time_s"))


def iso_sample_times(samples: DataFrame) -> DataFrame:
    return samples.select("session_id", "seq", iso_text(F.col("sampled_at")).alias("sampled_at"))


def normalised_weather(samples: DataFrame) -> DataFrame:
    """Every sample with each column converted by type."""
    body = samples.drop("season", "circuit_id", "session")
    out = normalise(body, keep=("session_id", "seq"), micros={"session_time_us": "session_time_s"})
    return out.select("session_id", *WEATHER_COLUMNS)


def empty_weather_sessions(meta: DataFrame, samples: DataFrame) -> DataFrame:
    return sessions(meta).join(samples.select("session_id"), "session_id", "left_anti").select(
        "session_id", "series_id", "season", "round", "circuit_id", "session")


# --- tyres ---------------------------------------------------------------------------

def select_available(laps: DataFrame, key: tuple[str, ...] = ("session_id", "seq")) -> DataFrame | None:
    """Key columns and those tyre columns the input has, in fixed order.

    Returns None when the input has none of them: such an input is skipped.
    """
    present = [c for c in TYRE_COLUMNS if c in laps.columns]
    if not present:
        return None
    return laps.select(*key, *present)


def drop_unnumbered(rows: DataFrame) -> DataFrame:
    """Rows with a lap number (null and NaN are missing); no-op without the column."""
    if "LapNumber" not in rows.columns:
        return rows
    return rows.where(nan_to_null(F.col("LapNumber")).isNotNull())


def nan_doubles_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(nan_to_null(c).alias(f.name)
                    if isinstance(f.dataType, (DoubleType, FloatType)) else c)
    return df.select(*cols)


def normalised_tyre_laps(laps: DataFrame) -> DataFrame | None:
    rows = select_available(laps)
    if rows is None:
        return None
    return nan_doubles_to_null(drop_unnumbered(rows))



def tyre_compounds(meta: DataFrame, normalised: DataFrame | None) -> DataFrame:
    """Per session: sorted distinct compounds of numbered laps, and their count."""
    ids = sessions(meta).select("session_id")
    if normalised is None:
        return ids.select("session_id", F.array().cast("array<string>").alias("compounds"),
                          F.lit(0).alias("lap_records"))
    compound = F.col("Compound") if "Compound" in normalised.columns else F.lit(None).cast("string")
    agg = normalised.groupBy("session_id").agg(
        F.sort_array(F.collect_set(compound)).alias("compounds"),
        F.count(F.lit(1)).alias("lap_records"))
    return ids.join(agg, "session_id", "left").select(
        "session_id", F.coalesce("compounds", F.array().cast("array<string>")).alias("compounds"),
        F.coalesce("lap_records", F.lit(0)).cast("int").alias("lap_records"))


def tyre_row_counts(meta: DataFrame, laps: DataFrame) -> DataFrame:
    rows = select_available(laps)
    ids = sessions(meta).select("session_id")
    if rows is None:
        return ids.select("session_id", *[F.lit(0).cast("bigint").alias(c)
                                          for c in ("rows_in", "rows_kept", "rows_dropped")])
    kept = (nan_to_null(F.col("LapNumber")).isNotNull() if "LapNumber" in rows.columns
            else F.lit(True))
    agg = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("rows_in"),
                                         F.count(F.when(kept, 1)).alias("rows_kept"))
    j = ids.join(agg, "session_id", "left")
    rin = F.coalesce("rows_in", F.lit(0)).cast("bigint")
    rkept = F.coalesce("rows_kept", F.lit(0)).cast("bigint")
    return j.select("session_id", rin.alias("rows_in"), rkept.alias("rows_kept"),
                    (rin - rkept).alias("rows_dropped"))


def tyre_preview(normalised: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` records of each session in export order, ranked.

    ``row_number`` with a rank filter is planned as a window group limit,
    which keeps only the top ``n`` per session before and after the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("session_id").orderBy("seq")
    ranked = normalised.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    rest = [c for c in normalised.columns if c not in ("session_id", "seq")]
    return ranked.select("session_id", F.col("rank").cast("int").alias("rank"), "seq", *rest)


# DuckDB SQL over the input tables (as views) stating what these queries return;
# the tests compare each query with it.
def _text_sql(col: str, sep: str) -> str:
    base = f"strftime({col}, '%Y-%m-%d{sep}%H:%M:%S')"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN strftime({col}, '%f') = '000000' THEN {base} "
            f"ELSE {base} || '.' || strftime({col}, '%f') END")


EVENT_DATE_TEXT_SQL = ("SELECT DISTINCT session_id, " + _text_sql("event_date", " ")
                       + " AS event_date FROM session_meta")

SESSION_HEADER_SQL = """
SELECT DISTINCT session_id, series_id, season, round, circuit_id, session, grand_prix, circuit,
       session_name, event_name, location, """ + _text_sql("event_date", " ") + """ AS event_date
FROM session_meta
"""

SESSION_LOCATION_MISMATCH_SQL = """
SELECT * FROM (
  SELECT m.session_id, m.circuit_id, m.location, c.locality, m.event_name, m.grand_prix,
         m.location IS NOT DISTINCT FROM c.locality AS location_ok,
         m.event_name IS NOT DISTINCT FROM m.grand_prix AS event_ok
  FROM (SELECT DISTINCT * FROM session_meta) m LEFT JOIN circuits c USING (circuit_id))
WHERE NOT location_ok OR NOT event_ok
"""

NAN_TO_NULL_SQL = """
SELECT session_id, seq,
       CASE WHEN isnan(air_temp) THEN NULL ELSE air_temp END AS air_temp,
       CASE WHEN isnan(track_temp) THEN NULL ELSE track_temp END AS track_temp
FROM weather_samples
"""

TOTAL_SECONDS_SQL = """
SELECT session_id, seq, session_time_us / 1000000.0::DOUBLE AS session_time_s FROM weather_samples
"""

ISO_TEXT_SQL = ("SELECT session_id, seq, " + _text_sql("sampled_at", "T")
                + " AS sampled_at FROM weather_samples")


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


NORMALISED_WEATHER_SQL = """
SELECT session_id, seq, session_time_us / 1000000.0::DOUBLE AS session_time_s,
       """ + _text_sql("sampled_at", "T") + """ AS sampled_at,
       """ + ", ".join(_nan(c) for c in ("air_temp", "track_temp", "humidity", "pressure")) + """,
       rainfall, wind_direction, """ + _nan("wind_speed") + """, note
FROM weather_samples
"""

EMPTY_WEATHER_SESSIONS_SQL = """
SELECT DISTINCT session_id, series_id, season, round, circuit_id, session FROM session_meta m
WHERE NOT EXISTS (SELECT 1 FROM weather_samples w WHERE w.session_id = m.session_id)
"""

SELECT_AVAILABLE_SQL = """
SELECT session_id, seq, Driver, DriverNumber, LapNumber, Stint, Compound, TyreLife, FreshTyre
FROM session_laps
"""

# DuckDB's scan may keep NaN rows under an isnan() filter, so NaN is tested as text.
DROP_UNNUMBERED_SQL = ("SELECT * FROM (" + SELECT_AVAILABLE_SQL
                       + ") WHERE LapNumber IS NOT NULL AND lower(LapNumber::VARCHAR) NOT LIKE '%nan'")

NORMALISED_TYRE_LAPS_SQL = """
SELECT session_id, seq, Driver, DriverNumber, LapNumber, """ + _nan("Stint") + """, Compound,
       """ + _nan("TyreLife") + """, FreshTyre
FROM (""" + DROP_UNNUMBERED_SQL + ")"

TYRE_COMPOUNDS_SQL = """
WITH n AS (""" + NORMALISED_TYRE_LAPS_SQL + """),
agg AS (SELECT session_id, list_sort(list_distinct(list(Compound) FILTER (WHERE Compound IS NOT NULL))) AS compounds,
               count(*)::INT AS lap_records FROM n GROUP BY session_id)
SELECT s.session_id, coalesce(a.compounds, []::VARCHAR[]) AS compounds,
       coalesce(a.lap_records, 0)::INT AS lap_records
FROM (SELECT DISTINCT session_id FROM session_meta) s LEFT JOIN agg a USING (session_id)
"""

TYRE_ROW_COUNTS_SQL = """
WITH agg AS (SELECT session_id, count(*) AS rows_in,
                    count(*) FILTER (WHERE LapNumber IS NOT NULL AND NOT isnan(LapNumber)) AS rows_kept
             FROM session_laps GROUP BY session_id)
SELECT s.session_id, coalesce(rows_in, 0)::BIGINT AS rows_in, coalesce(rows_kept, 0)::BIGINT AS rows_kept,
       (coalesce(rows_in, 0) - coalesce(rows_kept, 0))::BIGINT AS rows_dropped
FROM (SELECT DISTINCT session_id FROM session_meta) s LEFT JOIN agg USING (session_id)
"""

TYRE_PREVIEW_SQL = """
SELECT session_id, rank::INT AS rank, seq, Driver, DriverNumber, LapNumber, Stint, Compound,
       TyreLife, FreshTyre
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rank
      FROM (""" + NORMALISED_TYRE_LAPS_SQL + """))
WHERE rank <= 10
"""
