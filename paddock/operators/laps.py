"""Lap pages: fragments, lap numbers, expected length, completeness, merge.

A lap request is ``(series_id, season, circuit_id, round)`` of dataset
``laps``. Its pages are the current copies at the offsets of its page plan.
The server pages lap timings, so one lap can be split over two pages; the
merge groups fragments by (request, lap number) and concatenates their
timings in served order (page offset, fragment position, timing position).

Completeness needs the race length, which comes from the results pages: the
numeric maximum of the drivers' completed laps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.documents import to_document
from paddock.functions.values import int_text
from paddock.operators.documents import first_race_of
from paddock.operators.keys import PAGE_KEY, RACE_KEY, join_null_safe

_BLOCK = 4096


def empty_timings():
    return F.array().cast(f"array<{schemas.TIMING.simpleString()}>")


def empty_laps():
    return F.array().cast(schemas.LAPS_DOCUMENT_LAPS.simpleString())


def laps_requests(api: DataFrame) -> DataFrame:
    """Every lap request that has fetched rows, whatever their outcome."""
    return api.where(F.col("dataset") == "laps").select(*RACE_KEY).distinct()


def fragments(laps_docs: DataFrame) -> DataFrame:
    """One row per element of ``Races[0].Laps`` with page offset and position,
    keeping its timings."""
    laps = F.coalesce(first_race_of(laps_docs)["Laps"], F.array())
    rows = laps_docs.select(*RACE_KEY, "page_offset", F.posexplode(laps).alias("pos", "x"))
    return rows.select(*RACE_KEY, "page_offset", "pos", F.col("x.number").alias("number"),
                       F.coalesce(F.col("x.Timings"), empty_timings()).alias("Timings"))


def lap_fragments(frags: DataFrame) -> DataFrame:
    return frags.select(*RACE_KEY, "page_offset", "pos", "number",
                        F.size("Timings").alias("timings"))


def timing_rows(frags: DataFrame) -> DataFrame:
    """One row per timing of each fragment, with its served position."""
    rows = frags.select(*RACE_KEY, "page_offset", F.col("pos").alias("lap_pos"), "number",
                        F.posexplode("Timings").alias("tpos", "t"))
    return rows.select(*RACE_KEY, "page_offset", "lap_pos", "tpos", "number",
                       F.col("t.driverId").alias("driver_id"),
                       F.col("t.position").alias("position"), F.col("t.time").alias("time"))


def lap_number_parse(frags: DataFrame) -> DataFrame:
    """Fragments with a number: its integer value and canonical text."""
    n = int_text(F.col("number"), "int")
    return frags.where(F.col("number").isNotNull()).select(
        *RACE_KEY, "page_offset", "pos", n.alias("lap_number"),
        n.cast("string").alias("canonical"), n.isNotNull().alias("ok"))


def bad_lap_requests(parsed: DataFrame) -> DataFrame:
    """Requests holding at least one unreadable lap number."""
    return parsed.where(~F.col("ok")).select(*RACE_KEY).distinct()


def readable(df: DataFrame, bad: DataFrame) -> DataFrame:
    return join_null_safe(df, bad, RACE_KEY, "left_anti")


def distinct_laps(parsed: DataFrame, bad: DataFrame) -> DataFrame:
    """Distinct lap numbers of the requests without unreadable ones."""
    return readable(parsed.where(F.col("ok")), bad).select(*RACE_KEY, "lap_number").distinct()


def expected_laps(results_docs: DataFrame) -> DataFrame:
    """Race length per results request: the numeric maximum of ``laps``."""
    entries = results_docs.select(
        *RACE_KEY, F.explode(F.coalesce(first_race_of(results_docs)["Results"], F.array())).alias("x"))
    raw = F.col("x.laps")
    value = int_text(raw, "int")
    agg = entries.groupBy(*RACE_KEY).agg(
        F.count(raw).alias("n_laps"),
        F.count(F.when(raw.isNotNull() & value.isNull(), 1)).alias("n_bad"),
        F.max(value).alias("max_laps"))
    status = (F.when(F.col("n_bad") > 0, "bad_laps").when(F.col("n_laps") == 0, "no_laps")
               .otherwise("ok"))
    return agg.select(*RACE_KEY, F.when(status == "ok", F.col("max_laps")).alias("total"),
                      status.alias("status"))


def judged_requests(requests: DataFrame, expected: DataFrame, bad: DataFrame) -> DataFrame:
    """Lap requests with a usable race length and readable lap numbers."""
    totals = expected.where(F.col("status") == "ok").select(*RACE_KEY, "total")
    return readable(join_null_safe(requests, totals, RACE_KEY), bad)


def laps_found(parsed: DataFrame, bad: DataFrame) -> DataFrame:
    laps = distinct_laps(parsed, bad)
    return laps.groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("laps_found"),
        F.min("lap_number").alias("min_lap"), F.max("lap_number").alias("max_lap"))


def missing_laps(judged: DataFrame, laps: DataFrame) -> DataFrame:
    """Every n in 1..total that no page served, one row each.

    Numbers are generated in blocks, so a huge announced total never builds
    one huge array, and anti-joined with the distinct served numbers.
    """
    races = judged.where(F.col("total") >= 1)
    blocks = races.withColumn("__b", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("total") - 1) / _BLOCK).cast("int"))))
    numbers = blocks.select(*RACE_KEY, F.explode(F.sequence(
        F.col("__b") * _BLOCK + 1, F.least(F.col("total"), F.col("__b") * _BLOCK + _BLOCK))
    ).alias("lap_number"))
    return join_null_safe(numbers, laps, RACE_KEY + ["lap_number"], "left_anti")


def lap_completeness(judged: DataFrame, laps: DataFrame) -> DataFrame:
    """complete / missing / count_mismatch per judged request.

    The missing count is the total minus the distinct served numbers inside
    1..total, so no per-lap rows are generated for it.
    """
    tally = join_null_safe(judged, laps, RACE_KEY, "left").groupBy(*RACE_KEY, "total").agg(
        F.count("lap_number").alias("n_found"),
        F.count(F.when((F.col("lap_number") >= 1) & (F.col("lap_number") <= F.col("total")), 1)
                ).alias("n_in"))
    n_missing = F.greatest(F.col("total") - F.col("n_in"), F.lit(0))
    status = (F.when(n_missing > 0, "missing")
               .when(F.col("n_found") != F.col("total"), "count_mismatch")
               .otherwise("complete"))
    return tally.select(*RACE_KEY, "total", F.col("n_found").cast("int").alias("n_found"),
                        n_missing.cast("int").alias("n_missing"), status.alias("status"))


def lap_parts(frags: DataFrame) -> DataFrame:
    """Numbered fragments as the ``part`` that each holds of its lap."""
    return frags.where(F.col("number").isNotNull()).select(
        *RACE_KEY, int_text(F.col("number"), "int").alias("lap_number"), F.struct("page_offset", "pos", "Timings").alias("part"))


def joined_parts(parts: Column) -> Column:
    """The timings of all parts of a lap in served order."""
    return F.flatten(F.transform(F.sort_array(parts), lambda p: p["Timings"]))


def merged_laps(frags: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Per request and lap number, the timings of all its fragments in
    served order; nothing is deduplicated. Requests in ``bad`` are left out."""
    parts = lap_parts(frags)
    parts = readable(parts, bad) if bad is not None else parts
    grouped = parts.groupBy(*RACE_KEY, "lap_number").agg(F.collect_list("part").alias("parts"))
    return grouped.select(*RACE_KEY, "lap_number", F.col("lap_number").cast("string").alias("number"),
                          joined_parts(F.col("parts")).alias("Timings"))


HEADER_FIELDS = [("raceName", "race_name"), ("Circuit", "circuit"), ("date", "race_date"),
                 ("time", "race_time")]


def race_header(laps_docs: DataFrame, expected: DataFrame) -> DataFrame:
    """Header of each request's laps document from its offset-0 copy."""
    first = laps_docs.where(F.col("page_offset") == 0)
    r0 = first_race_of(first)
    missing = None
    for src, _ in HEADER_FIELDS:
        missing = (F.when(r0[src].isNull(), F.lit(src)) if missing is None
                   else missing.when(r0[src].isNull(), F.lit(src)))
    head = first.where(F.coalesce(F.size(F.col("doc.MRData.RaceTable.Races")), F.lit(0)) > 0)
    head = head.select(*RACE_KEY, *[r0[src].alias(dst) for src, dst in HEADER_FIELDS],
                       missing.alias("missing_field"))
    totals = expected.select(*RACE_KEY, F.col("total").alias("total_laps"))
    return join_null_safe(head, totals, RACE_KEY, "left").select(
        *RACE_KEY, "race_name", "circuit", "race_date", "race_time", "total_laps",
        F.col("missing_field").isNull().alias("ok"), "missing_field")


def laps_list(merged: DataFrame) -> DataFrame:
    """Per request, its merged laps as ``[{number, Timings}]`` by lap number."""
    return merged.groupBy(*RACE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("lap_number", "number", "Timings"))).alias("l")
    ).select(*RACE_KEY, F.transform("l", lambda x: F.struct(x["number"].alias("number"),
                                                            x["Timings"].alias("Timings"))).alias("Laps"))


def laps_document(completeness: DataFrame, header: DataFrame, merged: DataFrame) -> DataFrame:
    """The published document of each complete race with a whole header."""
    done = completeness.where(F.col("status") == "complete").select(*RACE_KEY)
    head = header.where(F.col("ok"))
    docs = join_null_safe(join_null_safe(done, head, RACE_KEY), laps_list(merged), RACE_KEY, "left")
    return docs.select(
        "series_id", "circuit_id", "season", "round", F.col("race_name").alias("raceName"),
        "circuit", F.col("race_date").alias("date"), F.col("race_time").alias("time"),
        F.col("total_laps").alias("totalLaps"), F.coalesce("Laps", empty_laps()).alias("Laps"))


DOCUMENT_FIELDS = ["season", "round", "raceName", "circuit", "date", "time", "totalLaps", "Laps"]


def to_documents(docs: DataFrame) -> DataFrame:
    """Each laps document as JSON text with nulls kept."""
    return docs.select(*RACE_KEY, to_document(F.struct(*DOCUMENT_FIELDS)).alias("document"))


def document_schema():
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    return StructType([
        StructField("season", IntegerType()), StructField("round", StringType()),
        StructField("raceName", StringType()), StructField("circuit", schemas.CIRCUIT),
        StructField("date", StringType()), StructField("time", StringType()),
        StructField("totalLaps", IntegerType()),
        StructField("Laps", schemas.LAPS_DOCUMENT_LAPS)])


def read_documents(texts: DataFrame) -> DataFrame:
    """Parse laps document text back with the published schema."""
    parsed = texts.withColumn("d", F.from_json("document", document_schema()))
    return parsed.select("series_id", "circuit_id", F.col("d.season").alias("season"),
                         F.col("d.round").alias("round"), "d.raceName", "d.circuit", "d.date",
                         "d.time", "d.totalLaps", "d.Laps")


# DuckDB SQL over the input tables (as views) stating what these queries return;
# the tests compare each query with it.
_INT = "TRY_CAST(nullif(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS {t})"


def _laps_sql_base() -> str:
    from paddock.operators.responses import CURRENT_SQL
    total = _INT.format(c="json_extract_string(body, '$.MRData.total')", t="BIGINT")
    off = _INT.format(c="json_extract_string(body, '$.MRData.offset')", t="BIGINT")
    lim = _INT.format(c="json_extract_string(body, '$.MRData.limit')", t="BIGINT")
    return """
cur AS (
  SELECT *,
    CASE WHEN json_extract_string(body, '$.MRData.total') IS NULL THEN 0 ELSE """ + total + """ END AS total,
    CASE WHEN json_extract_string(body, '$.MRData.offset') IS NULL THEN page_offset ELSE """ + off + """ END AS echo_offset,
    CASE WHEN json_extract_string(body, '$.MRData.limit') IS NULL THEN 100 ELSE """ + lim + """ END AS echo_limit
  FROM (""" + CURRENT_SQL + """) WHERE rn = 1),
first AS (
  SELECT dataset, series_id, season, circuit_id, round, echo_offset, echo_limit, total,
         CASE WHEN total <= echo_offset THEN 1
              ELSE CAST(ceil((total - echo_offset) / echo_limit) AS BIGINT) END AS n
  FROM cur WHERE page_offset = 0 AND total >= 0 AND echo_offset >= 0 AND echo_limit > 0),
plan AS (
  SELECT dataset, series_id, season, circuit_id, round, echo_offset + k * echo_limit AS page_offset
  FROM first, LATERAL (SELECT unnest(range(n)) AS k)),
planned AS (
  SELECT c.* FROM cur c JOIN plan p ON c.dataset = p.dataset AND c.series_id = p.series_id
    AND c.season = p.season AND c.circuit_id IS NOT DISTINCT FROM p.circuit_id
    AND c.round IS NOT DISTINCT FROM p.round AND c.page_offset = p.page_offset),
frag AS (
  SELECT series_id, season, circuit_id, round, json_extract_string(x, '$.number') AS number
  FROM (SELECT *, unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races[0].Laps') AS JSON[])) AS x
        FROM planned WHERE dataset = 'laps')),
nums AS (
  SELECT series_id, season, circuit_id, round, """ + _INT.format(c="number", t="INT") + """ AS lap_number
  FROM frag WHERE number IS NOT NULL),
bad AS (SELECT DISTINCT series_id, season, circuit_id, round FROM nums WHERE lap_number IS NULL),
res AS (
  SELECT series_id, season, circuit_id, round, json_extract_string(x, '$.laps') AS laps
  FROM (SELECT *, unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races[0].Results') AS JSON[])) AS x
        FROM planned WHERE dataset = 'results')),
expected AS (
  SELECT series_id, season, circuit_id, round, max(""" + _INT.format(c="laps", t="INT") + """) AS total
  FROM res GROUP BY ALL
  HAVING count(laps) > 0 AND count(*) FILTER (WHERE laps IS NOT NULL AND """ + _INT.format(c="laps", t="INT") + """ IS NULL) = 0),
requests AS (SELECT DISTINCT series_id, season, circuit_id, round FROM api_pages WHERE dataset = 'laps'),
judged AS (
  SELECT r.*, e.total FROM requests r JOIN expected e ON r.series_id = e.series_id
    AND r.season = e.season AND r.circuit_id IS NOT DISTINCT FROM e.circuit_id
    AND r.round IS NOT DISTINCT FROM e.round
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.series_id = r.series_id AND b.season = r.season
                    AND b.circuit_id IS NOT DISTINCT FROM r.circuit_id
                    AND b.round IS NOT DISTINCT FROM r.round)),
seen AS (SELECT DISTINCT * FROM nums WHERE lap_number IS NOT NULL)
"""


def lap_completeness_sql() -> str:
    return "WITH " + _laps_sql_base() + """,
tally AS (
  SELECT j.series_id, j.season, j.circuit_id, j.round, j.total, count(s.lap_number) AS n_found,
         count(CASE WHEN s.lap_number BETWEEN 1 AND j.total THEN 1 END) AS n_in
  FROM judged j LEFT JOIN seen s ON j.series_id = s.series_id AND j.season = s.season
    AND j.circuit_id IS NOT DISTINCT FROM s.circuit_id AND j.round IS NOT DISTINCT FROM s.round
  GROUP BY ALL)
SELECT series_id, season, circuit_id, round, total, n_found::INT AS n_found,
       greatest(total - n_in, 0)::INT AS n_missing,
       CASE WHEN total - n_in > 0 THEN 'missing' WHEN n_found <> total THEN 'count_mismatch'
            ELSE 'complete' END AS status
FROM tally
"""


def missing_laps_sql() -> str:
    return "WITH " + _laps_sql_base() + """
SELECT j.series_id, j.season, j.circuit_id, j.round, n::INT AS lap_number
FROM judged j, LATERAL (SELECT unnest(range(1, j.total + 1)) AS n)
WHERE j.total >= 1 AND NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.series_id = j.series_id AND s.season = j.season
  AND s.circuit_id IS NOT DISTINCT FROM j.circuit_id AND s.round IS NOT DISTINCT FROM j.round
  AND s.lap_number = n)
"""


def expected_laps_sql() -> str:
    return "WITH " + _laps_sql_base().replace(
        "  HAVING count(laps) > 0 AND count(*) FILTER (WHERE laps IS NOT NULL AND "
        + _INT.format(c="laps", t="INT") + " IS NULL) = 0),", "  ),") + """
SELECT series_id, season, circuit_id, round,
  CASE WHEN count(*) FILTER (WHERE laps IS NOT NULL AND """ + _INT.format(c="laps", t="INT") + """ IS NULL) > 0 THEN NULL
       WHEN count(laps) = 0 THEN NULL ELSE max(""" + _INT.format(c="laps", t="INT") + """) END AS total,
  CASE WHEN count(*) FILTER (WHERE laps IS NOT NULL AND """ + _INT.format(c="laps", t="INT") + """ IS NULL) > 0 THEN 'bad_laps'
       WHEN count(laps) = 0 THEN 'no_laps' ELSE 'ok' END AS status
FROM res GROUP BY ALL
"""


def page_plan_sql() -> str:
    return "WITH " + _laps_sql_base() + " SELECT * FROM plan"


def stored_pages_sql() -> str:
    from paddock.operators.responses import COMBINE_PAGES_SQL
    same = " AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in PAGE_KEY)
    return f"SELECT c.* FROM ({COMBINE_PAGES_SQL}) c WHERE EXISTS (SELECT 1 FROM ({page_plan_sql()}) p WHERE {same})"
