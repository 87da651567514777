"""Fetched rows: outcome, paging fields and the current copy of each page.

A page is ``(dataset, series_id, season, circuit_id, round, page_offset)``,
null equal to null. Every fetched row gets one outcome; an ``ok`` row is a
successful copy of its page, and the current copy is the latest successful
one (by ``fetched_at``, then ``page_id``). Picking it is one hash
aggregation with partial aggregation, so a page fetched very many times is
reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.documents import is_json_object, parse
from paddock.functions.values import int_text
from paddock.operators.keys import PAGE_KEY, REQUEST_KEY

OUTCOMES = ["ok", "rate_limited", "http_error", "timeout", "bad_body",
            "no_envelope", "no_race"]

DEFAULT_LIMIT = 100


def races_of(doc: Column) -> Column:
    return doc["MRData"]["RaceTable"]["Races"]


def with_probe(api: DataFrame) -> DataFrame:
    """Parse each body with the envelope schema (races without children).

    ``race_list`` holds the races as text, so it is there whatever its elements are.
    """
    envelope = F.from_json("body", "MRData struct<RaceTable: struct<Races: array<string>>>")
    return api.withColumns({"probe": parse(F.col("body"), schemas.PROBE), "is_json": is_json_object(F.col("body")),
                            "race_list": races_of(envelope)})


def outcome_of(status: Column, dataset: Column, is_json: Column, races: Column) -> Column:
    """The first that applies: 429, timeout, other non-200 status, unreadable
    body, no race list, a lap page with an empty race list; else ok."""
    return (F.when(status == 429, "rate_limited")
             .when(status.isNull(), "timeout")
             .when(status != 200, "http_error")
             .when(~is_json, "bad_body")
             .when(races.isNull(), "no_envelope")
             .when((dataset == "laps") & (F.size(races) == 0), "no_race")
             .otherwise("ok"))


def classify(api: DataFrame) -> DataFrame:
    """All fetched rows with ``probe``, ``is_json`` and ``outcome``."""
    probed = with_probe(api)
    return probed.withColumn(
        "outcome", outcome_of(F.col("status"), F.col("dataset"), F.col("is_json"),
                              F.col("race_list")))


def classify_responses(api: DataFrame) -> DataFrame:
    return classify(api).select("page_id", "dataset", "outcome")


# --- paging fields -------------------------------------------------------------

def meta_columns(mrdata: Column, page_offset: Column) -> list[Column]:
    """total, echo_offset, echo_limit and valid from an ``MRData`` struct.

    Absent or null fields take the defaults (total 0, the requested offset,
    limit 100); a present value that is not an integer gives null.
    """
    total_raw, offset_raw, limit_raw = mrdata["total"], mrdata["offset"], mrdata["limit"]
    total = F.when(total_raw.isNull(), F.lit(0).cast("bigint")).otherwise(int_text(total_raw))
    echo_offset = F.when(offset_raw.isNull(), page_offset).otherwise(int_text(offset_raw))
    echo_limit = F.when(limit_raw.isNull(), F.lit(DEFAULT_LIMIT).cast("bigint")
                        ).otherwise(int_text(limit_raw))
    valid = (F.coalesce(total >= 0, F.lit(False)) & F.coalesce(echo_offset >= 0, F.lit(False))
             & F.coalesce(echo_limit > 0, F.lit(False)))
    return [total.alias("total"), echo_offset.alias("echo_offset"),
            echo_limit.alias("echo_limit"), valid.alias("valid")]


def successful(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "ok")


def page_meta(classified: DataFrame) -> DataFrame:
    """One row per successful copy with its paging fields."""
    ok = successful(classified)
    return ok.select("page_id", *meta_columns(F.col("probe")["MRData"], F.col("page_offset")))


def metadata_problem(mrdata: Column) -> Column:
    """First problem of a copy's paging fields, or null when they are usable."""
    total_raw, offset_raw, limit_raw = mrdata["total"], mrdata["offset"], mrdata["limit"]
    limit_v, total_v, offset_v = int_text(limit_raw), int_text(total_raw), int_text(offset_raw)
    return (F.when(limit_raw.isNotNull() & ~F.coalesce(limit_v > 0, F.lit(False)), "bad_limit")
             .when(total_raw.isNotNull() & ~F.coalesce(total_v >= 0, F.lit(False)), "bad_total")
             .when(offset_raw.isNotNull() & ~F.coalesce(offset_v >= 0, F.lit(False)), "bad_offset")
             .when(total_raw.isNull(), "no_total"))


def invalid_page_metadata(classified: DataFrame) -> DataFrame:
    ok = successful(classified).withColumn("problem", metadata_problem(F.col("probe")["MRData"]))
    return ok.where(F.col("problem").isNotNull()).select(
        "page_id", "dataset", "series_id", "season", "round", "page_offset", "problem")


# --- current copies ------------------------------------------------------------

def current_pages(classified: DataFrame, keys: list[str] = PAGE_KEY) -> DataFrame:
    """One row per page with a successful copy: the latest copy's id, body and
    paging fields, how many copies there were and whether they all agree.

    ``keys`` may hold further columns that follow from the page.
    """
    ok = successful(classified)
    order = F.struct("fetched_at", "page_id")
    latest = F.struct(
        F.col("page_id"), F.col("body"), F.col("fetched_at"),
        F.col("probe")["MRData"].alias("mrdata"))
    agg = ok.groupBy(*keys).agg(
        F.max_by(latest, order).alias("cur"),
        F.count(F.lit(1)).alias("copies"),
        (F.min("body") == F.max("body")).alias("same_body"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return agg.select(*keys, F.col("cur.page_id").alias("page_id"),
                      "copies", "same_body", F.col("cur.body").alias("body"),
                      F.col("cur.fetched_at").alias("fetched_at"),
                      F.col("cur.mrdata").alias("mrdata"),
                      "first_fetched", "last_fetched")


def request_pages(classified: DataFrame) -> DataFrame:
    """The latest successful copy of each page, and whether its request's page plan needs it.

    Bodies move once, to their request; the plan is known there, so nothing is
    joined. They are sorted only after they moved: a task that reads a file
    would hold far more of them than one that reads some requests.
    """
    latest = F.struct("page_id", "body", "fetched_at", F.col("probe")["MRData"].alias("mrdata"))
    pages = successful(classified).select(*PAGE_KEY, latest.alias("copy")).repartition(*REQUEST_KEY).groupBy(*PAGE_KEY).agg(
        F.max_by("copy", F.struct("copy.fetched_at", "copy.page_id")).alias("cur")).select(*PAGE_KEY, "cur.*")
    total, offset, limit, valid = meta_columns(F.col("mrdata"), F.col("page_offset"))
    first = F.max(F.when((F.col("page_offset") == 0) & valid, F.struct(total, offset, limit)))
    rows = pages.withColumn("first", first.over(Window.partitionBy(*REQUEST_KEY)))
    return rows.withColumn("planned", is_planned(F.col("page_offset"), F.col("first"))).drop("first")


def is_planned(page_offset: Column, first: Column) -> Column:
    """Whether a request needs this offset, by the paging fields of its offset-0 copy (null if unusable)."""
    start, total = first["echo_offset"], first["total"]
    return F.when(first.isNull() | (page_offset < start), False).when(page_offset == start, True).otherwise(
        (page_offset < total) & ((page_offset - start) % first["echo_limit"] == 0))


def combine_pages(current: DataFrame) -> DataFrame:
    return current.select(*PAGE_KEY, "page_id", "copies", "same_body")


def current_meta(current: DataFrame) -> DataFrame:
    """Current copies with their paging fields."""
    return current.select("*", *meta_columns(F.col("mrdata"), F.col("page_offset")))


def repeated_page_fetches(current: DataFrame) -> DataFrame:
    return current.where(F.col("copies") > 1).select(
        *PAGE_KEY, "copies", "same_body", "first_fetched", "last_fetched")


def refetch_requests(classified: DataFrame) -> DataFrame:
    """Pages with fetched rows but no successful copy, and their last failure."""
    order = F.struct("fetched_at", "page_id")
    last = F.struct("outcome", "status", "error")
    agg = classified.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
        F.max_by(last, order).alias("last"),
    )
    return agg.where(F.col("n_ok") == 0).select(
        *PAGE_KEY, "attempts", F.col("last.outcome").alias("last_outcome"),
        F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error"))


def run_totals(classified: DataFrame) -> DataFrame:
    """Requests, outcomes, bytes received and time span of each fetch run."""
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    return classified.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), *counts,
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    ).select("run_id", "requests", *OUTCOMES, "body_bytes", "first_fetch", "last_fetch")


# --- reading bodies ------------------------------------------------------------

def parse_documents(probed: DataFrame) -> DataFrame:
    """Rows with a body: whether it is one JSON object, whether it has the
    race list, and how many races it lists."""
    races = F.col("race_list")
    has_env = F.col("is_json") & races.isNotNull()
    return probed.where(F.col("body").isNotNull()).select(
        "page_id", "is_json", has_env.alias("has_envelope"),
        F.when(has_env, F.size(races)).alias("races"))


def unwrap_races_strict(probed: DataFrame) -> DataFrame:
    """Calendar responses: one row per race, or one error row naming the first
    missing envelope level. An empty race list gives no row."""
    mrdata = F.col("probe")["MRData"]
    error = (F.when(~F.col("is_json"), "not json")
              .when(mrdata.isNull(), "missing MRData")
              .when(mrdata["RaceTable"].isNull(), "missing RaceTable")
              .when(mrdata["RaceTable"]["Races"].isNull(), "missing Races"))
    entry = "struct<pos:int,round:string,error:string>"
    rows = F.when(error.isNull(),
                  F.transform(races_of(F.col("probe")),
                              lambda r, i: F.struct(i.alias("pos"), r["round"].alias("round"),
                                                    F.lit(None).cast("string").alias("error")))
                  ).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("pos"),
                                               F.lit(None).cast("string").alias("round"),
                                               error.alias("error"))))
    src = probed.where((F.col("dataset") == "calendar") & (F.col("status") == 200)
                       & F.col("body").isNotNull())
    return (src.select("page_id", F.explode(rows.cast(f"array<{entry}>")).alias("e"))
               .select("page_id", "e.pos", "e.round", "e.error"))


def unwrap_races_lenient(probed: DataFrame) -> DataFrame:
    """Results, pit-stop and lap responses that are JSON objects: one row per
    race; a missing envelope level is an empty list."""
    src = probed.where(F.col("dataset").isin("results", "pit_stops", "laps")
                       & (F.col("status") == 200) & F.col("is_json"))
    races = F.coalesce(races_of(F.col("probe")), F.array())
    return (src.select("page_id", F.posexplode(races).alias("pos", "r"))
               .select("page_id", "pos", F.col("r.round").alias("round"),
                       F.col("r.raceName").alias("race_name")))


def first_race(classified: DataFrame) -> DataFrame:
    """Successful copies of results, pit-stop and lap pages, with their first
    race's header fields; later races are ignored."""
    ok = successful(classified).where(F.col("dataset").isin("results", "pit_stops", "laps"))
    races = races_of(F.col("probe"))
    r0 = F.get(races, 0)
    has = F.coalesce(F.size(races) > 0, F.lit(False))
    return ok.select(
        "page_id", has.alias("has_race"),
        F.when(has, r0["round"]).alias("round"),
        F.when(has, r0["raceName"]).alias("race_name"),
        F.when(has, r0["Circuit"]["circuitId"]).alias("circuit_id"),
        F.when(has, r0["date"]).alias("race_date"),
        F.when(has, r0["time"]).alias("race_time"))


# DuckDB SQL over the input tables (as views) stating what these queries return;
# the tests compare each query with it.
CLASSIFIED_SQL = """
SELECT *,
  CASE WHEN status = 429 THEN 'rate_limited'
       WHEN status IS NULL THEN 'timeout'
       WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'bad_body'
       WHEN json_type(body::JSON) <> 'OBJECT' THEN 'bad_body'
       WHEN coalesce(json_type(body::JSON, '$.MRData.RaceTable.Races'), '') <> 'ARRAY' THEN 'no_envelope'
       WHEN dataset = 'laps' AND json_array_length(body::JSON, '$.MRData.RaceTable.Races') = 0 THEN 'no_race'
       ELSE 'ok' END AS outcome
FROM api_pages
"""

CLASSIFY_RESPONSES_SQL = "SELECT page_id, dataset, outcome FROM (" + CLASSIFIED_SQL + ")"

RUN_TOTALS_SQL = """
SELECT run_id, count(*) AS requests,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
  count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
  count(*) FILTER (WHERE outcome = 'bad_body') AS bad_body,
  count(*) FILTER (WHERE outcome = 'no_envelope') AS no_envelope,
  count(*) FILTER (WHERE outcome = 'no_race') AS no_race,
  coalesce(sum(octet_length(encode(body))), 0)::BIGINT AS body_bytes,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (""" + CLASSIFIED_SQL + """) GROUP BY run_id
"""

CURRENT_SQL = """
SELECT *, count(*) OVER w AS copies,
       (min(body) OVER w) = (max(body) OVER w) AS same_body,
       min(fetched_at) OVER w AS first_fetched, max(fetched_at) OVER w AS last_fetched,
       row_number() OVER (PARTITION BY dataset, series_id, season, circuit_id, round, page_offset
                          ORDER BY fetched_at DESC, page_id DESC) AS rn
FROM (""" + CLASSIFIED_SQL + """) WHERE outcome = 'ok'
WINDOW w AS (PARTITION BY dataset, series_id, season, circuit_id, round, page_offset)
"""

COMBINE_PAGES_SQL = """
SELECT dataset, series_id, season, circuit_id, round, page_offset, page_id, copies, same_body
FROM (""" + CURRENT_SQL + """) WHERE rn = 1
"""

REPEATED_PAGE_FETCHES_SQL = """
SELECT dataset, series_id, season, circuit_id, round, page_offset, copies, same_body,
       first_fetched, last_fetched
FROM (""" + CURRENT_SQL + """) WHERE rn = 1 AND copies > 1
"""

REFETCH_REQUESTS_SQL = """
SELECT dataset, series_id, season, circuit_id, round, page_offset, count(*) AS attempts,
       arg_max_null(outcome, (fetched_at, page_id)) AS last_outcome,
       arg_max_null(status, (fetched_at, page_id)) AS last_status,
       arg_max_null(error, (fetched_at, page_id)) AS last_error
FROM (""" + CLASSIFIED_SQL + """)
GROUP BY ALL
HAVING count(*) FILTER (WHERE outcome = 'ok') = 0
"""

PAGE_META_SQL = """
WITH raw AS (
  SELECT page_id, page_offset,
         json_extract_string(body, '$.MRData.total') AS t,
         json_extract_string(body, '$.MRData.offset') AS o,
         json_extract_string(body, '$.MRData.limit') AS l
  FROM (""" + CLASSIFIED_SQL + """) WHERE outcome = 'ok'),
v AS (
  SELECT page_id,
    CASE WHEN t IS NULL THEN 0 ELSE TRY_CAST(nullif(regexp_extract(t, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) END AS total,
    CASE WHEN o IS NULL THEN page_offset ELSE TRY_CAST(nullif(regexp_extract(o, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) END AS echo_offset,
    CASE WHEN l IS NULL THEN 100 ELSE TRY_CAST(nullif(regexp_extract(l, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) END AS echo_limit
  FROM raw)
SELECT page_id, total, echo_offset, echo_limit,
       coalesce(total >= 0 AND echo_offset >= 0 AND echo_limit > 0, false) AS valid
FROM v
"""
