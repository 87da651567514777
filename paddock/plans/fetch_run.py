"""A whole fetch from work keys: calendars, rounds, results, then laps.

What to request next depends on earlier answers: the calendar gives a key's
round, a request's first page gives its other pages, and only races with a
known length need laps. So the run goes in steps. Each asks for the pages of
all keys at once and appends every answer to the fetched-pages table before the
next step reads it. A run that stops is simply started again: pages that have a
good answer in the table are not requested again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.paths import request_url
from paddock.operators import documents, responses, targets
from paddock.operators.keys import PAGE_KEY, RACE_KEY, REQUEST_KEY, TARGET_KEY, join_null_safe
from paddock.plans.context import Derived
from paddock.plans.reports import DEFAULT_BASE_URL
from paddock.session import checkpoint_root
from paddock.sinks.lake import read_or_empty
from paddock.sources.shared_budget import SharedBudget

Fetch = Callable[[DataFrame], DataFrame]


class FetchedPages:
    """The fetched-pages table at ``path``, filled through ``fetch``.

    ``fetch`` takes requests (page key and url) and returns their answers as
    fetched-pages rows, failed ones too; see ``paddock.sources.api.answers``.
    """

    def __init__(self, spark: SparkSession, path: str, fetch: Fetch, base_url: str):
        self.spark, self.path, self.fetch, self.base_url = spark, path, fetch, base_url
        self.steps: list[DataFrame] = []
        checkpoint_root(spark)

    def of(self, *datasets: str) -> Derived:
        rows = read_or_empty(self.spark, self.path, schemas.API_PAGES)
        return Derived(None, api_pages=rows.where(F.col("dataset").isin(*datasets)), materialize=False)

    def _request(self, pages: DataFrame, *datasets: str) -> None:
        url = request_url(self.base_url, F.col("dataset"), F.col("series_id"), F.col("season"), F.col("round"), 100,
                          F.col("page_offset"))
        wanted = pages.select(*PAGE_KEY, url.alias("url")).checkpoint()
        good = responses.successful(self.of(*datasets).classified).select(*PAGE_KEY)
        self.fetch(join_null_safe(wanted, good, PAGE_KEY, "left_anti")).select(
            *schemas.API_PAGES.fieldNames()).write.mode("append").parquet(self.path)
        self.steps.append(wanted)

    def request(self, requests: DataFrame, *datasets: str) -> None:
        """Fetch every page of ``requests``: the first ones, then those they announce."""
        requests = requests.select(*REQUEST_KEY).distinct().checkpoint()
        self._request(requests.withColumn("page_offset", F.lit(0).cast("bigint")), *datasets)
        plan = join_null_safe(self.of(*datasets).plan, requests, REQUEST_KEY, "left_semi")
        self._request(plan.where(F.col("page_offset") != 0), *datasets)

    def report(self) -> DataFrame:
        """Per requested page: its url, the answers received and the good one's page_id."""
        answers = self.of(*documents.API_DATASETS).classified.groupBy(*PAGE_KEY).agg(
            F.count(F.lit(1)).cast("int").alias("answers"),
            F.min_by(F.when(F.col("outcome") == "ok", F.col("page_id")),
                     F.when(F.col("outcome") == "ok", F.struct("fetched_at", "page_id"))).alias("page_id"))
        pages = reduce(DataFrame.unionByName, self.steps)
        return join_null_safe(pages, answers, PAGE_KEY, "left").select(
            *PAGE_KEY, "url", F.coalesce("answers", F.lit(0)).alias("answers"), "page_id")


def fetch_run(work_keys: DataFrame, published: DataFrame, fetch: Fetch, path: str,
              base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Fetch all that the API work keys need into the table at ``path``.

    Laps keys that are already published are left out before any request. A
    page that fails only holds up what depends on it.
    """
    pages = FetchedPages(work_keys.sparkSession, path, fetch, base_url)
    others = work_keys.where(F.col("dataset").isin("calendar", "results", "pit_stops"))
    pending = targets.pending_keys(work_keys, published).where(F.col("dataset") == "laps")
    keys = others.unionByName(pending).select("dataset", *TARGET_KEY).distinct().checkpoint()

    none = F.lit(None).cast("string")
    pages.request(keys.select(F.lit("calendar").alias("dataset"), "series_id", "season", none.alias("circuit_id"),
                              none.alias("round")), "calendar")

    matches = documents.races_at_circuit(keys.select(*TARGET_KEY).distinct(), pages.of("calendar").calendar_races)
    rounds = documents.first_race_at_circuit(matches).where(F.col("round").isNotNull())
    races = keys.where(F.col("dataset") != "calendar").join(rounds, TARGET_KEY).select(*REQUEST_KEY).checkpoint()
    first = races.withColumn("dataset", F.when(F.col("dataset") == "laps", "results").otherwise(F.col("dataset")))
    pages.request(first, "results", "pit_stops")

    lengths = pages.of("results").expected_laps.where(F.col("status") == "ok")
    pages.request(races.where(F.col("dataset") == "laps").join(lengths, RACE_KEY, "left_semi"), "laps")
    return pages.report()


def shared_budget_run(work_keys: DataFrame, published: DataFrame, budget: SharedBudget, path: str,
                      prepare: Fetch = lambda requests: requests, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """A whole fetch whose workers share one request budget; returns a row per request made.

    ``prepare`` may add columns that the budget's ``ask`` needs. ``started_s`` counts
    from the first request.
    """
    spark = work_keys.sparkSession

    def fetch(requests: DataFrame) -> DataFrame:
        # answers that a stopped run wrote down but did not add to the table yet are among these
        written = read_or_empty(spark, path, schemas.API_PAGES).select("page_id")
        return budget.fetch(prepare(requests).checkpoint()).join(written, "page_id", "left_anti")

    fetch_run(work_keys, published, fetch, path, base_url)
    made = budget.answers(spark)
    started = F.unix_micros("fetched_at")
    first = made.agg(F.min(started)).first()[0] or 0
    return made.select(*PAGE_KEY, F.col("attempt").alias("answer"), "page_id", "status",
                       ((started - F.lit(first)) / 1e6).alias("started_s"))
