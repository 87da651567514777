"""Laps documents and saved progress of unfinished races, published as versions of one lake.

Publishing a document and removing the race's saved pages is one change here, so
no reader finds a race in both states or in neither.

A race is judged again only when pages of it came since the last version, so a
version costs what is new in it, however many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators.keys import RACE_KEY, TARGET_KEY
from paddock.plans import api_jobs
from paddock.plans.context import Derived
from paddock.session import checkpoint_root, fresh_folder
from paddock.sinks.lake import replace_table
from paddock.sinks.versions import VersionedTables
from paddock.sources.tables import Inputs


class LapsVersions:
    def __init__(self, inputs: Inputs, root: str):
        self.inputs, self.tables = inputs, VersionedTables(inputs.spark, root)

    def documents(self, version: int | None = None) -> DataFrame:
        return self.tables.read("documents", api_jobs.laps_document_schema(), version)

    def staged(self, version: int | None = None) -> DataFrame:
        return self.tables.read("staged", schemas.API_PAGES, version)

    def publish(self, version: int, api_pages: DataFrame) -> bool:
        """Make the next version from what ``api_pages`` tells of every unpublished race.

        Races whose fetched pages are those of the last version keep what it held of them.
        """
        if version in self.tables.versions():
            return False
        checkpoint_root(self.inputs.spark)
        published = self.documents().select(F.lit("laps").alias("dataset"), *RACE_KEY)
        d = Derived(self.inputs, api_pages=api_pages, published=published)
        judged = fetched_races(api_pages, d.open_laps_keys).checkpoint()
        changed = judged.join(self.tables.read("judged", judged.schema), judged.columns, "left_anti").select(*RACE_KEY).checkpoint()
        kept = self.staged().join(judged.join(changed, RACE_KEY, "left_anti"), RACE_KEY, "left_semi")
        d.open_laps_keys = d.open_laps_keys.join(changed, RACE_KEY, "left_semi")
        status = api_jobs.laps_status(d, fail_fast=False).checkpoint()
        unfinished = status.where(F.col("status").isin(*api_jobs.STAGED_STATUSES)).select(*RACE_KEY)
        pages = d.open_races.pages("laps").join(unfinished, RACE_KEY, "left_semi").select("page_id")
        saved = d.open_races.api.select(*schemas.API_PAGES.fieldNames()).join(pages, "page_id", "left_semi")
        return self.tables.commit(version, added={"documents": api_jobs.laps_documents(d, status)},
                                  replaced={"staged": saved.unionByName(kept), "judged": judged})

    def contents(self) -> DataFrame:
        """Every version's races, their state, and how many laps or saved pages it holds of them."""
        versions = self.tables.versions()
        none = self.inputs.spark.createDataFrame([], "version int, series_id string, season int, circuit_id string, "
                                                     "round string, state string, items int")

        def done(since: int, documents: DataFrame) -> DataFrame:
            """Documents stay in all later versions, so each is read once."""
            later = F.array(*map(F.lit, versions[versions.index(since):]))
            counted = documents.select(*RACE_KEY, F.lit("published").alias("state"), F.size("Laps").alias("items"))
            return counted.withColumn("version", F.explode(later))

        def open_(version: int) -> DataFrame:
            pages = self.staged(version).groupBy(*RACE_KEY).agg(F.count("*").cast("int").alias("items"))
            return pages.withColumns({"version": F.lit(version), "state": F.lit("staged")})

        held = [done(*added) for added in self.tables.additions("documents")] + [open_(v) for v in versions]
        return reduce(DataFrame.unionByName, held, none)


def fetched_races(api_pages: DataFrame, races: DataFrame) -> DataFrame:
    """Which results and laps pages were fetched of each of ``races``; their bodies are not read."""
    pages = api_pages.where(F.col("dataset").isin("results", "laps")).join(races, RACE_KEY, "left_semi")
    return pages.groupBy(*RACE_KEY).agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))


def yearly_versions(inputs: Inputs, root: str) -> DataFrame:
    """One version per year of fetches, each on all that was fetched until then; returns what they hold."""
    lake, folder = LapsVersions(inputs, root), fresh_folder(inputs.spark, "pages-by-year")
    rows = inputs.api_pages.withColumn("year", F.year("fetched_at"))
    replace_table(rows, folder, ["dataset", "year"])  # so that no version reads other datasets or later years
    pages = inputs.spark.read.schema(rows.schema).parquet(folder)
    for row in pages.select("year").distinct().orderBy("year").collect():
        lake.publish(row["year"], pages.where(F.col("year") <= row["year"]))
    return lake.contents().select("version", *TARGET_KEY, "round", "state", "items")
