"""Shared intermediate tables of one set of inputs.

Jobs and reports draw on the same derived tables (current copies, page
plans, round lookup, lap checks). ``Derived`` builds each at most once per
object, as a lazy DataFrame, so one job's plan reuses them and Spark's
exchange reuse shares their shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators import documents, drivers, laps, paging, responses, targets
from paddock.operators.keys import RACE_KEY, TARGET_KEY, join_null_safe
from paddock.session import checkpoint_root, stored
from paddock.sources import lake
from paddock.sources.tables import Inputs


class Derived:
    """Derived tables over ``api_pages`` and the other inputs."""

    def __init__(self, inputs: Inputs, api_pages: DataFrame | None = None,
                 published: DataFrame | None = None, materialize: bool = True):
        self.inputs = inputs
        self._api = api_pages
        self._published = published
        self.materialize = materialize
        self._pages: dict[str, DataFrame] = {}
        self._plans: dict[str, DataFrame] = {}

    def _m(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the checkpoint folder and read it from there.

        The tables materialised this way are read by several later steps;
        a reliable checkpoint computes them once, cuts the lineage so a lost
        executor does not recompute the whole chain, and keeps later plans
        small.
        """
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    def _columns(self, df: DataFrame) -> DataFrame:
        """Like ``_m``, but stored by column, so that later steps read only the columns they use."""
        return stored(df) if self.materialize else df

    # inputs -------------------------------------------------------------------
    @cached_property
    def api(self) -> DataFrame:
        return self._api if self._api is not None else self.inputs.api_pages

    @cached_property
    def classified(self) -> DataFrame:
        return responses.classify(self.api)

    @cached_property
    def current(self) -> DataFrame:
        """Current copies of all datasets, for reports on every page."""
        return responses.current_pages(self.classified)

    def pages(self, dataset: str) -> DataFrame:
        """Current copies of one dataset; no other dataset's bodies are parsed or moved.

        Materialised: choosing the copies again for each use takes twice as long.
        Stored by column, so that page plans and coverage checks read no bodies.
        """
        if dataset not in self._pages:
            rows = responses.classify(self.api.where(F.col("dataset") == dataset))
            self._pages[dataset] = self._columns(responses.request_pages(rows))
        return self._pages[dataset]

    def meta(self, dataset: str) -> DataFrame:
        return responses.current_meta(self.pages(dataset))

    def plan_of(self, dataset: str) -> DataFrame:
        if dataset not in self._plans:
            self._plans[dataset] = self._m(paging.page_plan(self.meta(dataset)))
        return self._plans[dataset]

    @cached_property
    def current_meta(self) -> DataFrame:
        return responses.current_meta(self.current)

    @cached_property
    def plan(self) -> DataFrame:
        return paging.page_plan(self.current_meta)

    # keys ---------------------------------------------------------------------
    @cached_property
    def work_keys(self) -> DataFrame:
        return targets.work_keys(self.inputs.ingest_targets)

    @cached_property
    def published(self) -> DataFrame:
        if self._published is not None:
            return self._published
        return lake.published_keys(self.inputs.lake_listing)

    @cached_property
    def pending(self) -> DataFrame:
        return targets.pending_keys(self.work_keys, self.published)

    # calendar and round lookup -----------------------------------------------
    @cached_property
    def calendar_races(self) -> DataFrame:
        return self._m(documents.calendar_races(self.pages("calendar")))

    @cached_property
    def target_keys(self) -> DataFrame:
        return documents.target_keys(self.work_keys)

    @cached_property
    def races_at_circuit(self) -> DataFrame:
        return documents.races_at_circuit(self.target_keys, self.calendar_races)

    @cached_property
    def first_race_at_circuit(self) -> DataFrame:
        return self._m(documents.first_race_at_circuit(self.races_at_circuit))

    @cached_property
    def keys_without_race(self) -> DataFrame:
        return self._m(documents.keys_without_race(self.target_keys, self.first_race_at_circuit,
                                                   self.pages("calendar")))

    @cached_property
    def open_laps_keys(self) -> DataFrame:
        """Unpublished laps keys with the round of their race."""
        keys = self.pending.where(F.col("dataset") == "laps").select(*TARGET_KEY).distinct()
        return self._m(keys.join(self.first_race_at_circuit.select(*TARGET_KEY, "round"), TARGET_KEY))

    @cached_property
    def open_races(self) -> Derived:
        """The results and laps tables of unpublished laps keys only.

        Pages of published races are left out before their bodies are parsed. The others
        are stored first: Spark would test what the bodies hold before it leaves any out.
        """
        pages = self.api.where(F.col("dataset").isin("results", "laps")).join(
            self.open_laps_keys, RACE_KEY, "left_semi")
        return Derived(self.inputs, api_pages=self._columns(pages), published=self.published, materialize=self.materialize)

    # per-dataset documents at planned offsets ---------------------------------
    def planned_docs(self, dataset: str) -> DataFrame:
        return documents.current_docs(self.pages(dataset).where("planned"), dataset)

    @cached_property
    def laps_docs(self) -> DataFrame:
        return self.planned_docs("laps")

    @cached_property
    def results_docs(self) -> DataFrame:
        return self.planned_docs("results")

    @cached_property
    def matched_drivers(self) -> DataFrame:
        return self._m(drivers.matched_entries(self.pages("results"), self.inputs.session_meta, self.inputs.session_laps))

    # laps checks --------------------------------------------------------------
    @cached_property
    def laps_requests(self) -> DataFrame:
        return laps.laps_requests(self.api)

    @cached_property
    def fragments(self) -> DataFrame:
        return self._columns(laps.fragments(self.laps_docs))

    @cached_property
    def lap_numbers(self) -> DataFrame:
        return laps.lap_number_parse(self.fragments)

    @cached_property
    def bad_lap_requests(self) -> DataFrame:
        return self._m(laps.bad_lap_requests(self.lap_numbers))

    @cached_property
    def distinct_laps(self) -> DataFrame:
        return self._m(laps.distinct_laps(self.lap_numbers, self.bad_lap_requests))

    @cached_property
    def expected_laps(self) -> DataFrame:
        return self._m(laps.expected_laps(self.results_docs))

    @cached_property
    def judged(self) -> DataFrame:
        return laps.judged_requests(self.laps_requests, self.expected_laps,
                                    self.bad_lap_requests)

    @cached_property
    def missing_laps(self) -> DataFrame:
        return laps.missing_laps(self.judged, self.distinct_laps)

    @cached_property
    def lap_completeness(self) -> DataFrame:
        return self._m(laps.lap_completeness(self.judged, self.distinct_laps))

    @cached_property
    def merged_laps(self) -> DataFrame:
        return laps.merged_laps(self.fragments, self.bad_lap_requests)

    @cached_property
    def whole_races(self) -> DataFrame:
        """The races that have a laps document."""
        return join_null_safe(self.lap_completeness.where(F.col("status") == "complete"),
                              self.race_header.where(F.col("ok")), RACE_KEY, "left_semi").select(*RACE_KEY)

    @cached_property
    def whole_races_laps(self) -> DataFrame:
        return join_null_safe(self.merged_laps, self.whole_races, RACE_KEY, "left_semi")

    @cached_property
    def race_header(self) -> DataFrame:
        return self._m(laps.race_header(documents.current_docs(self.pages("laps"), "laps"), self.expected_laps))

    @cached_property
    def laps_document(self) -> DataFrame:
        return self._m(laps.laps_document(self.lap_completeness, self.race_header, self.merged_laps))

    @cached_property
    def missing_lists(self) -> DataFrame:
        """Per judged request, its missing lap numbers ascending ([] if none)."""
        lists = self.missing_laps.groupBy(*RACE_KEY).agg(
            F.sort_array(F.collect_list("lap_number")).alias("missing"))
        return join_null_safe(self.judged.select(*RACE_KEY), lists, RACE_KEY, "left").select(
            *RACE_KEY, F.coalesce("missing", F.array().cast("array<int>")).alias("missing"))
