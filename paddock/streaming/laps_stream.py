"""Publish each race's laps document once its pages are complete, with races held in keyed state.

The state of a race is the latest copy of each of its pages: what the page says
about paging and laps, and the body of each lap page. A batch touches only the
races it brings pages for. Once a race is published its pages are dropped, and
later ones change nothing.

A calendar page counts for every wanted circuit of its season: it names the
round of the race there, or says that it lists none.

A race is judged as in the laps job, but for the stop at the first failed season,
which needs an order of seasons that a stream does not have. Batches may be
replayed: each writes only folders of its own.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock import schemas
from paddock.functions.documents import parse
from paddock.functions.values import int_text
from paddock.operators import documents, laps, paging, responses, targets
from paddock.operators.keys import RACE_KEY, SEASON_KEY, TARGET_KEY
from paddock.plans.api_jobs import laps_document_schema
from paddock.session import checkpoint_root
from paddock.sinks.lake import read_or_empty
from paddock.sources import lake as lake_source
from paddock.sources.tables import Inputs
from paddock.streaming.sources import fetched_pages_stream

#: ``numbers`` are a lap page's lap numbers or a results page's completed laps; ``readable`` says whether all could be read.
PAGE = ("dataset string, round string, page_offset bigint, fetched bigint, page_id bigint, race_round string, "
        "listed boolean, valid boolean, total bigint, echo_offset bigint, echo_limit bigint, numbers array<int>, "
        "readable boolean, whole_header boolean, body string")
TYPES = dict(field.split() for field in PAGE.split(", "))
Page = namedtuple("Page", list(TYPES))
STATE = f"published boolean, pages array<struct<{', '.join(f'{name}: {kind}' for name, kind in TYPES.items())}>>"
COMPLETE = StructType([f for f in schemas.API_PAGES.fields if f.name in ["dataset", *RACE_KEY, "page_offset", "body"]]
                      + [StructField("total_laps", LongType())])


class Race(NamedTuple):
    round: str
    total_laps: int
    #: Offsets of the lap pages that make up the race.
    plan: range


def _plan(pages: dict[int, Page]) -> range:
    """The offsets that a request needs, from its first page; none if that is absent or unusable."""
    first = pages.get(0)
    if first is None or not first.valid:
        return range(0)
    return range(first.echo_offset, max(first.total, first.echo_offset + 1), first.echo_limit)


def _numbers(pages: dict[int, Page]) -> list[int] | None:
    """All numbers on the planned pages, or None if one cannot be read."""
    plan = _plan(pages)
    planned = [page for offset, page in pages.items() if offset in plan]
    return [n for page in planned for n in page.numbers] if all(page.readable for page in planned) else None


def complete_race(pages: Iterable[Page]) -> Race | None:
    """The race that these pages make complete, if they do."""
    pages = list(pages)

    def of(dataset: str, round_: str) -> dict[int, Page]:
        return {p.page_offset: p for p in pages if (p.dataset, p.round) == (dataset, round_)}

    listed = {offset: page.race_round for offset, page in of("calendar", "").items() if page.listed}
    round_ = listed[min(listed)] if listed else None
    if round_ is None:
        return None
    lap_pages = of("laps", round_)
    completed, numbers, plan = _numbers(of("results", round_)), _numbers(lap_pages), _plan(lap_pages)
    if not completed or numbers is None or not plan or not lap_pages[0].whole_header:
        return None
    total, found = max(completed), set(numbers)
    fetched = sum(offset in plan for offset in lap_pages) == len(plan)
    if fetched and len(found) == total and all(1 <= n <= total for n in found):
        return Race(round_, total, plan)
    return None


def hold_until_complete(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new pages of one race to its state; the lap pages of the race, if that completes it."""
    published, held = state.get if state.exists else (False, [])
    pages = {page[:3]: page for page in (Page(*row) for row in held)}
    for batch in batches:
        for row in batch[list(TYPES)].itertuples(index=False, name=None) if not published else ():
            page = Page(*row)
            known = pages.get(page[:3])
            if known is None or (page.fetched, page.page_id) > (known.fetched, known.page_id):
                pages[page[:3]] = page._replace(numbers=[int(n) for n in page.numbers])
    race = None if published else complete_race(pages.values())
    if race:
        state.update((True, []))
        yield pd.DataFrame(
            [("laps", *key, race.round, p.page_offset, p.body, race.total_laps) for p in pages.values()
             if (p.dataset, p.round) == ("laps", race.round) and (p.page_offset == 0 or p.page_offset in race.plan)],
            columns=["dataset", *TARGET_KEY, "round", "page_offset", "body", "total_laps"])[COMPLETE.fieldNames()]
    elif not published:
        state.update((False, [tuple(page) for page in pages.values()]))


def _page(**known: Column) -> list[Column]:
    """All fields of a page; those not given are empty, never null, so that they keep their types in pandas."""
    empty = {"bigint": F.lit(0), "boolean": F.lit(False), "array<int>": F.array(), "string": F.lit(None)}
    return [F.coalesce(known.get(name, F.lit(None)).cast(kind), empty[kind].cast(kind)).alias(name)
            for name, kind in TYPES.items()]


def page_facts(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """What each successful page says about each race of ``wanted`` (series, season, circuit)."""
    own = {name: F.col(name) for name in ("dataset", "page_offset", "page_id")} | {"fetched": F.unix_micros("fetched_at")}

    calendar = documents.current_docs(responses.successful(responses.classify(
        pages.where("dataset = 'calendar' and page_offset is not null"))), "calendar").drop("circuit_id", "round").join(wanted, SEASON_KEY)
    here = F.get(F.filter(responses.races_of(F.col("doc")), lambda r: r["Circuit"]["circuitId"] == F.col("circuit_id")), 0)
    calendar = calendar.select(*TARGET_KEY, *_page(**own, round=F.lit(""), race_round=here["round"], listed=here.isNotNull()))

    race_pages = responses.successful(responses.classify(pages.where(
        "dataset in ('results', 'laps') and round is not null and page_offset is not null"))).join(wanted, TARGET_KEY, "left_semi")
    first = {name: F.get(responses.races_of(parse(F.when(F.col("dataset") == name, F.col("body")), schemas.page_schema(name))), 0)
             for name in ("results", "laps")}
    texts = F.coalesce(F.transform(first["results"]["Results"], lambda x: x["laps"]),
                       F.transform(first["laps"]["Laps"], lambda x: x["number"]), F.array().cast("array<string>"))
    numbers = F.transform(F.filter(texts, lambda t: t.isNotNull()), lambda t: int_text(t, "int"))
    header = F.lit(True)
    for name, _ in laps.HEADER_FIELDS:
        header = header & first["laps"][name].isNotNull()
    race_pages = race_pages.withColumn("meta", F.struct(*responses.meta_columns(F.col("probe.MRData"), F.col("page_offset"))))
    race_pages = race_pages.withColumn("numbers", numbers).select(*TARGET_KEY, *_page(
        **own, round=F.col("round"), body=F.when(F.col("dataset") == "laps", F.col("body")), whole_header=header,
        numbers=F.array_compact("numbers"), readable=F.forall("numbers", lambda n: n.isNotNull()),
        **{name: F.col(f"meta.{name}") for name in ("valid", "total", "echo_offset", "echo_limit")}))
    return calendar.unionByName(race_pages)


def documents_of(pages: DataFrame) -> DataFrame:
    """The laps documents of complete races from their lap pages."""
    docs = documents.current_docs(pages, "laps")
    totals = pages.select(*RACE_KEY, F.col("total_laps").cast("int").alias("total"), F.lit("complete").alias("status")).distinct()
    planned = documents.at_planned_offsets(docs, _planned(pages))
    return laps.laps_document(totals, laps.race_header(docs, totals), laps.merged_laps(laps.fragments(planned))).select(
        *laps_document_schema().fieldNames())


def _planned(pages: DataFrame) -> DataFrame:
    meta = responses.classify(pages.withColumn("status", F.lit(200)))
    return paging.page_plan(meta.select("*", *responses.meta_columns(F.col("probe.MRData"), F.col("page_offset"))))


class LapsStream:
    def __init__(self, inputs: Inputs, lake_root: str):
        self.inputs, self.root = inputs, lake_root.rstrip("/")

    def wanted(self) -> DataFrame:
        """Races of the laps work keys that the lake does not hold yet."""
        keys = targets.pending_keys(targets.work_keys(self.inputs.ingest_targets),
                                    lake_source.published_keys(self.inputs.lake_listing))
        return keys.where("dataset = 'laps'").select(*TARGET_KEY).distinct()

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        pages = f"{self.root}/complete_pages/batch={batch_id}"
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(pages)
        documents_of(batch.sparkSession.read.schema(COMPLETE).parquet(pages)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(f"{self.root}/documents/batch={batch_id}")

    def run(self, source: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Process everything available under ``source`` and stop; a later call
        with the same checkpoint continues where this one ended."""
        checkpoint_root(self.inputs.spark)
        facts = page_facts(fetched_pages_stream(self.inputs.spark, source, files_per_batch), self.wanted())
        races = facts.groupBy(*TARGET_KEY).applyInPandasWithState(
            hold_until_complete, COMPLETE, STATE, "append", GroupStateTimeout.NoTimeout)
        query = races.writeStream.foreachBatch(self.publish).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
        query.awaitTermination()
        return query

    def results(self) -> DataFrame:
        docs = read_or_empty(self.inputs.spark, f"{self.root}/documents", laps_document_schema())
        return docs.select(*TARGET_KEY, "round", F.col("totalLaps").alias("total_laps"), F.col("raceName").alias("race_name"),
                           F.col("date").alias("race_date"), F.col("time").alias("race_time"), F.col("Laps").alias("laps"))
