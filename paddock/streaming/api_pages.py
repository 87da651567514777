"""The paged API as a stream of fetched pages.

The stream goes in waves. A wave asks for a bounded number of pages: first pages
of new requests, the page after each one that announced more, and failed pages
again. Each wave is written down before it is asked for, and each answer before
it is handed on. So the stream's position is just the number of a wave, and a
run that stops at any point goes on where it was without asking for a page that
it has an answer to.

Rows have the columns of the fetched-pages table, failed answers included, with
the wave as run_id. They can feed the raw landing and the laps stream directly.
"""

from __future__ import annotations

import hashlib
import json
import sys
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from paddock import schemas
from paddock.sinks import files
from paddock.sources import api

DEFAULT_LIMIT = 100


@dataclass(frozen=True)
class Page:
    """One page to ask for; ``url`` lacks the offset."""

    dataset: str
    series_id: str
    season: int
    circuit_id: str | None
    round: str | None
    url: str
    page_offset: int = 0
    attempt: int = 1

    @property
    def address(self) -> str:
        return f"{self.url}&offset={self.page_offset}"

    @property
    def name(self) -> str:
        return hashlib.sha256(f"{self.address} {self.attempt}".encode()).hexdigest()


def page_after(body: str | None, page: Page) -> tuple[bool, int | None]:
    """Whether an answer is a page, and the offset of the next one if it announces more."""
    try:
        meta = json.loads(body or "")["MRData"]
        if not isinstance(meta["RaceTable"]["Races"], list):
            return False, None
        limit, total = int(meta.get("limit") or DEFAULT_LIMIT), int(meta.get("total") or 0)
        following = int(meta.get("offset") or page.page_offset) + limit
    except (ValueError, KeyError, TypeError, AttributeError):
        return False, None
    # a page that leads back, or nowhere, ends its request
    return True, following if page.page_offset < following < total and limit > 0 else None


class Waves:
    """The plan of every wave and the answers to its pages, as files under one root."""

    def __init__(self, root: str, requests: list[Page], pages: int, attempts: int):
        self.files, self.requests, self.pages, self.attempts = files.Files(root), requests, pages, attempts

    def plan(self, wave: int) -> dict | None:
        text = self.files.read(f"waves/{wave}.json")
        return json.loads(text) if text else None

    def answer(self, wave: int, page: Page) -> dict | None:
        text = self.files.read(f"answers/{wave}/{page.name}.json")
        return json.loads(text) if text else None

    def following(self, wave: int, plan: dict) -> dict | None:
        """The plan after this one, or None while one of its pages has no answer."""
        waiting = [Page(**p) for p in plan["waiting"]]
        for page in (Page(**p) for p in plan["pages"]):
            answer = self.answer(wave, page)
            if answer is None:
                return None
            good, offset = page_after(answer["body"], page) if answer["status"] == 200 else (False, None)
            if good and offset is not None:
                waiting.append(Page(**{**asdict(page), "page_offset": offset, "attempt": 1}))
            elif not good and page.attempt < self.attempts:
                waiting.append(Page(**{**asdict(page), "attempt": page.attempt + 1}))
        new = self.requests[plan["begun"]:plan["begun"] + max(0, self.pages - len(waiting))]
        waiting += new
        return {"pages": [asdict(p) for p in waiting[:self.pages]], "waiting": [asdict(p) for p in waiting[self.pages:]],
                "begun": plan["begun"] + len(new)}

    def newest(self, known: int) -> int:
        """The last wave to read: the one in work, or the next if that is answered in full."""
        while self.plan(known + 1) is not None:
            known += 1
        plan = self.plan(known) or {"pages": [], "waiting": [], "begun": 0}
        following = self.following(known, plan)
        if following is None or not following["pages"]:
            return known
        self.files.write(f"waves/{known + 1}.json", json.dumps(following).encode())
        return known + 1


@dataclass
class _Share(InputPartition):
    """The pages of one wave that one task asks for."""

    wave: int
    pages: list[Page]


class _Reader(DataSourceStreamReader):
    def __init__(self, waves: Waves, transport: Callable, workers: int, pause_s: float):
        self.waves, self.transport, self.workers, self.pause_s = waves, transport, workers, pause_s
        self.known = 0

    def initialOffset(self) -> dict:
        return {"wave": 0}

    def latestOffset(self) -> dict:
        self.known = self.waves.newest(self.known)
        return {"wave": self.known}

    def partitions(self, start: dict, end: dict) -> list[_Share]:
        shares = []
        for wave in range(start["wave"] + 1, end["wave"] + 1):
            pages = [Page(**p) for p in self.waves.plan(wave)["pages"]]
            shares += [_Share(wave, pages[i::self.workers]) for i in range(min(self.workers, len(pages)))]
        return shares

    def read(self, partition: _Share):
        for page in partition.pages:
            answer = self.waves.answer(partition.wave, page)
            if answer is None:
                status, body, error = self.transport(page.address)
                answer = {"status": status, "body": body, "error": error, "at": datetime.now(timezone.utc).isoformat()}
                self.waves.files.write(f"answers/{partition.wave}/{page.name}.json", json.dumps(answer).encode())
                time.sleep(self.pause_s)
            yield (int(page.name[:15], 16), partition.wave, page.dataset, page.series_id, page.season, page.circuit_id, page.round,
                   page.page_offset, page.attempt, answer["status"], answer["body"], answer["error"],
                   datetime.fromisoformat(answer["at"]))


def page_stream(spark: SparkSession, requests: DataFrame, transport: Callable, root: str, pages: int = 500,
                workers: int = 4, pause_s: float = 2.0, attempts: int = 3) -> DataFrame:
    """A stream of the answers to ``requests`` and to all pages that these announce.

    ``requests`` has the request key and ``url``, with everything but the offset.
    ``root`` keeps waves and answers, and belongs to one set of requests. A wave has
    at most ``pages`` pages, which ``workers`` tasks ask for, each with a
    pause after every request. ``transport`` takes an address and returns status,
    body and error, as those in ``paddock.sources.api`` do.
    """
    for module in (sys.modules[__name__], files, api):
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(module)
    columns = ["dataset", "series_id", "season", "circuit_id", "round", "url"]
    # an API that is asked every few seconds answers far fewer requests than fit here
    asked = [Page(**row.asDict()) for row in requests.select(*columns).distinct().orderBy(*columns).collect()]
    waves = Waves(root, asked, pages, attempts)

    class PagedApi(DataSource):
        @classmethod
        def name(cls):
            return "paged_api"

        def schema(self):
            return schemas.API_PAGES

        def streamReader(self, schema):
            return _Reader(waves, transport, workers, pause_s)

    spark.dataSource.register(PagedApi)
    return spark.readStream.format("paged_api").load()
