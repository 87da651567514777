"""Fetching with many workers that share one request budget.

An API's rate limit holds for all workers together, and a 429 tells all of them to
wait. When a request may start thus depends on the answer to the one before,
whoever made it. So the workers, tasks of one barrier stage, take turns: the one
whose turn it is makes some requests, then tells all others when the next may
start. Handing over takes about a second, so each round of turns is twice as long
as the one before.

Every answer is written to a journal before another request is made, as a line of
the worker's file (in a store, whose objects cannot grow, as an object). A run that
stops at any point and is started again makes only the requests that are still open.
"""

from __future__ import annotations

import hashlib
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from itertools import islice
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import responses
from paddock.operators.keys import PAGE_KEY, join_null_safe
from paddock.sinks import files
from paddock.sinks.lake import read_or_empty
from paddock.streaming import api_pages

#: Pages that a worker asks for in its first turn.
TURN = 50


class WallClock:
    """Waits in real time. Times are seconds since 1970."""

    def wait_until(self, moment: float) -> float:
        time.sleep(max(0.0, moment - time.time()))
        return time.time()


class SimulatedClock:
    """Every wait is over at once, and answers take no time."""

    def wait_until(self, moment: float) -> float:
        return moment


class Live:
    """Asks an API through a transport, which takes an address and returns status, body and error."""

    def __init__(self, transport: Callable):
        self.transport = transport

    def __call__(self, request: dict, answer: int) -> dict:
        status, body, error = self.transport(request["url"])
        page = api_pages.Page(*(request[c] for c in PAGE_KEY[:-1]), request["url"], request["page_offset"])
        name = hashlib.sha256(f"{request['url']} {answer}".encode()).hexdigest()
        return {"page_id": int(name[:15], 16), "status": status, "body": body, "error": error,
                "good": status == 200 and api_pages.page_after(body, page)[0]}


class SharedBudget:
    """Fetches pages at one pace for all workers.

    ``ask`` takes a request and the number of its answer, from 1, and returns
    page_id, status, body, error and ``good``. A page is asked for until it has a
    good answer, at most ``attempts`` times; requests may hold an ``attempts`` of their own.
    """

    def __init__(self, ask: Callable[[dict, int], dict], journal: str, clock=None, workers: int = 3,
                 attempts: int = 3, pause_s: float = 2.0, pause_after_429_s: float = 30.0):
        self.ask, self.journal, self.clock = ask, journal, clock or WallClock()
        self.workers, self.attempts, self.pause_s, self.pause_after_429_s = workers, attempts, pause_s, pause_after_429_s

    def answers(self, spark) -> DataFrame:
        """All answers so far, as fetched-pages rows; ``attempt`` numbers those of a page."""
        # a line that a stop cut off is read as nulls
        return read_or_empty(spark, self.journal, schemas.API_PAGES, "json").where(F.col("page_id").isNotNull())

    def _pause(self, status: int | None) -> float:
        return self.pause_after_429_s if status == 429 else self.pause_s

    def _serve(self, request: dict, free_at: float, store: files.Files, name: str) -> tuple[float, bool]:
        """Make one request; when the next may start, and whether this page needs another."""
        started = self.clock.wait_until(free_at)
        answer = request["answered"] + 1
        got = self.ask(request, answer)
        row = {c: request[c] for c in PAGE_KEY} | {c: got[c] for c in ("page_id", "status", "body", "error")}
        row |= {"run_id": 0, "attempt": answer, "fetched_at": datetime.fromtimestamp(started, timezone.utc).isoformat()}
        alone = hashlib.sha256(json.dumps([request[c] for c in PAGE_KEY] + [answer]).encode()).hexdigest()
        store.append(name, json.dumps(row | {"good": bool(got["good"])}).encode(), f"{alone}.json")
        request["answered"] = answer
        return started + self._pause(got["status"]), not got["good"] and answer < request["attempts"]

    def _open(self, batches, store: files.Files, name: str) -> tuple[Iterator[dict], float]:
        """The requests without those that this task answered before it was run again, and when the next may start."""
        known, free_at = {}, 0.0
        for line in store.lines(name):
            try:
                row = json.loads(line)
            except ValueError:  # cut off
                continue
            known[tuple(row[c] for c in PAGE_KEY)] = row["attempt"], row["good"]
            free_at = max(free_at, datetime.fromisoformat(row["fetched_at"]).timestamp() + self._pause(row["status"]))
        if known:
            store.append(name, b"", name)  # what follows starts on a line of its own

        def requests():
            for request in (r for batch in batches for r in batch.to_pylist()):
                answered, good = known.get(tuple(request[c] for c in PAGE_KEY), (request["answered"], False))
                if not good and answered < request["attempts"]:
                    yield request | {"answered": answered}
        return requests(), free_at

    def _work(self, batches, free_at: float, run: str):
        import pyarrow as pa
        from pyspark import BarrierTaskContext
        context, store = BarrierTaskContext.get(), files.Files(self.journal)
        me, made, turn, over = context.partitionId(), 0, 0, False
        name = f"{run}-{me}.json"
        mine, earlier = self._open(batches, store, name)
        free_at = max(free_at, earlier)
        while True:
            news = [json.loads(m) for m in context.allGather(json.dumps([free_at, over]))]
            free_at = max(n[0] for n in news)
            if all(n[1] for n in news):
                break
            if turn % len(news) == me and not over:
                pages = TURN * 2 ** (turn // len(news))
                asked = 0
                for asked, request in enumerate(islice(mine, pages), 1):
                    again = True
                    while again:
                        free_at, again = self._serve(request, free_at, store, name)
                        made += 1
                over = asked < pages
            turn += 1
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.int64())], ["made"])

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Ask for every page that has no good answer yet; returns the answers to all ``requests``.

        ``requests`` has the page key, url and whatever else ``ask`` needs.
        """
        from pyspark import cloudpickle
        for module in (sys.modules[__name__], files, api_pages):
            cloudpickle.register_pickle_by_value(module)
        spark = requests.sparkSession
        before = self.answers(spark)
        pause = F.when(F.col("status") == 429, self.pause_after_429_s).otherwise(self.pause_s)
        free_at = before.agg(F.max(F.unix_micros("fetched_at") / 1e6 + pause)).first()[0] or 0.0
        past = responses.classify(before).groupBy(*PAGE_KEY).agg(
            F.max("attempt").alias("answered"), F.bool_or(F.col("outcome") == "ok").alias("done"))
        limit = F.col("attempts") if "attempts" in requests.columns else F.lit(self.attempts)
        open_ = join_null_safe(requests, past, PAGE_KEY, "left").withColumns(
            {"answered": F.coalesce("answered", F.lit(0)), "attempts": limit}
        ).where("done is not true and answered < attempts")
        run = uuid.uuid4().hex
        open_.repartition(self.workers).mapInArrow(lambda batches: self._work(batches, free_at, run), "made long", barrier=True).collect()
        return join_null_safe(self.answers(spark), requests, PAGE_KEY, "left_semi")
