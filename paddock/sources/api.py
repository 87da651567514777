"""Fetching pages from the paged HTTP API on executors.

A DataFrame of requests (key columns, ``page_offset`` and ``url``) goes in;
fetched rows in the fetched-pages schema come out. Requests are spread over
at most ``concurrency`` tasks, and each task paces its own requests, so the
API sees at most ``concurrency / pause_s`` requests per second however many
executors there are. A 429, a 5xx or a timeout is retried with exponential
backoff up to ``attempts`` times; every attempt is a row, so the outcome
classification downstream sees exactly what happened.

The transport is injected: ``UrlTransport`` speaks HTTP(S) through the
standard library, ``ReplayTransport`` reads recorded responses from a
folder laid out by URL, so the connector can be exercised without a server.

Fetches are side effects, and a task retried after an executor loss fetches
again; the result must therefore be written out before it is used (see
``fetch_to_table``), and repeated copies are reconciled downstream, where one
current copy per page is kept.
"""

from __future__ import annotations

import re
import sys
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas

REQUEST_COLUMNS = ["dataset", "series_id", "season", "circuit_id", "round", "page_offset", "url"]
_FETCHED = ("dataset string, series_id string, season int, circuit_id string, round string, "
            "page_offset bigint, url string, attempt int, status int, body string, error string, "
            "fetched_at timestamp")


def replay_key(url: str) -> str:
    """Relative path of a recorded response: the URL without its scheme,
    with ``?`` as a folder separator."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "", url).replace("?", "/")


def replay_key_column(url):
    return F.regexp_replace(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), r"\?", "/")


@dataclass
class UrlTransport:
    """HTTP(S) GET through urllib; returns (status, body, error)."""

    timeout_s: float = 30.0
    user_agent: str = "paddock-fetch"

    def __call__(self, url: str):
        import http.client
        import urllib.error
        import urllib.request
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, f"{exc.code} {exc.reason}"
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


@dataclass
class ReplayTransport:
    """Recorded responses under ``root``; a missing recording is a 404."""

    root: str

    def __call__(self, url: str):
        import os
        path = os.path.join(self.root.removeprefix("file:"), replay_key(url))
        if not os.path.exists(path):
            return 404, None, "404 Not Found"
        with open(path, encoding="utf-8") as f:
            return 200, f.read(), None


def _retryable(status) -> bool:
    return status is None or status == 429 or status >= 500


def fetch_pages(requests: DataFrame, transport, concurrency: int = 4, attempts: int = 3,
                pause_s: float = 2.0, backoff_s: float = 5.0) -> DataFrame:
    """Fetch every request; one output row per attempt."""
    import pyarrow as pa
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    out_schema = _parse_datatype_string(_FETCHED)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        from datetime import datetime, timezone
        for batch in batches:
            for r in batch.to_pylist():
                rows = []
                for attempt in range(1, attempts + 1):
                    status, body, error = transport(r["url"])
                    rows.append({**r, "attempt": attempt, "status": status, "body": body,
                                 "error": error, "fetched_at": datetime.now(timezone.utc)})
                    if pause_s:
                        time.sleep(pause_s)
                    if not _retryable(status) or attempt == attempts:
                        break
                    time.sleep(backoff_s * (2 ** (attempt - 1)))
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    spread = requests.select(*REQUEST_COLUMNS).repartition(concurrency)
    return spread.mapInArrow(run, out_schema)


def answers(requests: DataFrame, transport, run_id: int, **options) -> DataFrame:
    """Fetch every request; the answers as fetched-pages rows of run ``run_id``."""
    return fetch_pages(requests, transport, **options).select(
        F.xxhash64(F.lit(run_id), "url", "attempt", "fetched_at").alias("page_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), "dataset", "series_id", "season",
        "circuit_id", "round", "page_offset", "attempt", "status", "body", "error", "fetched_at")


def fetch_to_table(requests: DataFrame, transport, path: str, run_id: int, **options) -> DataFrame:
    """Fetch, append the rows to the fetched-pages table at ``path`` and
    return what was written; nothing is fetched twice by later actions."""
    answers(requests, transport, run_id, **options).write.mode("append").parquet(path)
    written = requests.sparkSession.read.schema(schemas.API_PAGES).parquet(path)
    return written.where(F.col("run_id") == run_id)
