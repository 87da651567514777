"""The paged API as a table: Spark asks only for what a query needs.

Filters on the request columns (``dataset``, ``series_id``, ``season``,
``circuit_id``, ``round``) drop requests before any is made. A request starts at its
first page and follows the pages that the answers announce.

Every scan asks again, and so does a task that is run again: write the rows to the
fetched-pages table once, and use ``paddock.streaming.api_pages`` for fetches that
must resume. Failed answers are rows too; a null request column matches no filter.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from paddock import schemas
from paddock.sinks import files
from paddock.sources import api
from paddock.streaming import api_pages
from paddock.streaming.api_pages import Page, page_after

REQUEST_COLUMNS = ["dataset", "series_id", "season", "circuit_id", "round"]


@dataclass
class _Share(InputPartition):
    """The requests that one task makes."""

    requests: list[Page]


class _Reader(DataSourceReader):
    def __init__(self, requests: list[Page], transport: Callable, workers: int, pause_s: float, attempts: int):
        self.requests, self.transport = requests, transport
        self.workers, self.pause_s, self.attempts = workers, pause_s, attempts

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In)) and one.attribute[0] in REQUEST_COLUMNS:
                wanted = one.value if isinstance(one, In) else [one.value]
                self.requests = [r for r in self.requests if getattr(r, one.attribute[0]) in wanted and
                                 getattr(r, one.attribute[0]) is not None]
            else:
                yield one

    def partitions(self) -> list[_Share]:
        return [_Share(self.requests[i::self.workers]) for i in range(max(1, min(self.workers, len(self.requests))))]

    def read(self, partition: _Share) -> Iterator[tuple]:
        for request in partition.requests:
            page: Page | None = request
            while page is not None:
                status, body, error = self.transport(page.address)
                yield (int(page.name[:15], 16), 0, page.dataset, page.series_id, page.season, page.circuit_id, page.round,
                       page.page_offset, page.attempt, status, body, error, datetime.now(timezone.utc))
                time.sleep(self.pause_s)
                good, following = page_after(body, page) if status == 200 else (False, None)
                if good:
                    page = None if following is None else replace(page, page_offset=following, attempt=1)
                else:
                    page = replace(page, attempt=page.attempt + 1) if page.attempt < self.attempts else None


def api_table(spark: SparkSession, requests: DataFrame, transport: Callable, workers: int = 4,
              pause_s: float = 2.0, attempts: int = 3) -> DataFrame:
    """The answers to ``requests``, as a table with the columns of the fetched pages.

    ``requests`` has the request columns and ``url``, with everything but the offset.
    ``workers`` tasks ask, each with a pause after every request. The session needs
    ``spark.sql.python.filterPushdown.enabled``, which ``build_session`` sets.
    """
    from pyspark import cloudpickle
    for module in (sys.modules[__name__], api_pages, files, api):
        cloudpickle.register_pickle_by_value(module)
    columns = [*REQUEST_COLUMNS, "url"]
    # an API that is asked every few seconds answers far fewer requests than fit here
    asked = [Page(**row.asDict()) for row in requests.select(*columns).distinct().orderBy(*columns).collect()]

    class ApiTable(DataSource):
        @classmethod
        def name(cls):
            return "paged_api_table"

        def schema(self):
            return schemas.API_PAGES

        def reader(self, schema):
            return _Reader(list(asked), transport, workers, pause_s, attempts)

    spark.dataSource.register(ApiTable)
    return spark.read.format("paged_api_table").load()
