"""Fetched rows in a table bucketed by page, for lakes whose page bodies are read again and again.

All copies of a page lie in one bucket. So the current copy of each page is
chosen where the bodies lie, and joins with page plans move the plans to them:
no body is shuffled after it was stored once.

Rows are only ever added. A page with very many copies may fill several files,
but one task reads its bucket; that task holds one copy at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock import schemas
from paddock.operators import paging, responses
from paddock.operators.keys import PAGE_KEY

STORED = StructType([*schemas.API_PAGES.fields]).add("page_key", StringType())


def page_key() -> Column:
    """One text for each page; absent parts are left out, so null equals null."""
    return F.to_json(F.struct(*PAGE_KEY))


class PageStore:
    """The store at ``path``, known to this session as table ``name``.

    ``buckets`` is fixed when a store is first written: choose it so that a
    bucket's bodies suit one task, and name the same number ever after.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int):
        self.spark, self.name, self.buckets = spark, name, buckets
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet "
                  f"CLUSTERED BY (page_key) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, rows: DataFrame) -> None:
        keyed = rows.select(*schemas.API_PAGES.fieldNames(), page_key().alias("page_key"))
        keyed.hint("rebalance", self.buckets, "page_key").write.insertInto(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def current(self, which: str = "true") -> DataFrame:
        """The current copy of each page that meets the SQL condition ``which``, with its ``page_key``."""
        return responses.current_pages(responses.classify(self.rows().where(which)), ["page_key", *PAGE_KEY])

    def planned(self) -> DataFrame:
        """The current copies that belong to their request's page plan."""
        plan = paging.page_plan(responses.current_meta(self.current("page_offset = 0")))
        return self.current().join(plan.select(page_key().alias("page_key")).hint("merge"), "page_key", "left_semi")
