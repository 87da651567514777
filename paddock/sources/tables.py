"""Reading the input tables with their declared schemas.

Every table is read with the schema in :mod:`paddock.schemas`: extra columns are
ignored, and Catalyst prunes columns and pushes filters into the Parquet scan.
Session exports differ in the lap columns they have, so ``session_laps`` keeps
only the declared columns that its files hold; the others stay absent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock import schemas
from paddock.session import apply_defaults

#: Tables whose absent columns stay absent instead of being read as nulls.
VARYING = {"session_laps"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` read with its declared schema."""
    path, schema = f"{root.rstrip('/')}/{name}.parquet", schemas.TABLES[name]
    if name in VARYING:
        present = set(spark.read.parquet(path).columns)
        schema = StructType([f for f in schema.fields if f.name in present])
    return spark.read.schema(schema).parquet(path)


@dataclass
class Inputs:
    """The tables of one data folder, read lazily and at most once each."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        apply_defaults(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def ingest_targets(self) -> DataFrame:
        return self.table("ingest_targets")

    @property
    def lake_listing(self) -> DataFrame:
        return self.table("lake_listing")

    @property
    def circuits(self) -> DataFrame:
        return self.table("circuits")

    @property
    def session_meta(self) -> DataFrame:
        return self.table("session_meta")

    @property
    def weather_samples(self) -> DataFrame:
        return self.table("weather_samples")

    @property
    def session_laps(self) -> DataFrame:
        return self.table("session_laps")
