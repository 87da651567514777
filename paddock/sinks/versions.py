"""Tables that change together, in versions that appear whole.

A write puts its rows into folders of their own, which no reader looks at yet.
Then one small file, the version's manifest, names the folders of every table.
Once it is there the version is complete; if a run stops before, what it wrote
belongs to no version. Earlier manifests stay, so earlier versions can still be read.

There is one writer at a time. The root is a folder or a bucket.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.sinks.files import Files


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), Files(root.rstrip("/"))

    def history(self) -> list[dict]:
        """The manifests of all versions, oldest first."""
        found: list[dict] = []
        while text := self.files.read(f"manifests/{len(found)}.json"):
            found.append(json.loads(text))
        return found

    def versions(self) -> list[int]:
        return [m["version"] for m in self.history()]

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, version: int, added: dict[str, DataFrame], replaced: dict[str, DataFrame]) -> bool:
        """Make ``version`` from the newest one: add rows to some tables, replace others.

        Does nothing if there is such a version already, so a run can be repeated.
        """
        history = self.history()
        if any(m["version"] == version for m in history):
            return False
        tables = dict(history[-1]["tables"]) if history else {}
        for name, rows in (added | replaced).items():
            kept = tables[name]["folders"] if name in added and name in tables else []
            tables[name] = {"schema": rows.schema.json(), "folders": [*kept, self._write(name, rows)]}
        self.files.write(f"manifests/{len(history)}.json", json.dumps({"version": version, "tables": tables}).encode())
        return True

    def read(self, name: str, schema: StructType, version: int | None = None) -> DataFrame:
        """A table as it was in ``version``, or is now; no rows if it was never written."""
        manifests = [m for m in self.history() if version in (None, m["version"])]
        table = manifests[-1]["tables"].get(name) if manifests else None
        return self._rows(table, table["folders"]) if table else self.spark.createDataFrame([], schema)

    def additions(self, name: str) -> list[tuple[int, DataFrame]]:
        """For each version that wrote to a table, the version and the rows it wrote."""
        found, known = [], set()
        for manifest in self.history():
            table = manifest["tables"].get(name, {"folders": []})
            if new := [f for f in table["folders"] if f not in known]:
                found.append((manifest["version"], self._rows(table, new)))
                known.update(new)
        return found

    def _rows(self, table: dict, folders: list[str]) -> DataFrame:
        written = self.spark.read.schema(StructType.fromJson(json.loads(table["schema"])))
        return reduce(DataFrame.unionByName, (written.parquet(f"{self.root}/{f}") for f in folders))
