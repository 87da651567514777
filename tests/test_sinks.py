"""Lake writers: partitioned overwrite, insert-only publish, staging, objects."""

# All rows, documents and names in this module are made up for the tests.

import json
import sys
import tempfile

from pyspark import cloudpickle

from paddock import schemas
from paddock.sinks import objects
from paddock.sinks.lake import Staging, land, publish_absent, read_or_empty, replace_table
from paddock.sinks.objects import export_objects, read_objects

from made_up_api import api_rows, envelope, race


def test_a_replaced_table_keeps_no_old_season(spark, tmp_path):
    rows = spark.createDataFrame([("s1", 2020, 1), ("s1", 2021, 2)], "series_id string, season int, lap int")
    for kept in (rows, rows.where("season = 2021")):
        replace_table(kept, f"{tmp_path}/t", ["series_id", "season"])
    assert [r["season"] for r in read_or_empty(spark, f"{tmp_path}/t", rows.schema).collect()] == [2021]


def test_land_replaces_only_written_keys(spark):
    path = tempfile.mkdtemp(prefix="paddock-test-") + "/t"
    a = spark.createDataFrame([("s1", 2020, 0, 1), ("s1", 2021, 0, 2)], "series_id string, season int, page_offset bigint, page_id bigint")
    b = spark.createDataFrame([("s1", 2021, 0, 3), ("s1", 2021, 100, 4)], a.schema)
    land(a, path, ["series_id", "season"])
    land(b, path, ["series_id", "season"])
    land(spark.createDataFrame([], a.schema), path, ["series_id", "season"])
    got = sorted(tuple(r) for r in read_or_empty(spark, path, a.schema).select(*a.columns).collect())
    assert got == [("s1", 2020, 0, 1), ("s1", 2021, 0, 3), ("s1", 2021, 100, 4)]


def test_publish_absent_never_replaces(spark):
    path = tempfile.mkdtemp(prefix="paddock-test-") + "/docs"
    schema = "k string, season int, v string"
    first = spark.createDataFrame([("a", 1, "old")], schema)
    publish_absent(first, spark.createDataFrame([], "k string"), ["k"], path, ["season"])
    existing = read_or_empty(spark, path, first.schema, "json")
    second = spark.createDataFrame([("a", 1, "new"), ("b", 1, None)], schema)
    publish_absent(second, existing.select("k"), ["k"], path, ["season"])
    got = sorted(tuple(r) for r in read_or_empty(spark, path, first.schema, "json").select("k", "v").collect())
    assert got == [("a", "old"), ("b", None)]
    raw = spark.read.text(path).collect()
    assert any('"v":null' in r.value for r in raw)


def test_staging_generations_drop_published(spark):
    root = tempfile.mkdtemp(prefix="paddock-test-") + "/staging"
    st = Staging(spark, root, schemas.API_PAGES)
    rows = api_rows(spark, [
        {"page_id": 1, "dataset": "laps", "round": "1", "body": envelope([race()])},
        {"page_id": 2, "dataset": "laps", "round": "2", "body": envelope([race()])},
        {"page_id": 3, "dataset": "laps", "round": "2", "body": envelope([race()])}])
    key = ["series_id", "season", "circuit_id", "round"]
    none = spark.createDataFrame([], "series_id string, season int, circuit_id string, round string")
    st.write_generation(rows, none, key, key + ["dataset", "page_offset"])
    st.write_generation(rows, none, key, key + ["dataset", "page_offset"])
    assert sorted(r.page_id for r in st.read().collect()) == [1, 3]
    published = spark.createDataFrame([("s1", 2024, "c1", "1")], none.schema)
    st.write_generation(rows.limit(0), published, key, key + ["dataset", "page_offset"])
    assert sorted(r.page_id for r in st.read().collect()) == [3]


def test_an_unfinished_staging_write_is_not_read(spark, tmp_path):
    st = Staging(spark, str(tmp_path), schemas.API_PAGES)
    one, two = (api_rows(spark, [{"page_id": i, "dataset": "laps", "round": str(i), "body": "{}"}]) for i in (1, 2))
    key = ["series_id", "season", "circuit_id", "round"]
    none = spark.createDataFrame([], "series_id string, season int, circuit_id string, round string")
    st.write_generation(one, none, key, key + ["dataset", "page_offset"])
    two.write.parquet(f"{tmp_path}/rows/g=2")  # the run stopped before it finished
    assert [r.page_id for r in st.read().collect()] == [1]
    st.write_generation(two, none, key, key + ["dataset", "page_offset"])
    assert sorted(r.page_id for r in st.read().collect()) == [1, 2]


def test_objects_at_exact_keys(spark):
    root = tempfile.mkdtemp(prefix="paddock-test-")
    docs = spark.createDataFrame(
        [("bronze/laps/s/2024/c/1/laps.json", json.dumps({"a": None, "b": "São"}, ensure_ascii=False)),
         ("bronze/calendar/s/2024/calendar_100.json", "{}")], "object_key string, document string")
    export_objects(docs, root)
    export_objects(docs, root)
    got = {r.object_key: r.document for r in read_objects(spark, root).collect()}
    assert set(got) == {"bronze/laps/s/2024/c/1/laps.json", "bronze/calendar/s/2024/calendar_100.json"}
    assert json.loads(got["bronze/laps/s/2024/c/1/laps.json"]) == {"a": None, "b": "São"}


class _Measured(objects._ObjectWriter):
    """Writes how many bytes of documents the task held at most."""

    def write(self, iterator):
        import pyarrow as pa
        most = max(pa.total_allocated_bytes() for _ in iterator)
        self.files.write("most", str(most).encode())
        return objects._Written(0)


def test_a_writer_holds_few_documents_at_once(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    monkeypatch.setattr(objects, "_ObjectWriter", _Measured)
    before = spark.conf.get(objects.BATCH)
    docs = spark.range(0, 640, 1, 1).selectExpr("string(id) AS object_key", "repeat('x', 100000) AS document")
    objects.export_objects(docs, str(tmp_path))
    assert int((tmp_path / "most").read_text()) < 16_000_000
    assert spark.conf.get(objects.BATCH) == before
