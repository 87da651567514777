"""Fetched pages stored by page: same copies as without the store, and no body moves."""

# The calendars and races in this module are made up for the tests.

import re

from made_up_api import api_rows, envelope, race

from paddock.operators.keys import PAGE_KEY
from paddock.plans.context import Derived
from paddock.sources.page_store import PageStore
from paddock.sources.tables import Inputs


def shuffled(df):
    """The columns that each shuffle of the plan carries."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    return [re.sub(r"#\d+L?", "", columns) for columns in re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan, re.M)]


def test_current_copies_are_chosen_without_moving_bodies(spark, data_root, tmp_path):
    api = Inputs(spark, f"{data_root}/sf0.01").api_pages
    store = PageStore(spark, f"{tmp_path}/pages", "pages_in_two_steps", 4)
    for part in ("run_id % 2 = 0", "run_id % 2 <> 0 or run_id is null"):
        store.add(api.where(part))
    d = Derived(Inputs(spark, f"{data_root}/sf0.01"), materialize=False)
    rows = lambda df: sorted(map(str, df.select(*PAGE_KEY, "page_id", "copies", "same_body").collect()))
    assert rows(store.current()) == rows(d.current)
    assert shuffled(store.current()) == []
    assert len(shuffled(d.current)) == 1


def test_planned_pages_join_where_the_bodies_lie(spark, tmp_path):
    store = PageStore(spark, f"{tmp_path}/pages", "pages_with_plan", 4)
    assert store.planned().count() == 0
    body = lambda offset: envelope([race("1")], total="2", limit="1", offset=offset)
    rows = [{"page_id": 1, "dataset": "calendar", "body": body("0")}, {"page_id": 2, "dataset": "calendar", "body": body("0")},
            {"page_id": 3, "dataset": "calendar", "body": body("1"), "page_offset": 1},
            {"page_id": 4, "dataset": "calendar", "body": body("7"), "page_offset": 7},
            {"page_id": 5, "dataset": "results", "status": 500}]
    store.add(api_rows(spark, rows))
    again = PageStore(spark, f"{tmp_path}/pages", "pages_seen_by_another_session", 4)
    assert sorted((r.page_offset, r.page_id, r.copies) for r in again.planned().collect()) == [(0, 2, 2), (1, 3, 1)]
    assert again.rows().count() == len(rows)
    assert shuffled(again.planned()) == ["page_key"]
