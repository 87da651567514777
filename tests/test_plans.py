"""Physical plans: pruned scans, pushed filters, no Python evaluation."""

import pytest

from paddock.plans import queries as q


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["lap_completeness", "merged_laps", "combine_pages", "page_chain",
                                  "normalised_weather", "tyre_compounds", "tyre_preview",
                                  "calendar_job", "results_job"])
def test_no_python_in_report_plans(spark, data_root, capsys, name):
    text = plan_text(getattr(q, name)(spark, f"{data_root}/sf0.01"), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, data_root, capsys):
    text = plan_text(q.nan_to_null(spark, f"{data_root}/sf0.01"), capsys)
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "air_temp" in schema_line and "humidity" not in schema_line and "note" not in schema_line


def test_dataset_filter_reaches_scan(spark, data_root, capsys):
    text = plan_text(q.unwrap_races_strict(spark, f"{data_root}/sf0.01"), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("dataset" in line and "calendar" in line for line in pushed)


@pytest.mark.parametrize("name, dataset", [("calendar_races", "calendar"), ("result_rows", "results"),
                                           ("pit_stop_rows", "pit_stops")])
def test_only_the_wanted_dataset_is_read(spark, data_root, capsys, name, dataset):
    text = plan_text(getattr(q, name)(spark, f"{data_root}/sf0.01"), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all(f"EqualTo(dataset,{dataset})" in line for line in pushed)


def test_preview_uses_group_limit(spark, data_root, capsys):
    text = plan_text(q.tyre_preview(spark, f"{data_root}/sf0.01"), capsys)
    assert "WindowGroupLimit" in text
