"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from skytab.plans import charts, preparation, profiling, studies


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(query) -> str:
        query(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(charts.sky_map_density)
    assert "ReadSchema: struct<r:double,ra:double,dec:double,class:string>" in plan
    assert "LessThan(ra,Infinity)" in plan and "GreaterThanOrEqual(dec,-90.0)" in plan


@pytest.mark.parametrize(
    "query",
    [charts.scatter_3d_points, preparation.scale_standard, profiling.catalog_preview],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


def test_top_features_are_limited_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(studies.top_features))


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        studies.merge_importances,
    ],
)
def test_row_level_windows_are_partitioned_by_slice(plan_of, query):
    plan = plan_of(query)
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*)specifiedwindowframe\([^\n]*?AS _within", plan
    )
    assert window_specs and all("_slice" in window for window in window_specs)
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def spy_on_input_columns(monkeypatch, module, name: str) -> set[str]:
    input_columns = set()
    original = getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda df, *args: input_columns.update(df.columns) or original(df, *args),
    )
    return input_columns
