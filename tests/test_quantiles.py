import numpy as np
import pandas as pd
import pytest

from skytab.operators import ordering, quantiles, sketches
from skytab.operators.profiling import sketch_features

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.fixture(scope="module")
def columns():
    rng, size = np.random.default_rng(1), 30_002
    gaussian = rng.normal(size=size)
    return pd.DataFrame(
        {
            "smooth": gaussian,
            "hot value": np.where(rng.random(size) < 0.4, 0.1, gaussian),
            "two values": np.arange(size) % 2 * 1.0,
            "heavy tail": np.exp(40 * gaussian),
            "gappy": np.where(
                rng.random(size) < 0.5,
                rng.choice([np.nan, np.inf, -np.inf], size),
                gaussian,
            ),
            "single": np.where(np.arange(size) == 5, 3.0, np.nan),
            "constant": np.full(size, -0.0),
        }
    )


@pytest.mark.parametrize(
    ("deviations", "unsliced_rows"),
    [(5, 10**6), (5, 10), (0, 10)],
    ids=["usual", "sliced", "windows miss"],
)
def test_exact_quantiles_match_numpy(
    spark, monkeypatch, columns, deviations, unsliced_rows
):
    monkeypatch.setattr(quantiles, "_WINDOW_DEVIATIONS", deviations)
    monkeypatch.setattr(ordering, "UNSLICED_GROUP_ROWS", unsliced_rows)
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(columns).repartition(5), list(columns), PROBABILITIES
    )
    for name, values in columns.items():
        finite = values[np.isfinite(values)]
        assert actual[name].n == len(finite)
        np.testing.assert_allclose(
            actual[name].values,
            np.quantile(finite, PROBABILITIES),
            rtol=1e-9,
            err_msg=name,
        )


@pytest.mark.parametrize("rows", [None, 10**12])
def test_median_interpolates_and_is_none_for_all_null_column(spark, rows):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, None), (10, None)], "a int, b double"
    )
    assert quantiles.exact_medians(df, ["a", "b"], rows) == {"a": 2.5, "b": None}


@pytest.fixture
def five_lanes(monkeypatch):
    monkeypatch.setattr(sketches, "_LANES", 5)
    monkeypatch.setattr(sketches, "_NEIGHBORS_IN_A_LANE", 2)


def test_sketches_stay_within_error_bounds_with_skewed_merge_groups(
    spark, columns, five_lanes
):
    df = spark.createDataFrame(columns).repartitionByRange(13, "smooth")
    for row in sketch_features(df, list(columns), rank_error=5e-4).collect():
        values = columns[row.feature][np.isfinite(columns[row.feature])]
        assert row[1:4] + row[7:8] == pytest.approx(
            (len(values), values.mean(), values.min(), values.max())
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        for probability, estimate in zip(
            quantiles.QUARTILES, (row.q25, row.q50, row.q75)
        ):
            assert (
                (values < estimate).mean() - 5e-4
                <= probability
                <= (values <= estimate).mean() + 5e-4
            )


@pytest.mark.parametrize("tasks", [10, 60])
def test_sketch_size_is_independent_of_task_count(spark, five_lanes, tasks):
    df = spark.range(6000, numPartitions=tasks).selectExpr("double(id) AS value")
    assert sketches.build_quantile_sketch(df, [], rank_error=0.01).count() == 5 * 100
