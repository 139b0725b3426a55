import numpy as np
import pytest

from skytab.functions.labels import format_three_decimals
from skytab.operators.distributions import class_profiles
from skytab.plans import charts, profiling
from skytab.sources.tables import read_catalog
from tests import brute_force


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_violin_densities_approximate_exact_kde(spark, request, data):
    path = request.getfixturevalue(data)
    catalog_pdf = brute_force.catalog(path)
    curves = (
        charts.violin_density_by_class(spark, path)
        .toPandas()
        .sort_values("point")
        .groupby(["feature", "class"])
    )
    assert (
        len(curves)
        == (catalog_pdf.groupby("class")[brute_force.FEATURES].nunique() > 1)
        .to_numpy()
        .sum()
    )
    for (feature, label), curve in curves:
        values = catalog_pdf[feature][catalog_pdf["class"] == label].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
        exact = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(curve.density, exact, atol=0.003 * exact.max())


@pytest.mark.parametrize("data", ["medium", "flat"])
def test_approx_column_profile_is_within_error_bounds(spark, request, data):
    path = request.getfixturevalue(data)
    catalog_pdf = brute_force.catalog(path)
    actual = profiling.approx_column_profile(spark, path).collect()
    assert len(actual) == 17
    for row in actual:
        values = catalog_pdf[row.feature].dropna()
        assert (
            row.n == len(values)
            and abs(row.distinct_estimate - values.nunique()) <= 0.05 * values.nunique()
        )
        if values.empty:
            assert row[2:-1] == (None,) * 6
            continue
        assert (row.mean, row.min_value, row.max_value) == pytest.approx(
            (values.mean(), values.min(), values.max())
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_format_three_decimals_matches_python_rounding(spark):
    near_ties = [
        sign * (integer + step / 2000)
        for sign in (1, -1)
        for integer in (0, 17)
        for step in range(2000)
    ]
    values = [
        *near_ties,
        17.0625,
        0.1875,
        -0.0,
        -1e-9,
        1234567.0005,
        1e15 + 0.125,
        2.0**62 + 1024,
    ]
    actual = spark.createDataFrame(
        [(value,) for value in values], "x double"
    ).selectExpr("x", format_three_decimals("x"))
    assert [
        (x, formatted) for x, formatted in actual.collect() if formatted != f"{x:.3f}"
    ] == []


def test_within_class_profiles_only_indicate_whether_feature_is_constant(
    spark, awkward
):
    actual = class_profiles(
        read_catalog(spark, awkward), ["camcol"], within_class=True
    ).collect()
    assert {(row["class"], row.mean, row.std) for row in actual} >= {
        ("ALONE", 0, 0),
        ("STAR", 0, 1),
    }
