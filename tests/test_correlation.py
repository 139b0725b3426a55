from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytab.functions.concordance import concordance
from skytab.operators import rank_correlation
from skytab.operators.correlation import Correlations, pearson
from skytab.operators.rank_correlation import kendall, spearman
from skytab.plans import statistics
from skytab.sources.tables import read_catalog
from tests import brute_force

COLUMNS = ["u", "redshift", "camcol", "run", "proper_motion"]


@pytest.fixture(params=["cut at samples", "cut at ranks"])
def striping(request, monkeypatch):
    if request.param == "cut at ranks":
        monkeypatch.setattr(rank_correlation, "_MOST_SAMPLED_RANGES", 1)


def pairwise_signs(values):
    return np.sign(np.subtract.outer(values, values))


def tau_b(pdf, a, b):
    both_non_null = pdf[a].notna() & pdf[b].notna()
    x = pairwise_signs(pdf[a][both_non_null].to_numpy())
    y = pairwise_signs(pdf[b][both_non_null].to_numpy())
    return both_non_null.sum(), (x * y).sum() / np.sqrt(
        np.abs(x).sum() * np.abs(y).sum()
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20), st.integers(1, 4))))
def test_concordance_matches_brute_force(points):
    x, y, weights = np.array(points, float).reshape(-1, 3).T
    pair_weights = np.outer(weights, weights) / 2
    assert concordance(x, y, weights) == (
        (pair_weights * pairwise_signs(x) * pairwise_signs(y)).sum(),
        (pair_weights * np.abs(pairwise_signs(x))).sum(),
    )


def test_kendall_matrix_matches_brute_force(spark, small):
    catalog_pdf = brute_force.catalog(small)
    actual = statistics.kendall_matrix(spark, small).collect()
    assert len(actual) == 36
    for a, b, n, correlation in actual:
        assert (n, correlation) == pytest.approx(tau_b(catalog_pdf, a, b), abs=1e-12)


def test_kendall_is_exact_with_skew_and_multilevel_range_partitioning(
    spark, awkward, striping
):
    catalog_pdf = brute_force.catalog(awkward)
    actual = kendall(read_catalog(spark, awkward), COLUMNS, stripe_rows=60)
    for (i, a), (j, b) in product(enumerate(COLUMNS), repeat=2):
        assert (actual.n[i, j], actual.values[i, j]) == pytest.approx(
            tau_b(catalog_pdf, a, b), abs=1e-12
        )


def test_spearman_is_exact_with_skew_and_many_range_partitions(
    spark, awkward, striping
):
    actual = spearman(read_catalog(spark, awkward), COLUMNS, stripe_rows=40)
    np.testing.assert_allclose(
        actual.values,
        brute_force.catalog(awkward)[COLUMNS].corr("spearman"),
        atol=1e-12,
    )


def test_kendall_is_undefined_for_constant_and_empty_columns(spark, flat):
    actual = kendall(read_catalog(spark, flat), ["ra", "u", "dec"])
    assert actual.n.diagonal().tolist() == [7, 7, 0]
    assert actual.values[0, 0] == 1 and np.isnan(actual.values.ravel()[1:]).all()


def test_pearson_uses_only_pairwise_complete_rows(spark):
    steps = np.arange(50.0)
    pdf = pd.DataFrame(
        {
            "y": [*steps, np.nan],
            "tight": [*(1e6 + steps / 1024), 1e15],
            "flat": [*[0.1] * 50, 7],
        }
    )
    actual = pearson(spark.createDataFrame(pdf).repartition(3), list(pdf))
    assert actual.values[0, 1] == pytest.approx(1, abs=1e-7) and np.isnan(
        actual.values[0, 2]
    )


def test_hierarchical_clustering_uses_ward_linkage(spark):
    points = np.array([0.0, 0.5, 0.1, 0.9, 0.65])
    correlations = Correlations(
        spark,
        list("abcde"),
        np.ones((5, 5)),
        1 - np.abs(np.subtract.outer(points, points)),
    )
    merges = correlations.hierarchy().collect()
    assert [merge.members for merge in merges] == ["a,c", "b,e", "b,d,e", "a,b,c,d,e"]
    centroid_distance = points[[1, 3, 4]].mean() - points[[0, 2]].mean()
    assert merges[-1].height == pytest.approx(
        np.sqrt(2 * 3 * 2 / 5) * centroid_distance
    )


def test_undefined_correlations_merge_in_column_order(spark, flat):
    merges = statistics.correlation_feature_clusters(spark, flat).collect()
    assert [merge.size for merge in merges] == list(range(2, 18)) and merges[
        1
    ].members == "u,g,r"
