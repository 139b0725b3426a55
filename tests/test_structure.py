"""Tests for PCA, the self-organizing map (SOM) and k-means clustering."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from skytab.operators import clustering
from skytab.operators.clustering import find_elbow
from skytab.plans import statistics
from tests import brute_force
from tests.support import load


def test_pca_projection_matches_svd(spark, awkward):
    pdf = (
        brute_force.catalog(awkward)
        .drop_duplicates("objid")
        .dropna(subset=brute_force.FEATURES)
    )
    x = brute_force.standardise(
        pdf.sort_values("objid")[brute_force.FEATURES]
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(x, full_matrices=False)
    top_components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:2]
    ]

    actual = statistics.pca_projection(spark, awkward).toPandas().sort_values("objid")
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], x @ np.transpose(top_components), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained, (singular_values[:2] ** 2).sum() / (singular_values**2).sum()
    )


def test_pca_of_constant_features_is_zero_with_null_explained_variance(spark, flat):
    assert {row[2:] for row in statistics.pca_projection(spark, flat).collect()} == {
        (0, 0, None)
    }


def test_kmeans_converges_and_reports_correct_metrics(spark, awkward):
    x = brute_force.standardise(
        brute_force.catalog(awkward)[list("ugri")].dropna()
    ).to_numpy()
    actual = statistics.kmeans_elbow(spark, awkward).collect()
    assert [row.k for row in actual] == list(range(2, 11)) and sum(
        row.suggested for row in actual
    ) == 1
    for row in actual:
        distances = brute_force.distances(x, np.array(row.centers))
        cluster_ids = distances.argmin(axis=1)
        assert row.n == len(x) and row.sizes == np.bincount(cluster_ids).tolist()
        assert row.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert all(
            np.linalg.norm(x[cluster_ids == c].mean(axis=0) - row.centers[c]) < 0.05
            for c in range(row.k)
        )


def test_kmeans_inertia_is_comparable_to_mllib(spark, small):
    x = brute_force.standardise(
        brute_force.catalog(small)[list("ugri")].dropna()
    ).to_numpy()
    features_df = (
        spark.createDataFrame([(Vectors.dense(row),) for row in x], ["features"])
        .coalesce(1)
        .checkpoint()
    )
    for row in statistics.kmeans_elbow(spark, small).where("k IN (3, 10)").collect():
        assert (
            row.inertia
            <= 1.1 * KMeans(k=row.k, seed=1).fit(features_df).summary.trainingCost
        )


def test_elbow_is_one_past_largest_second_difference(spark, flat):
    assert find_elbow([2, 3, 4, 5, 6], [100, 40, 30, 25, 22]) == 4
    assert find_elbow([2, 3], [100, 40]) is None
    assert statistics.kmeans_elbow(spark, flat).isEmpty()


def test_kmeans_raises_when_not_converged(spark, small, monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        statistics.kmeans_elbow(spark, small)


@pytest.mark.parametrize("data", ["small", "medium"])
def test_som_projection_has_high_trustworthiness(spark, request, data):
    folder = request.getfixturevalue(data)
    pdf = (
        brute_force.catalog(folder)
        .drop_duplicates("objid")
        .dropna(subset=brute_force.FEATURES)
        .sort_values("objid")
    )
    actual = (
        statistics.nonlinear_projection(spark, folder).toPandas().sort_values("objid")
    )
    assert actual.objid.tolist() == pdf.objid.tolist()

    x = brute_force.standardise(pdf[brute_force.FEATURES]).to_numpy()
    coords = actual[["x", "y"]]
    n = len(pdf)
    sample_idx = np.arange(0, n, n // 500)
    ranks = brute_force.distances(x[sample_idx], x).argsort().argsort()
    neighbors = brute_force.nearest(
        brute_force.distances(coords.to_numpy()[sample_idx], coords.to_numpy()), 16
    )[:, 1:]
    rank_penalties = np.maximum(np.take_along_axis(ranks, neighbors, axis=1) - 15, 0)
    assert 1 - 2 * rank_penalties.mean() / (2 * n - 46) >= 0.97


def test_som_projection_handles_identical_features_and_empty_catalog(
    spark, flat, empty
):
    assert (
        len({row[2:] for row in statistics.nonlinear_projection(spark, flat).collect()})
        == 1
    )
    assert statistics.nonlinear_projection(spark, empty).isEmpty()
