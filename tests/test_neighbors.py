import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skytab.catalog import CLASSES
from skytab.operators import cells, neighbors
from skytab.operators.neighbors import NeighborIndex
from skytab.plans import classifiers
from tests import brute_force
from tests.brute_force import FEATURES


@pytest.fixture(params=["broadcast", "partitioned"])
def layout(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(neighbors, "BROADCAST_VALUES", 0)
        monkeypatch.setattr(neighbors, "TILE_VALUES", 450)
    if request.param == "partitioned":
        # Use too few cells for the number of points to force cell sharding.
        monkeypatch.setattr(cells, "task_count", lambda *_: 8)
    if request.param == "two levels":
        monkeypatch.setattr(cells, "_MOST_SAMPLED_VALUES", 768)


def vectors(spark, x, folds):
    pdf = pd.DataFrame(
        {
            "id": range(len(x)),
            "label": np.arange(len(x)) % 3,
            "fold": folds,
            "features": x.tolist(),
        }
    )
    return spark.createDataFrame(
        pdf, "id long, label int, fold int, features array<double>"
    ).repartition(3)


@pytest.fixture(scope="module")
def cloud():
    """Return a point cloud with one third duplicates, many distance ties and a few extreme outliers."""
    rng = np.random.default_rng(2)
    parts = [
        np.ones((700, 3)),
        rng.integers(0, 5, (500, 3)),
        rng.normal(2, 2, (900, 3)),
        -9999 * np.eye(3),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    "layout", ["broadcast", "partitioned", "two levels"], indirect=True
)
@pytest.mark.parametrize(
    ("metric", "power", "across_folds"),
    [("euclidean", 2, False), ("manhattan", 1, True)],
)
def test_knn_join_matches_brute_force(
    spark, cloud, layout, metric, power, across_folds
):
    queries = np.vstack([cloud, cloud[:200] + 0.5, [[1e12, 0, 0]]])
    folds = np.arange(len(queries)) % 5
    index = NeighborIndex(
        vectors(spark, cloud, folds[: len(cloud)]), 3, 7, across_folds
    )
    actual = index.join(vectors(spark, queries, folds), metric).orderBy("id").collect()

    distances = brute_force.distances(queries, cloud, power)
    if across_folds:
        distances[folds[:, None] == folds[: len(cloud)]] = np.inf
    expected = brute_force.nearest(distances, 7)
    assert [
        [neighbor.id for neighbor in row.neighbors] for row in actual
    ] == expected.tolist()
    actual_distances = [
        [neighbor.distance for neighbor in row.neighbors] for row in actual
    ]
    np.testing.assert_allclose(
        actual_distances, np.take_along_axis(distances, expected, axis=1), rtol=1e-12
    )


def test_knn_join_returns_all_eligible_points_when_fewer_than_k(spark, layout):
    index = NeighborIndex(vectors(spark, np.eye(3)[:2], [0, 0]), 3, across_folds=True)
    result_df = (
        index.join(vectors(spark, np.zeros((2, 3)), [0, 1]))
        .orderBy("id")
        .select("neighbors.id")
    )
    assert result_df.collect() == [([],), ([0, 1],)]


def test_knn_join_supports_self_join(spark, layout):
    df = vectors(spark, np.eye(3), [0, 0, 0]).checkpoint()
    result_df = NeighborIndex(df, 3, k=1).join(df)
    assert sorted(result_df.select("id", "neighbors.id").collect()) == [
        (0, [0]),
        (1, [1]),
        (2, [2]),
    ]


@pytest.fixture(scope="module", params=["awkward", "medium"])
def detections_apart(request):
    folder = request.getfixturevalue(request.param)
    objects = brute_force.read_training_objects(folder)
    detections = brute_force.read_complete_detections(folder)
    scaled = [
        (pdf[FEATURES] / objects[FEATURES].std(ddof=0)).to_numpy()
        for pdf in (detections, objects)
    ]
    return folder, objects, brute_force.distances(*scaled)


def test_knn_classifier_predicts_most_common_class_of_five_nearest_objects(
    spark, detections_apart, layout
):
    folder, objects, distances = detections_apart
    nearest = brute_force.nearest(distances, 5)
    probs = np.stack(
        [
            (objects["class"].to_numpy()[nearest] == name).mean(axis=1)
            for name in CLASSES
        ],
        axis=1,
    )
    actual = (
        classifiers.knn_classifier(spark, folder).toPandas().sort_values("detection_id")
    )
    assert np.array_equal(
        np.stack(actual.neighbor_ids), objects.objid.to_numpy()[nearest]
    )
    np.testing.assert_allclose(actual.max_distance, np.sort(distances)[:, 4], rtol=1e-9)
    np.testing.assert_allclose(actual[["p_galaxy", "p_qso", "p_star"]], probs)
    assert actual.predicted.tolist() == [CLASSES[code] for code in probs.argmax(axis=1)]


def test_approx_nearest_neighbors_has_high_recall(spark, detections_apart, layout):
    folder, objects, distances = detections_apart
    actual = (
        classifiers.approx_nearest_neighbors(spark, folder)
        .toPandas()
        .sort_values(["detection_id", "position"])
    )
    indices = np.searchsorted(objects.objid, actual.neighbor_id).reshape(-1, 5)
    actual_distances = actual.distance.to_numpy().reshape(-1, 5)
    np.testing.assert_allclose(
        actual_distances,
        np.take_along_axis(distances, indices, axis=1),
        rtol=1e-9,
        atol=1e-12,
    )
    assert (actual_distances <= np.sort(distances)[:, 4:5] * (1 + 1e-9)).mean() >= 0.95


def test_tile_processes_queries_in_leaf_order(spark, cloud):
    points_df, queries_df = (
        vectors(spark, cloud, 0).selectExpr("*", "0L AS _cell") for _ in range(2)
    )
    config = neighbors._SearchConfig(3, 5, False)
    cell_rows = cells.CellRows(
        points_df,
        spark.sql("SELECT 0L AS _cell, 1 AS n"),
        10_000,
        config.index,
        config.by_leaf,
    )

    def add_leaf_ids(index, batch):
        return cells.append_columns(
            batch,
            leaf=pa.array(
                index.tree.leaf_of(cells.to_coordinates(batch["features"], 3))
            ),
        )

    neighbors.ship_library(spark)
    leaf_ids = [
        row.leaf
        for row in cell_rows.receive(
            queries_df, "id", add_leaf_ids, "leaf bigint"
        ).collect()
    ]
    assert (
        len(leaf_ids) == len(cloud)
        and len(set(leaf_ids)) > 4
        and leaf_ids == sorted(leaf_ids)
    )


def test_knn_join_returns_only_selected_expressions(spark, cloud, layout):
    df = vectors(spark, cloud, 0)
    result_df = (
        NeighborIndex(df, 3)
        .join(df, kept=["id", "array_max(neighbors.id) AS last"])
        .orderBy("id")
    )
    expected = brute_force.nearest(brute_force.distances(cloud, cloud), 5).max(axis=1)
    assert result_df.columns == ["id", "last"] and result_df.collect() == list(
        enumerate(expected)
    )
