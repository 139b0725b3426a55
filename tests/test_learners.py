import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from skytab.learning import bagging, boosting, extra_trees, forests, newton, svm
from skytab.learning.data import BINS, Block, FitSpec, TrainingData
from skytab.learning.learners import LEARNERS, get_learners, expand_grid
from skytab.learning.model import FitError, EmptyTrainingSetError, log_loss
from skytab.learning.trees import Tree
from skytab.operators import blocks
from skytab.operators.scaling import Scaler

NAMES = ["a", "b", "noise"]
KINDS = ["K0", "K1", "K2", "absent"]
TRAIN, TEST, POISONED = (0, 1), (2,), (3,)
FAST_PARAMS = {"iterations": 14, "rate": 0.4, "trees": 12}


def get_fast_params(name):
    return {
        parameter: value
        for parameter, value in FAST_PARAMS.items()
        if parameter in LEARNERS[name].defaults
    }


@pytest.fixture(scope="module")
def rows():
    """Generate three Gaussian clusters. The last and largest split is mislabelled to expose data leakage."""
    rng = np.random.default_rng(3)
    label = rng.integers(0, 3, 2400)
    split = np.minimum(np.arange(2400) % 8, 3)
    x = np.array([[2, 0, 0], [-1, 2, 0], [-1, -2, 0]])[label] + rng.normal(
        0, 0.8, (2400, 3)
    )
    label = (label + (split == 3)) % 3
    return pd.DataFrame(x, columns=NAMES).assign(
        objid=range(2400), code=label, part=split, kind=np.take(KINDS, label)
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def data(table):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "_LEAST_ROWS_PER_TASK", 800)
        with TrainingData.of(
            table, Scaler.identity(NAMES), "part", KINDS, target="kind"
        ) as training_data:
            assert training_data.blocks.getNumPartitions() == 3
            yield training_data


def features_and_labels(pdf, splits):
    split_pdf = pdf[pdf.part.isin(splits)]
    return split_pdf[NAMES].to_numpy(), split_pdf.code.to_numpy()


@pytest.mark.parametrize(
    "name",
    ["logistic_regression", "svm", "naive_bayes", "extra_trees", "gradient_boosting"],
)
def test_fit_many_matches_individual_fits(data, rows, name):
    x, _ = features_and_labels(rows, TEST)
    models = LEARNERS[name].fit_many(
        data,
        [FitSpec(get_fast_params(name), (0,)), FitSpec(get_fast_params(name), TRAIN)],
    )
    for model, splits in zip(models, [(0,), TRAIN]):
        individual_model = LEARNERS[name].fit(data, splits, **get_fast_params(name))
        np.testing.assert_allclose(
            model.probabilities(x), individual_model.probabilities(x), atol=1e-9
        )
    assert not np.allclose(models[0].probabilities(x), models[1].probabilities(x))


@pytest.mark.parametrize("name", LEARNERS)
def test_param_grids_include_defaults_and_exclude_small_ensembles(name):
    learner = LEARNERS[name]
    for grid in (learner.short_grid, learner.full_grid):
        param_sets = [learner.complete(params) for params in expand_grid(grid)]
        assert learner.defaults in param_sets and len(param_sets) >= 2
        assert all(
            params.get(key, 100) >= 100
            for params in param_sets
            for key in ("trees", "iterations")
        )


def test_solver_raises_when_not_converged(data, monkeypatch):
    monkeypatch.setattr(newton, "_MOST_PASSES", 2)
    with pytest.raises(FitError, match="not converged"):
        LEARNERS["logistic_regression"].fit(data, TRAIN)


@pytest.mark.parametrize(
    ("penalty", "lasso"), [("l1", 1), ("elasticnet", 0.5), ("l2", 0)]
)
def test_logistic_weights_satisfy_optimality_conditions(data, rows, penalty, lasso):
    x, labels = features_and_labels(rows, TRAIN)
    model = LEARNERS["logistic_regression"].fit(data, TRAIN, c=0.02, penalty=penalty)
    weights = model.weights[:, :-1]
    gradient = (
        0.02 * (model.probabilities(x) - np.eye(4)[labels]).T @ x
        + (1 - lasso) * weights
    )
    active = np.abs(weights) > 0.02
    np.testing.assert_allclose(
        gradient[active], -lasso * np.sign(weights[active]), atol=0.03
    )
    assert (np.abs(gradient[~active]) <= lasso + 0.03).all()
    assert weights[:3, NAMES.index("noise")].any() == (penalty == "l2")


def test_boosting_losses_match_staged_log_loss(data, rows):
    x, labels = features_and_labels(rows, TRAIN)
    model = LEARNERS["gradient_boosting"].fit(data, TRAIN, iterations=27, row_share=0.8)
    stages = (
        replace(model, trees=model.trees[:num_trees]) for num_trees in range(1, 28)
    )
    np.testing.assert_allclose(
        model.losses,
        [log_loss(stage.probabilities(x), labels) / len(x) for stage in stages],
    )
    assert (np.diff(model.losses) < 0).all() and max(
        tree.depth for tree in model.trees
    ) == 3


def test_boosting_losses_are_unchanged_without_score_cache(data, monkeypatch):
    with_cache = LEARNERS["gradient_boosting"].fit(data, TRAIN, iterations=15)
    monkeypatch.setattr(boosting, "cached", lambda scores: scores)
    assert (
        LEARNERS["gradient_boosting"].fit(data, TRAIN, iterations=15).losses
        == with_cache.losses
    )


def test_tree_rules_use_feature_and_class_names(data):
    rules = LEARNERS["decision_tree"].fit(data, TRAIN, max_depth=2).rules(NAMES, KINDS)
    assert "If (a <= " in rules and "K2" in rules and "noise" not in rules


def test_trees_respect_max_leaves(data):
    forest = LEARNERS["extra_trees"].fit(data, TRAIN, trees=3, max_leaves=5)
    boosted = LEARNERS["leaf_limited_boosting"].fit(
        data, TRAIN, iterations=2, max_leaves=5
    )
    assert {len(tree.leaves) for tree in [*forest.trees, *boosted.trees]} == {5}


def test_invalid_inputs_raise_descriptive_errors(data):
    with pytest.raises(ValueError, match="horoscope"):
        get_learners(["knn", "horoscope"])
    with pytest.raises(ValueError, match="depth"):
        LEARNERS["knn"].fit(data, depth=3)
    with pytest.raises(EmptyTrainingSetError):
        LEARNERS["svm"].fit(data, [9])


def random_block(size):
    rng = np.random.default_rng(6)
    return Block(
        rng.normal(size=(size, 3)).astype(np.float32),
        rng.integers(0, 3, size),
        np.zeros(size),
        1,
    )


@pytest.fixture
def large_forest(monkeypatch):
    monkeypatch.setattr(forests, "_CACHED_BYTES_PER_FOREST", 0)
    monkeypatch.setattr(forests, "RandomForestClassifier", None)
    return LEARNERS["random_forest"]


def test_large_forest_uses_only_requested_splits_and_works_without_cache(
    data, rows, large_forest, monkeypatch
):
    x, labels = features_and_labels(rows, TEST)
    params = {"trees": 8, "max_depth": 3}
    clean_model, poisoned_model = large_forest.fit_many(
        data, [FitSpec(params, TRAIN), FitSpec(params, POISONED)]
    )
    assert (clean_model.probabilities(x).argmax(axis=1) == labels).mean() > 0.9
    assert (poisoned_model.probabilities(x).argmax(axis=1) == labels).mean() < 0.1
    monkeypatch.setattr(bagging, "cached", lambda binned: binned)
    assert np.array_equal(
        large_forest.fit(data, TRAIN, **params).probabilities(x),
        clean_model.probabilities(x),
    )


def test_large_forest_assigns_low_importance_to_noise_feature(data, large_forest):
    importances = large_forest.fit(data, TRAIN, trees=12, max_depth=3).importances()
    assert (
        importances.sum() == pytest.approx(1)
        and importances[NAMES.index("noise")] < 0.05
    )


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_large_forest_selects_best_split_for_bootstrap_sample(impurity):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 8, (3000, 3)).astype(np.uint8)
    labels = (x[:, 2] + x[:, 0] // 2 + rng.integers(0, 4, 3000)) // 5
    level = bagging._Level(
        5, Tree.single_leaf(np.ones(3)), np.zeros(1, int), np.array([[0], [2]])
    )
    counts = level.count([Block(x, labels, None, 9)], 3, 8, np.dtype(np.uint32))
    splits = level.best(counts, {"impurity": impurity, "min_leaf_rows": 1})
    sample_weights = bagging._POISSON_TABLE[
        np.random.default_rng([42, 9, 5]).integers(0, 1 << 16, 3000, np.uint16)
    ]
    assert (
        bagging._POISSON_TABLE.mean(),
        bagging._POISSON_TABLE.var(),
    ) == pytest.approx((1, 1), abs=1e-3)

    def compute_cost(mask):
        class_counts = np.bincount(labels[mask], sample_weights[mask])
        probs = class_counts[class_counts > 0] / class_counts.sum()
        return class_counts.sum() * (
            1 - probs @ probs if impurity == "gini" else -probs @ np.log2(probs)
        )

    costs = {
        (f, cut): compute_cost(x[:, f] <= cut) + compute_cost(x[:, f] > cut)
        for f in (0, 2)
        for cut in range(7)
    }
    assert (splits.feature[0], splits.cut[0]) == min(
        costs, key=costs.get
    ) and splits.counts.sum() == sample_weights.sum()
    assert splits.gain[0] == pytest.approx(
        compute_cost(labels >= 0) - min(costs.values())
    )


def test_large_forest_is_independent_of_batch_size(
    data, rows, large_forest, monkeypatch
):
    x, _ = features_and_labels(rows, TEST)
    baseline_model = large_forest.fit(data, TRAIN, trees=2, max_depth=3)
    monkeypatch.setattr(bagging, "_MOST_COUNTS_PER_PASS", 600)
    small_batch_model = large_forest.fit(data, TRAIN, trees=2, max_depth=3)
    assert np.array_equal(
        small_batch_model.probabilities(x), baseline_model.probabilities(x)
    )
    assert [tree.depth for tree in small_batch_model.trees] == [3, 3]


def random_tree(rng, depth):
    tree = Tree.single_leaf(np.zeros(2))
    for _ in range(depth):
        n = len(tree.leaves)
        thresholds = rng.integers(0, BINS - 1, n)
        tree = tree.split(
            tree.leaves,
            rng.integers(0, 3, n),
            thresholds,
            np.ones(n),
            np.zeros((n, 2, 2)),
        )
    return tree


@pytest.mark.parametrize("size", [0, 50, 20_000])
def test_overlay_histograms_match_per_tree_histograms(size):
    rng = np.random.default_rng(8)
    bins = rng.integers(0, BINS, (3, size)).astype(np.uint8)
    values = rng.normal(size=(4, size))
    trees = [random_tree(rng, depth) for depth in (9, 3, 2, 1, 0)]
    overlays = boosting._build_overlays(trees, bins)
    assert len(overlays) == (2 if size > 50 else len(trees))
    actual = [
        histogram
        for overlay in overlays
        for histogram in overlay.histograms(bins, values[:2] + 1j * values[2:])
    ]
    for tree, histogram in zip(trees, actual, strict=True):
        flat_indices = tree.slot_of(bins.T.copy(), tree.leaves) * BINS + bins
        expected = [
            [np.bincount(idx, weights, len(tree.leaves) * BINS) for weights in values]
            for idx in flat_indices
        ]
        np.testing.assert_allclose(histogram.reshape(3, 4, -1), expected, atol=1e-5)


def test_boosting_losses_are_independent_of_blocks_per_histogram(table, monkeypatch):
    monkeypatch.setattr(blocks, "task_count", lambda *_: 3)
    params = {"iterations": 3, "max_depth": 2, "row_share": 0.8}
    losses = []
    with TrainingData.of(
        table, Scaler.identity(NAMES), "part", KINDS, target="kind"
    ) as training_data:
        monkeypatch.setattr(TrainingData, "blocks", training_data.blocks.coalesce(1))
        for blocks_per_histogram in (1, 3):
            monkeypatch.setattr(boosting, "_BLOCKS_PER_HISTOGRAM", blocks_per_histogram)
            losses.append(
                LEARNERS["gradient_boosting"].fit(training_data, TRAIN, **params).losses
            )
    np.testing.assert_allclose(*losses, rtol=1e-6)


@pytest.mark.parametrize("size", [0, 7, 5_000, 40_000])
def test_leaf_assignment_matches_reference_traversal(size):
    rng = np.random.default_rng(9)
    tree = Tree.single_leaf(np.zeros(2))
    for _ in range(9):
        nodes = rng.permutation(tree.leaves)[: len(tree.leaves) * 2 // 3 + 1]
        n = len(nodes)
        tree = tree.split(
            nodes,
            rng.integers(0, 3, n),
            rng.normal(size=n),
            np.ones(n),
            np.zeros((n, 2, 2)),
        )
    x = rng.normal(size=(size, 3))
    expected = np.zeros(size, int)
    indices = np.arange(0, size, 3)
    x[::5, 1], x[::7, 2] = np.nan, np.inf
    for _ in range(tree.depth):
        expected = tree.child[expected] + (
            x[np.arange(size), tree.feature[expected]] > tree.threshold[expected]
        )
    assert np.array_equal(tree.leaf_of(x), expected) and np.array_equal(
        tree.leaf_of(x, indices), expected[indices]
    )


def test_large_forest_traverses_tree_only_for_in_bag_rows(monkeypatch):
    rng = np.random.default_rng(10)
    traversals = []
    leaf_of = Tree.leaf_of
    x = rng.integers(0, BINS, (9001, 3)).astype(np.uint8)
    labels = rng.integers(0, 3, 9001)
    tree = random_tree(rng, 5)
    nodes = tree.leaves[::2]
    features = rng.integers(0, 3, (2, 16))
    sample_weights = bagging._POISSON_TABLE[
        np.random.default_rng([42, 9, 5]).integers(0, 1 << 16, len(x), np.uint16)
    ]
    weights = (
        sample_weights
        * (labels == np.arange(3)[:, None, None])
        * (tree.leaf_of(x) == nodes[:, None])
    )
    expected = [
        [
            [np.bincount(x[:, f], w, BINS) for f, w in zip(cols, class_w)]
            for class_w in weights
        ]
        for cols in features
    ]

    monkeypatch.setattr(
        Tree,
        "leaf_of",
        lambda *args: traversals.append(leaf_of(*args)) or traversals[-1],
    )
    counts = bagging._Level(5, tree, nodes, features).count(
        [Block(x, labels, None, 9)], 3, BINS, np.dtype(np.uint32)
    )
    assert np.array_equal(counts, expected) and list(map(len, traversals)) == [
        np.count_nonzero(sample_weights)
    ]


@pytest.mark.parametrize("subset", [1, 3, 8])
def test_extra_trees_aggregates_split_candidate_counts_across_blocks(subset):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, BINS, (6000, 9))
    labels = rng.integers(0, 3, 6000)
    tree = random_tree(rng, 3)
    nodes = tree.leaves[1:]
    feature = rng.integers(0, 9, (7, subset)).repeat(2, axis=1)
    threshold = rng.uniform(0, BINS, feature.shape)
    leaf = tree.leaf_of(x)
    candidates = extra_trees._SplitCandidates(
        FitSpec({}, TRAIN), tree, nodes, np.zeros((7, 3)), feature, threshold
    )
    actual = candidates.count_right(
        [Block(x[idx], labels[idx], None, 0) for idx in np.s_[:50, :0, 50:]]
    )
    goes_right = (x[:, feature] > threshold) & (leaf[:, None] == nodes)[..., None]
    assert np.array_equal(
        actual,
        np.stack(
            [goes_right[labels == label].sum(axis=0) for label in range(3)], axis=2
        ),
    )


@pytest.mark.parametrize(
    ("name", "module"), [("random_forest", bagging), ("extra_trees", extra_trees)]
)
def test_fit_many_shares_counts_until_trees_diverge(
    data, rows, large_forest, monkeypatch, name, module
):
    x = features_and_labels(rows, TEST)[0]
    aggregate_sizes = []
    specs = [
        FitSpec({"trees": 3, "max_depth": depth, "min_leaf_rows": min_rows}, TRAIN)
        for depth, min_rows in [(3, 1), (2, 90)]
    ]

    def merge_all_spy(summaries, **kwargs):
        aggregate_sizes.append(kwargs["numbers"])
        return blocks.merge_all(summaries, **kwargs)

    monkeypatch.setattr(module, "merge_all", merge_all_spy)
    individual_models = [LEARNERS[name].fit_many(data, [spec])[0] for spec in specs]
    root_aggregate_size = aggregate_sizes[0]
    aggregate_sizes.clear()
    for model, individual_model in zip(
        LEARNERS[name].fit_many(data, specs), individual_models, strict=True
    ):
        assert np.array_equal(model.probabilities(x), individual_model.probabilities(x))
    assert len(aggregate_sizes) == 3 and aggregate_sizes[0] == root_aggregate_size


@pytest.mark.parametrize("size", [0, 2000])
def test_whitening_after_aggregation_matches_per_row_whitening(size):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(size, 3))
    labels = rng.integers(0, 2, size)
    landmarks = rng.normal(size=(20, 3))
    kernel_map = svm.KernelMap.through(landmarks, "rbf", 0.3)
    kernel_matrix = np.exp(-0.3 * ((x[:, None] - landmarks) ** 2).sum(axis=2))
    x_mapped = np.column_stack([kernel_matrix @ kernel_map.whitening, np.ones(size)])
    weights = rng.normal(size=(2, x_mapped.shape[1])) * [[0], [1]]
    actual = svm._hinge_expansions(
        kernel_map, Block(x, labels, None, 0), np.arange(2), weights
    )
    for class_index, (loss, gradient, hessian) in enumerate(actual):
        signed_labels = np.where(labels == class_index, 1, -1)
        margin_violation = 1.5 - signed_labels * (x_mapped @ weights[class_index])
        slope = margin_violation.clip(0, 1)
        x_quadratic = (
            x_mapped[(slope > 0) & (slope < 1)]
            if weights[class_index].any()
            else x_mapped
        )
        assert loss == pytest.approx(slope @ (margin_violation - slope / 2))
        np.testing.assert_allclose(
            gradient, -(slope * signed_labels) @ x_mapped, atol=1e-8
        )
        np.testing.assert_allclose(hessian, x_quadratic.T @ x_quadratic, atol=1e-8)
