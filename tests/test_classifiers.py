"""Tests for the classifier queries, based on held-out accuracy and model-specific invariants."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from skytab.catalog import CLASSES
from skytab.learning.model import softmax
from skytab.plans import classifiers
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import load, list_query_names, run_queries

PROBABILITY_COLUMNS = ["p_galaxy", "p_qso", "p_star"]


@pytest.fixture(scope="module")
def objects(small):
    return brute_force.read_training_objects(small)


@pytest.fixture(scope="module")
def result(spark, small):
    get_result = run_queries(spark, small, list_query_names(classifiers))
    return (
        lambda name: get_result(name)
        .sort_by(get_result(name).column_names[0])
        .to_pandas()
    )


def test_logistic_probabilities_match_mllib(spark, result, objects):
    actual = result("logistic_classifier")
    train = objects[actual.split == "train"]
    x = brute_force.standardise(train[FEATURES]).to_numpy()
    rows = [
        (Vectors.dense(row), float(CLASSES.index(name)))
        for row, name in zip(x, train["class"])
    ]
    estimator = LogisticRegression(
        regParam=1 / len(x), standardization=False, tol=1e-9, maxIter=300
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1).checkpoint()
    )
    expected = softmax(
        x @ model.coefficientMatrix.toArray().T + model.interceptVector.toArray()
    )
    np.testing.assert_allclose(
        actual.loc[train.index, PROBABILITY_COLUMNS], expected, atol=5e-3
    )


def test_decision_tree_probabilities_match_leaf_class_proportions(result):
    train = result("decision_tree_classifier").query("split == 'train'")
    for name, column in zip(CLASSES, PROBABILITY_COLUMNS):
        np.testing.assert_allclose(
            train[column], train["class"].eq(name).groupby(train.leaf).transform("mean")
        )


def test_extra_trees_fits_each_tree_on_all_training_rows(result):
    train = result("extra_trees_classifier").query("split == 'train'")
    np.testing.assert_allclose(
        train[PROBABILITY_COLUMNS].mean(),
        train["class"].value_counts(normalize=True).sort_index(),
    )
