"""Tests against hand-computed results on small tables covering ties and edge cases."""

import math

import pytest

from skytab.operators import diagrams, distributions, studies
from skytab.runtime import create_small_table

NAN, INF = math.nan, math.inf
PREDICTION_SCHEMA = "objid bigint, model string, actual int, predicted int, p0 double, p1 double, p2 double"
TRIAL_SCHEMA = "study_id bigint, model string, setting_no int, params string, fold int, score double, fit_seconds double"
IMPORTANCE_SCHEMA = "study_id bigint, model string, feature string, importance double"


def assert_rows(df, expected) -> None:
    assert [tuple(row) for row in df.orderBy(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    df = create_small_table(
        spark, zip([0.0, 1.0, 1.0, 4.0, NAN, INF, None]), "x double"
    )
    assert_rows(
        distributions.histogram(df, "x", 4),
        [(0, 0, 1, 1), (1, 1, 2, 2), (2, 2, 3, 0), (3, 3, 4, 1)],
    )
    assert_rows(
        distributions.histogram(df.filter("x = 1"), "x", 2),
        [(0, 0.5, 1, 0), (1, 1, 1.5, 2)],
    )


def test_class_histograms_use_shared_or_per_class_bins(spark):
    rows = [("A", 1.0), ("A", 100.0), ("B", 10_000.0), ("B", 0.0), (None, 1e9)]
    df = create_small_table(spark, rows, "class string, x double")
    shared_bins_df = distributions.log_histogram(df, "x", 2, "class")
    assert_rows(
        shared_bins_df,
        [("A", 0, 0, 2, 1), ("A", 1, 2, 4, 1), ("B", 0, 0, 2, 0), ("B", 1, 2, 4, 1)],
    )
    per_class_bins_df = distributions.histogram(df, "x", 1, "class", own_range=True)
    assert_rows(per_class_bins_df, [("A", 0, 1, 100, 2), ("B", 0, 0, 10_000, 2)])


def test_hexagon_and_square_density_bins(spark):
    # The point (0.25, 0.25) is equidistant from two hexagon centers; the tie goes to the half-step offset grid.
    df = create_small_table(
        spark,
        [(0.0, 0.0), (4.0, 2.0), (0.25, 0.25), (0.6, 0.5), (NAN, 1.0)],
        "a double, b double",
    )
    hexbin_df = diagrams.hexagon_density(df, "a", "b", across=4)
    assert_rows(hexbin_df, [(0, 0, 0, 0, 1), (1, 1, 0.5, 0.5, 2), (8, 4, 4, 2, 1)])
    assert_rows(
        diagrams.square_density(df, "a", "b", across=2),
        [(0, 0, 1, 0.5, 3), (1, 1, 3, 1.5, 1)],
    )


def test_box_plot_whiskers_include_fence_values_and_are_clamped_to_quartiles(spark):
    rows = [("A", x) for x in (-1.5, 2.0, 3.0, 4.0, 7.0, NAN)] + [
        ("B", x) for x in (0.0, 0.0, 0.0, 8.0)
    ]
    box_stats_df = distributions.box_statistics(
        create_small_table(spark, rows, "class string, u double"), ["u"]
    )
    assert_rows(
        box_stats_df, [("u", "A", 5, 2, 3, 4, 2, 7, 1), ("u", "B", 4, 0, 0, 2, 0, 2, 1)]
    )


@pytest.fixture(scope="module")
def ballots(spark):
    rows = [
        (1, "a", 0, 2, 0.0, 0.0, 1.0),
        (1, "a", 0, 2, 0.0, 0.0, 1.0),
        (1, "b", 0, 1, 0.0, 1.0, 0.0),
        (2, "a", 0, 0, None, None, None),
        (2, "b", 0, 2, NAN, 0.0, 1.0),
        (2, "c", 0, 2, None, None, None),
        (3, "a", 0, None, 1.0, 0.0, 0.0),
    ]
    return create_small_table(spark, rows, PREDICTION_SCHEMA)


def test_param_search_selects_first_best_setting_with_all_folds_scored(spark):
    scores = {
        ("a", 1): [1.0, NAN],
        ("a", 2): [0.25, 0.75],
        ("a", 3): [0.5, 0.5],
        ("b", 1): [0.9],
    }
    rows = [
        (1, model, setting_no, f"setting {setting_no}", fold, score, 1.0)
        for (model, setting_no), fold_scores in scores.items()
        for fold, score in enumerate(fold_scores)
    ]
    trials_df = create_small_table(spark, rows * 2, TRIAL_SCHEMA)
    importances_df = create_small_table(spark, [(1, "b", "u", NAN)], IMPORTANCE_SCHEMA)
    assert_rows(
        studies.select_best_params(trials_df, folds=2),
        [(1, "a", 2, "setting 2", 0.5, 2)],
    )
    assert_rows(
        studies.summarize_models(trials_df, importances_df, folds=2),
        [
            (1, "a", 0.5, 0.25, 0.25, 0.75, 0.25, 0.75, True, False, 6, 1),
            (1, "b", *[0] * 6, False, True, 1, 2),
        ],
    )


def test_importances_ignore_missing_values_and_break_ties_by_feature_name(spark):
    rows = [
        (1, "a", "u", 0.25),
        (1, "b", "u", 0.75),
        (1, "a", "g", 0.5),
        (1, "b", "g", NAN),
        (1, "a", "Z", 0.25),
    ]
    importances_df = create_small_table(
        spark, [*rows, rows[0], (1, "b", "A", None)], IMPORTANCE_SCHEMA
    )
    expected = [
        (1, "A", None, None, 0, None, 4),
        (1, "Z", 0.25, None, 1, 0.25, 3),
        (1, "g", 0.5, None, 1, 0.5, 1),
    ]
    assert_rows(
        studies.pivot_importances(importances_df, ["a", "b"]),
        [*expected, (1, "u", 0.25, 0.75, 2, 0.5, 2)],
    )
    top_features_df = studies.leading_features(importances_df, 2)
    assert_rows(
        top_features_df,
        [(1, "a", 1, "g", 0.5), (1, "a", 2, "Z", 0.25), (1, "b", 1, "u", 0.75)],
    )


def test_history_summary_reports_last_epoch_and_first_epoch_with_min_loss(spark):
    rows = [
        (1, "a", 1, 0.9, 0.5, 0.3, 0.5),
        (1, "a", 2, 0.1, 0.7, 0.3, 0.6),
        (1, "a", 5, NAN, 0.2, NAN, 0.1),
    ]
    rows += [(1, "b", 1, 0.4, 0.8, None, None)] * 2
    ddl = "study_id bigint, model string, epoch int, loss double, accuracy double, val_loss double, val_accuracy double"
    assert_rows(
        studies.summarize_histories(create_small_table(spark, rows, ddl)),
        [
            (1, "a", 3, 5, None, 0.2, 0.1, "val_loss", 0.3, 1),
            (1, "b", 1, 1, 0.4, 0.8, None, "loss", 0.4, 1),
        ],
    )
