"""Experiments that compare learners, training set sizes and resampling methods."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Generic, NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.catalog import CLASSES, KEY, MAIN_FEATURES, SEED, TARGET
from skytab.functions.expressions import quoted
from skytab.learning.data import FitSpec, TrainingData
from skytab.learning.learners import LEARNERS, get_learners
from skytab.learning.model import Classifier, Model
from skytab.learning.validation import (
    accuracy,
    confusions,
    cross_validate,
    require_scoring,
)
from skytab.operators.metrics import SCORES, class_scores, model_scores
from skytab.operators.ordering import with_random_row_number
from skytab.operators.quantiles import exact_medians
from skytab.operators.resampling import Resampler
from skytab.operators.scaling import Scaler
from skytab.operators.splitting import DEFAULT_FOLDS, with_folds, with_split
from skytab.runtime import checkpointed, map_concurrently, create_small_table

log = logging.getLogger(__name__)

Name = TypeVar("Name")
Result = TypeVar("Result")

TRAIN, HELD_OUT = (0,), (1,)
SPLIT_PART_EXPR = "split != 'train'"

_CONFUSION_SCHEMA = "model string, confusion array<array<bigint>>"


class TrainingOutcome(NamedTuple, Generic[Result]):
    """The result of training one model, or the error message if training failed."""

    result: Result | None = None
    error: str | None = None


def try_train(
    train_fn: Callable[[Name], Result], name: Name
) -> TrainingOutcome[Result]:
    try:
        return TrainingOutcome(train_fn(name))
    except Exception as error:
        log.exception("The model %s failed", name)
        return TrainingOutcome(error=f"{type(error).__name__}: {error}")


def try_train_all(
    spark: SparkSession, train_fn: Callable[[Name], Result], names: Sequence[Name]
) -> dict[Name, TrainingOutcome[Result]]:
    """Train the named models concurrently. A failure is recorded without stopping the other models."""
    return dict(
        zip(
            names,
            map_concurrently(spark, lambda name: try_train(train_fn, name), names),
        )
    )


def prepare_holdout_data(
    df: DataFrame, features: Sequence[str] = MAIN_FEATURES
) -> tuple[DataFrame, Scaler, TrainingData]:
    """Create a stratified 80/20 split into `TRAIN` and `HELD_OUT`, standardised with training set statistics."""
    split_df = checkpointed(with_split(df))
    scaler = Scaler.standard(split_df.filter("split = 'train'"), features)
    return split_df, scaler, TrainingData.of(split_df, scaler, SPLIT_PART_EXPR)


def prepare_cv_data(
    df: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    num_folds: int = DEFAULT_FOLDS,
) -> tuple[Scaler, TrainingData]:
    """Standardise the full dataset and split it into stratified folds, one part per fold."""
    folds_df = checkpointed(with_folds(df, num_folds))
    scaler = Scaler.standard(folds_df, features)
    return scaler, TrainingData.of(folds_df, scaler, "fold")


def fit_classifiers(
    df: DataFrame,
    names: Sequence[str],
    features: Sequence[str] = MAIN_FEATURES,
    impute_missing: bool = False,
) -> dict[str, Classifier]:
    """Fit the named learners on all rows. With `impute_missing`, classifiers fill missing features with the median."""
    learners, df = get_learners(names), checkpointed(df)
    fill_values = exact_medians(df, features) if impute_missing else {}

    def fit_classifier(name: str) -> Classifier:
        scaler = (
            Scaler.standard(df, features)
            if learners[name].needs_scaling
            else Scaler.identity(features)
        )
        with TrainingData.of(df, scaler) as data:
            return Classifier(
                learners[name].fit(data), scaler, data.classes, fill_values
            )

    return dict(
        zip(learners, map_concurrently(df.sparkSession, fit_classifier, learners))
    )


def classify_held_out(
    df: DataFrame,
    fit_fn: Callable[[TrainingData], Model],
    features: Sequence[str] = MAIN_FEATURES,
) -> DataFrame:
    """Return every row with its `split` and the prediction of the model that `fit_fn` trains on `TRAIN`."""
    split_df, scaler, data = prepare_holdout_data(df, features)
    with data:
        classifier = Classifier(fit_fn(data), scaler, data.classes)
    return classifier.classify(split_df, explain=True).drop(*features)


def compare_defaults(
    data: TrainingData, names: Sequence[str] | None = None
) -> DataFrame:
    """Fit each learner on `TRAIN` with its default hyperparameters and evaluate it on `HELD_OUT`.

    Shared inputs are precomputed and learners are fitted sequentially, so `fit_seconds` excludes wait time.
    """
    learners = get_learners(names)
    data.edges([FitSpec({}, TRAIN)])

    def fit_and_evaluate(name: str) -> tuple[list, float]:
        start_time = time.perf_counter()
        model = learners[name].fit(data, TRAIN)
        fit_seconds = time.perf_counter() - start_time
        return confusions(data, [(model, HELD_OUT)])[0].tolist(), fit_seconds

    rows = [
        (name, *(try_train(fit_and_evaluate, name).result or (None, None)))
        for name in learners
    ]
    results_df = create_small_table(
        data.spark, rows, f"{_CONFUSION_SCHEMA}, fit_seconds double"
    )
    return results_df.join(model_scores(results_df), "model", "left").selectExpr(
        "model",
        f"{data.size(TRAIN)}L AS n_train",
        f"{data.size(HELD_OUT)}L AS n_test",
        "accuracy",
        "f1_macro",
        "f1_weighted",
        "coalesce(fit_seconds, 0D) AS fit_seconds",
        "confusion IS NULL AS failed",
    )


def compare_by_cross_validation(
    data: TrainingData, names: Sequence[str] | None = None, scoring: str = "accuracy"
) -> DataFrame:
    """Cross-validate each learner with its default hyperparameters on the same folds. Failed learners score 0."""
    learners = get_learners(names)
    require_scoring(scoring)
    outcomes = try_train_all(
        data.spark,
        lambda name: cross_validate(data, learners[name], scoring=scoring),
        list(learners),
    )
    fold_sizes = [data.size([fold]) for fold in data.parts] or [0]
    rows = []
    for name, outcome in outcomes.items():
        scores = np.zeros(len(fold_sizes)) if outcome.error else outcome.result[0]
        rows.append(
            (
                name,
                fold_sizes,
                scores,
                scores.mean(),
                scores.std(),
                scores.min(),
                scores.max(),
            )
        )
    return create_small_table(
        data.spark,
        rows,
        "model string, fold_sizes array<bigint>, cv_scores array<double>, "
        "cv_mean double, cv_std double, cv_min double, cv_max double",
    )


def learning_curves(
    df: DataFrame,
    names: Sequence[str],
    features: Sequence[str] = MAIN_FEATURES,
    num_steps: int = 10,
) -> DataFrame:
    """Compute each learner's training and validation accuracy on nested random subsets of the training set."""
    split_df = checkpointed(with_split(df))
    # Part j holds the training rows added at step j; the last part holds the validation rows.
    part_expr = f"IF(split = 'train', ((place + 1) * {num_steps} - 1) DIV group_size, {num_steps})"
    shuffled_df = checkpointed(
        with_random_row_number(split_df, ["split"], [KEY], SEED + 1)
    )
    val_parts = (num_steps,)

    with TrainingData.of(
        shuffled_df, Scaler.standard(split_df, features), part_expr
    ) as data:
        subsets = [tuple(range(step)) for step in range(1, num_steps + 1)]
        nonempty_subsets = [parts for parts in subsets if data.size(parts)]

        def compute_curve(name: str) -> list[tuple]:
            models = LEARNERS[name].fit_many(
                data, [FitSpec({}, parts) for parts in nonempty_subsets]
            )
            evaluations = [
                (model, parts)
                for model, subset in zip(models, nonempty_subsets)
                for parts in (subset, val_parts)
            ]
            scores = [accuracy(matrix) for matrix in confusions(data, evaluations)]
            scores_by_subset = dict(
                zip(nonempty_subsets, zip(scores[::2], scores[1::2]))
            )
            return [
                (
                    name,
                    100 * len(subset) // num_steps,
                    data.size(subset),
                    data.size(val_parts),
                    *scores_by_subset.get(subset, (None, None)),
                )
                for subset in subsets
            ]

        curves = map_concurrently(data.spark, compute_curve, get_learners(names))
    return create_small_table(
        df.sparkSession,
        [row for rows in curves for row in rows],
        "model string, percent int, n_train bigint, n_validation bigint, train_accuracy double, val_accuracy double",
    )


def compare_resampling(
    df: DataFrame,
    features: Sequence[str] = MAIN_FEATURES,
    learner_name: str = "logistic_regression",
) -> DataFrame:
    """Compute per-class test scores for each resampling method. Only the training set is resampled."""
    spark = df.sparkSession
    methods = Resampler.METHODS
    split_df = checkpointed(with_split(df))
    resampler = Resampler(split_df.filter("split = 'train'"), features)
    part_dfs = [
        *map_concurrently(spark, resampler.balanced, methods),
        split_df.filter("split = 'test'").drop("split"),
    ]
    combined_df = reduce(
        DataFrame.unionByName,
        (
            part_df.withColumn("part", F.lit(part))
            for part, part_df in enumerate(part_dfs)
        ),
    )
    indexed_df = checkpointed(
        combined_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    test_parts = (len(methods),)

    with TrainingData.of(
        indexed_df, Scaler.standard(split_df, features), "part", key="row_id"
    ) as data:
        fits = [
            FitSpec({}, (part,)) for part in range(len(methods)) if data.size([part])
        ]
        matrices = confusions(
            data,
            [
                (model, test_parts)
                for model in LEARNERS[learner_name].fit_many(data, fits)
            ],
        )
        original_counts = data.class_sizes([methods.index("none")])
        test_counts = data.class_sizes(test_parts)
        count_rows = [
            (
                method,
                label,
                CLASSES[label],
                original_counts[label],
                data.class_sizes([part])[label],
                test_counts[label],
            )
            for part, method in enumerate(methods)
            for label in np.flatnonzero(original_counts)
        ]
    scores_df = class_scores(
        create_small_table(
            spark,
            zip(methods, (matrix.tolist() for matrix in matrices)),
            _CONFUSION_SCHEMA,
        )
    )
    count_schema = "n_before bigint, n_after bigint, n_test bigint"
    return (
        create_small_table(
            spark,
            count_rows,
            f"model string, class_code int, {quoted(TARGET)} string, {count_schema}",
        )
        .join(scores_df, ["model", "class_code"], "left")
        .fillna(0.0, list(SCORES))
        .selectExpr(
            "model AS method", quoted(TARGET), "n_before", "n_after", "n_test", *SCORES
        )
    )


def build_importance_table(
    spark: SparkSession, importances: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Return `(model, feature, importance, position)` rows, ranked by descending importance within each model."""
    rows = [
        (model, feature, scores[feature], rank)
        for model, scores in importances.items()
        for rank, feature in enumerate(
            sorted(sorted(scores), key=scores.get, reverse=True), 1
        )
    ]
    return create_small_table(
        spark, rows, "model string, feature string, importance double, position int"
    )


def get_feature_importances(
    model: Model, features: Sequence[str]
) -> dict[str, float] | None:
    importances = model.importances()
    return None if importances is None else dict(zip(features, importances.tolist()))


def compare_importances(data: TrainingData, names: Sequence[str]) -> DataFrame:
    """Fit the named tree learners on all rows and return their feature importances."""
    learners = get_learners(names)
    importances = map_concurrently(
        data.spark,
        lambda name: get_feature_importances(learners[name].fit(data), data.features),
        names,
    )
    return build_importance_table(data.spark, dict(zip(names, importances)))
