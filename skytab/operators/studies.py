"""Summaries of training logs: hyperparameter searches, feature importances and epoch histories.

A study is one training session. Logs may contain duplicate rows and may be heavily skewed by study or model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytab.functions.expressions import (
    array_of,
    finite_or_null,
    is_finite,
    quoted,
    text,
)
from skytab.operators.ordering import with_row_number
from skytab.operators.splitting import DEFAULT_FOLDS

TRAINING_RUN_KEYS = ("study_id", "model")
TREE_MODELS = ("random_forest", "extra_trees", "gradient_boosting", "decision_tree")


def _summarize_searches(trials_df: DataFrame, folds: int) -> DataFrame:
    """Return one row per search, where `winner` is the best parameter set with a finite score on every fold."""
    score_exprs = [
        f"max(IF(fold = {fold}, {finite_or_null('score')}, NULL))"
        for fold in range(folds)
    ]
    candidate_expr = (
        "struct(-round(cv_mean, 9) AS shortfall, setting_no, params, cv_mean, scores)"
    )
    return (
        trials_df.groupBy(*TRAINING_RUN_KEYS, "setting_no", "params")
        .agg(
            F.expr(f"{array_of(score_exprs)} AS scores"),
            F.expr(f"({' + '.join(score_exprs)}) / {folds} AS cv_mean"),
            F.expr(f"sum({finite_or_null('fit_seconds')}) AS seconds"),
        )
        .groupBy(*TRAINING_RUN_KEYS)
        .agg(
            F.expr(f"min(IF(cv_mean IS NULL, NULL, {candidate_expr})) AS winner"),
            F.expr("int(count(cv_mean)) AS n_qualified"),
            F.expr("min(setting_no) < max(setting_no) AS tuned"),
            F.expr("coalesce(sum(seconds), 0D) AS total_seconds"),
        )
    )


def select_best_params(trials_df: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return the best parameter set for each search, breaking ties by the lowest `setting_no`.

    Duplicate rows don't affect the result, so deduplication is skipped.
    """
    return (
        _summarize_searches(trials_df, folds)
        .filter("n_qualified > 0")
        .select(
            *TRAINING_RUN_KEYS,
            "winner.setting_no",
            "winner.params",
            "winner.cv_mean",
            "n_qualified",
        )
    )


def _rank_within_study(
    df: DataFrame, score_col: str, decimals: int, tiebreak_col: str
) -> DataFrame:
    sort_keys = [F.round(score_col, decimals).desc_nulls_last(), tiebreak_col]
    return with_row_number(df, ["study_id"], sort_keys).selectExpr(
        *map(quoted, df.columns), "int(place + 1) AS position"
    )


def summarize_models(
    trials_df: DataFrame, importances_df: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Rank each study's models by their best mean CV score. Scores default to 0 if no parameter set qualifies."""
    sum_squares_expr = "aggregate(winner.scores, 0D, (total, score) -> total + pow(score - winner.cv_mean, 2))"
    has_importances_df = (
        importances_df.select(*TRAINING_RUN_KEYS)
        .distinct()
        .selectExpr("*", "true AS explained")
    )
    summary_df = (
        _summarize_searches(trials_df.distinct(), folds)
        .join(has_importances_df, list(TRAINING_RUN_KEYS), "left")
        .selectExpr(
            "*",
            "coalesce(winner.cv_mean, 0D) AS cv_mean",
            f"coalesce(sqrt({sum_squares_expr} / {folds}), 0D) AS cv_std",
        )
        .selectExpr(
            *TRAINING_RUN_KEYS,
            "cv_mean",
            "cv_std",
            "coalesce(array_min(winner.scores), 0D) AS cv_min",
            "coalesce(array_max(winner.scores), 0D) AS cv_max",
            "cv_mean - cv_std AS cv_low",
            "cv_mean + cv_std AS cv_high",
            "tuned",
            "explained IS NOT NULL AS has_importances",
            "total_seconds",
        )
    )
    return _rank_within_study(summary_df, "cv_mean", 9, "model")


def pivot_importances(
    importances_df: DataFrame, models: Sequence[str] = TREE_MODELS
) -> DataFrame:
    """Pivot to one row per study and feature, with a column per listed model and the mean over all reporting models."""
    pivoted_df = (
        importances_df.selectExpr(
            *TRAINING_RUN_KEYS,
            "feature",
            f"{finite_or_null('importance')} AS importance",
        )
        .distinct()
        .groupBy("study_id", "feature")
        .agg(
            *(
                F.expr(
                    f"max(IF(model = {text(model)}, importance, NULL)) AS {quoted(model)}"
                )
                for model in models
            ),
            F.expr("int(count(importance)) AS n_models"),
            F.expr("avg(importance) AS mean_importance"),
        )
    )
    return _rank_within_study(pivoted_df, "mean_importance", 12, "feature")


def leading_features(
    importances_df: DataFrame,
    top_n: int = 20,
    group_cols: Sequence[str] = TRAINING_RUN_KEYS,
) -> DataFrame:
    """Return the `top_n` most important features per group. Spark also applies the limit before the shuffle."""
    importance_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("importance"), "feature"
    )
    return (
        importances_df.filter(is_finite("importance"))
        .select(*group_cols, "feature", "importance")
        .distinct()
        .select(
            *group_cols,
            F.row_number().over(importance_window).alias("position"),
            "feature",
            "importance",
        )
        .filter(f"position <= {top_n}")
    )


def mean_importances(importances_df: DataFrame) -> DataFrame:
    """Return `(model, feature, importance)` rows, averaged over all studies."""
    valid_df = importances_df.filter(is_finite("importance")).distinct()
    return valid_df.groupBy("model", "feature").agg(
        F.avg("importance").alias("importance")
    )


def mean_fit_seconds(trials_df: DataFrame) -> DataFrame:
    """Return `(model, mean_seconds)` rows, averaged over all fits with a finite duration."""
    fit_times_df = trials_df.filter(is_finite("fit_seconds")).select(
        *TRAINING_RUN_KEYS, "setting_no", "fold", "fit_seconds"
    )
    return (
        fit_times_df.distinct()
        .groupBy("model")
        .agg(F.avg("fit_seconds").alias("mean_seconds"))
    )


def summarize_histories(epochs_df: DataFrame) -> DataFrame:
    """Return each run's final metrics and best epoch, chosen by validation loss if available, else training loss."""

    def build_min_loss_expr(loss_col: str) -> str:
        return (
            f"min(IF({is_finite(loss_col)}, struct({loss_col} AS loss, epoch), NULL))"
        )

    return (
        epochs_df.distinct()
        .groupBy(*TRAINING_RUN_KEYS)
        .agg(
            F.expr("int(count(*)) AS epochs_logged"),
            F.expr("max(epoch) AS last_epoch"),
            *(
                F.expr(f"max_by({finite_or_null(c)}, epoch) AS final_{c}")
                for c in ("loss", "accuracy", "val_accuracy")
            ),
            F.expr(
                f"IF({build_min_loss_expr('val_loss')} IS NULL, 'loss', 'val_loss') AS monitored"
            ),
            F.expr(
                f"coalesce({build_min_loss_expr('val_loss')}, {build_min_loss_expr('loss')}) AS best"
            ),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.loss AS best_loss", "best.epoch AS best_epoch"
        )
    )
