"""Compare models on their stored predictions and write result tables, a text report and dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame

from skytab.catalog import CLASSES, KEY
from skytab.operators import curves, metrics, studies
from skytab.runtime import (
    checkpointed,
    collect_small,
    create_small_table,
    run_concurrently,
)
from skytab.sources.results import Run

DASHBOARD_FEATURES = 5

_HEADINGS = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1-Score",
    "roc_auc": "ROC-AUC",
}


def _format_decimal(value: float | None, decimals: int) -> str:
    return "" if value is None else f"{value:.{decimals}f}"


def _format_table(rows: Sequence[Sequence[str]]) -> list[str]:
    widths = [max(map(len, column)) for column in zip(*rows)]
    return [
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths)).rstrip()
        for row in rows
    ]


def _format_heading(title: str, underline_char: str) -> list[str]:
    return [title, underline_char * len(title)]


def format_report(
    ranking: Sequence[dict],
    score_rows: Sequence[dict],
    classes: Sequence[str],
    now: datetime,
) -> str:
    """Format the text report from the comparison rows (sorted best first) and the `score_report` rows."""
    summary = [
        [row["model"], *(_format_decimal(row[metric], 4) for metric in _HEADINGS)]
        for row in ranking
    ]
    lines = [
        *_format_heading("MODEL EVALUATION REPORT", "="),
        f"Generated: {now:%Y-%m-%d %H:%M:%S %Z}",
        "",
    ]
    lines += [
        *_format_heading("Comparison", "-"),
        *_format_table([["Model", *_HEADINGS.values()], *summary]),
        "",
    ]
    if ranking:
        lines += [
            f"Best model: {ranking[0]['model']} (accuracy {ranking[0]['accuracy']:.4f})",
            "",
        ]

    score_lookup = {(row["model"], row["item"]): row for row in score_rows}
    for model in (row["model"] for row in ranking):
        rows = (
            score_lookup.get((model, item))
            for item in [*classes, "accuracy", "macro avg", "weighted avg"]
        )
        table = [
            [
                row["item"],
                *(_format_decimal(row[score], 2) for score in metrics.SCORES),
                str(row["support"]),
            ]
            for row in rows
            if row
        ]
        body = (
            _format_table([["", *metrics.SCORES, "support"], *table])
            if table
            else ["No predictions."]
        )
        lines += [*_format_heading(f"Model: {model}", "-"), *body, ""]
    return "\n".join(lines)


def _compute_confusions_and_thresholds(
    predictions: DataFrame, classes: Sequence[str], key: str | None
) -> list[DataFrame]:
    steps = (
        lambda: checkpointed(metrics.confusion(predictions, classes, key)),
        lambda: curves.threshold_counts(predictions, classes, key),
    )
    return run_concurrently(predictions.sparkSession, *steps)


def evaluate_and_report(
    predictions: DataFrame,
    run: Run,
    classes: Sequence[str] = CLASSES,
    failed: Sequence[str] = (),
) -> DataFrame:
    """Rank the models and return the comparison table. Models listed in `failed` get zero scores.

    Writes `report.txt`, the `comparison` CSV, and each model's `predictions` and `confusion` counts.
    """
    # Model names may not be valid directory names, so partition by a sanitized name and keep the original in `model`.
    output_df = predictions.distinct().selectExpr(
        "*", "left(regexp_replace(model, '[^A-Za-z0-9]', '_'), 80) AS folder"
    )
    stored_df = run.write_table("predictions", output_df, partition_by=["folder"])
    confusion_df, thresholds_df = _compute_confusions_and_thresholds(
        stored_df, classes, key=None
    )
    scores_df = metrics.compare_models(confusion_df, curves.curve_areas(thresholds_df))
    if failed:
        zero_score_rows = [(name, 0, *(0.0 for _ in _HEADINGS)) for name in failed]
        scores_df = scores_df.union(
            create_small_table(run.spark, zero_score_rows, scores_df.schema.toDDL())
        )
    comparison_df = metrics.rank_models(scores_df)

    def write_report() -> None:
        ranking = sorted(
            collect_small(comparison_df, "models"), key=lambda row: row["position"]
        )
        score_rows = collect_small(
            metrics.score_report(confusion_df, classes), "report lines"
        )
        run.write_text(
            "report.txt", format_report(ranking, score_rows, classes, datetime.now(UTC))
        )

    steps = (
        write_report,
        lambda: run.write_csv("comparison", comparison_df.orderBy("position")),
        lambda: run.write_table(
            "confusion", metrics.named_confusion_cells(confusion_df, classes)
        ),
    )
    run_concurrently(run.spark, *steps)
    return comparison_df


def build_model_dashboard(
    predictions: DataFrame,
    importances: DataFrame,
    trials: DataFrame,
    run: Run,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Write the dashboard panels and the ROC and precision-recall curve points.

    Returns the panels as `(panel, model, item, value)` rows.
    """
    confusion_df, thresholds_df = _compute_confusions_and_thresholds(
        predictions, classes, KEY
    )
    thresholds_df = checkpointed(thresholds_df)
    weighted_scores = ", ".join(
        f"'{score}', {score}_weighted" for score in metrics.SCORES
    )
    top_features_df = studies.leading_features(
        studies.mean_importances(importances), DASHBOARD_FEATURES, ["model"]
    )
    panels = [
        metrics.model_scores(confusion_df).selectExpr(
            "model",
            "'metrics' AS panel",
            f"stack(4, 'accuracy', accuracy, {weighted_scores}) AS (item, value)",
        ),
        metrics.confusion_cells(confusion_df).selectExpr(
            "model",
            "'confusion' AS panel",
            "concat(actual, '>', predicted) AS item",
            "double(n) AS value",
        ),
        curves.curve_areas(thresholds_df).selectExpr(
            "model",
            "string(class_code) AS item",
            "stack(2, 'roc_auc', roc_auc, 'average_precision', average_precision) AS (panel, value)",
        ),
        top_features_df.selectExpr(
            "model", "'importance' AS panel", "feature AS item", "importance AS value"
        ),
        studies.mean_fit_seconds(trials).selectExpr(
            "model",
            "'training_time' AS panel",
            "'mean_seconds' AS item",
            "mean_seconds AS value",
        ),
    ]
    combined_df = reduce(DataFrame.unionByName, panels).select(
        "panel", "model", "item", "value"
    )
    steps = (
        lambda: run.write_table("panels", combined_df, partition_by=["panel"]),
        lambda: run.write_table("roc_points", curves.roc_points(thresholds_df)),
        lambda: run.write_table(
            "precision_recall_points", curves.precision_recall_points(thresholds_df)
        ),
    )
    return run_concurrently(run.spark, *steps)[0]
