"""Accuracy, precision, recall and F1 of stored predictions.

Predictions are rows `(objid, model, actual, predicted, p0, p1, ...)` with class codes and one
probability per class. All scores are derived from confusion matrices, so the rows are aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import CLASSES, KEY
from skytab.functions.expressions import array_of, name_at, ratio_or_zero
from skytab.operators.ordering import with_global_row_number

SCORES = ("precision", "recall", "f1")


def probability_columns(classes: Sequence[str] = CLASSES) -> list[str]:
    return [f"p{code}" for code in range(len(classes))]


def is_class_code(value: str, classes: Sequence[str] = CLASSES) -> str:
    return f"({value} >= 0 AND {value} < {len(classes)})"


def filter_known_classes(
    predictions: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Keep predictions whose actual and predicted class codes are both valid."""
    return predictions.filter(
        f"{is_class_code('actual', classes)} AND {is_class_code('predicted', classes)}"
    )


def deduplicate_predictions(
    predictions: DataFrame, key: str | None, *columns: str
) -> DataFrame:
    """Select distinct `(key, model, columns...)` rows. Without a key, the input is assumed to have no duplicates."""
    return (
        predictions.select(key, "model", *columns).distinct()
        if key
        else predictions.select("model", *columns)
    )


def confusion(
    predictions: DataFrame, classes: Sequence[str] = CLASSES, key: str | None = KEY
) -> DataFrame:
    """Return one row per model with its `confusion[actual][predicted]` matrix. Supports streaming input."""
    codes = range(len(classes))
    matrix_expr = array_of(
        array_of(f"count_if(actual = {a} AND predicted = {p})" for p in codes)
        for a in codes
    )
    deduplicated_df = deduplicate_predictions(
        filter_known_classes(predictions, classes), key, "actual", "predicted"
    )
    return deduplicated_df.groupBy("model").agg(F.expr(f"{matrix_expr} AS confusion"))


def confusion_cells(matrices: DataFrame) -> DataFrame:
    """Explode confusion matrices into `(model, actual, predicted, n)` rows, including zero counts."""
    by_actual_df = matrices.selectExpr(
        "model", "posexplode(confusion) AS (actual, counts)"
    )
    return by_actual_df.selectExpr(
        "model", "actual", "posexplode(counts) AS (predicted, n)"
    )


def named_confusion_cells(
    matrices: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    return confusion_cells(matrices).selectExpr(
        "model",
        f"{name_at(classes, 'actual')} AS actual_class",
        f"{name_at(classes, 'predicted')} AS predicted_class",
        "n",
    )


def class_scores(matrices: DataFrame) -> DataFrame:
    """Compute scores for each class among a model's actual or predicted labels. Division by zero yields 0."""
    return (
        matrices.selectExpr(
            "model", "confusion", "posexplode(confusion) AS (class_code, counts)"
        )
        .selectExpr(
            "model",
            "class_code",
            "counts[class_code] AS hits",
            "aggregate(counts, 0L, (total, n) -> total + n) AS support",
            "aggregate(confusion, 0L, (total, line) -> total + line[class_code]) AS chosen",
        )
        .filter("support + chosen > 0")
        .selectExpr(
            "model",
            "class_code",
            "hits",
            "support",
            f"{ratio_or_zero('hits', 'chosen')} AS precision",
            f"{ratio_or_zero('hits', 'support')} AS recall",
            "2 * hits / (support + chosen) AS f1",
        )
    )


def model_scores(matrices: DataFrame) -> DataFrame:
    """Compute each model's row count, accuracy, and macro and support-weighted averages of the class scores."""
    averages = {"macro": "avg({})", "weighted": "sum({} * support) / sum(support)"}
    return (
        class_scores(matrices)
        .groupBy("model")
        .agg(
            F.expr("sum(support) AS n"),
            F.expr("sum(hits) / sum(support) AS accuracy"),
            *(
                F.expr(f"{averages[kind].format(score)} AS {score}_{kind}")
                for kind, score in product(averages, SCORES)
            ),
        )
    )


def score_report(matrices: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Build each model's classification report: a row per class, plus `accuracy`, `macro avg` and `weighted avg`."""
    per_class_df = class_scores(matrices).selectExpr(
        "model", f"{name_at(classes, 'class_code')} AS item", *SCORES, "support"
    )
    summary_expr = """stack(3, 'accuracy', double(NULL), double(NULL), accuracy,
                            'macro avg', precision_macro, recall_macro, f1_macro,
                            'weighted avg', precision_weighted, recall_weighted, f1_weighted)"""
    return per_class_df.union(
        model_scores(matrices).selectExpr("model", summary_expr, "n")
    )


def weighted_roc_areas(class_aucs: DataFrame) -> DataFrame:
    """Compute each model's `roc_auc` as the support-weighted average of its per-class AUCs."""
    return class_aucs.groupBy("model").agg(
        F.expr("sum(roc_auc * positives) / sum(positives) AS roc_auc")
    )


def compare_models(matrices: DataFrame, class_aucs: DataFrame) -> DataFrame:
    """Return one row per model with its support-weighted scores and ROC AUC."""
    scores_df = model_scores(matrices).selectExpr(
        "model",
        "n",
        "accuracy",
        "precision_weighted AS precision",
        "accuracy AS recall",
        "f1_weighted AS f1",
    )
    return scores_df.join(weighted_roc_areas(class_aucs), "model", "left")


def _metric_sort_order(comparison: DataFrame, metric: str) -> list:
    if metric.lower() not in comparison.columns:
        raise ValueError(
            f"Unknown metric {metric!r}; the comparison has {comparison.columns}."
        )
    return [F.desc_nulls_last(metric.lower()), "model"]


def rank_models(comparison: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Add a 1-based `position` that ranks models by descending metric, breaking ties by model name."""
    return with_global_row_number(
        comparison, _metric_sort_order(comparison, metric)
    ).withColumn("position", F.expr("int(position)"))


def best_model(comparison: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Return the row of the model with the highest value of the metric."""
    return comparison.orderBy(_metric_sort_order(comparison, metric)).limit(1)
