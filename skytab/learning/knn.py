"""K-nearest neighbors (k-NN) classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import array_of, array_argmax
from skytab.learning.data import FitSpec, Hyperparameters, TrainingData
from skytab.learning.model import Model
from skytab.operators.neighbors import NeighborIndex
from skytab.operators.sampling import sample_deterministically
from skytab.runtime import checkpointed, map_concurrently

_IS_WEIGHTED = {"uniform": "false", "distance": "true"}


def _class_votes(k: str, weighted: str, num_classes: int) -> str:
    """Build a SQL array expression with each class's total vote weight among the `k` nearest neighbors.

    Weighted votes use inverse distance. If any neighbors are at distance 0,
    only those vote, with equal weight.
    """
    weight_expr = f"""CASE WHEN NOT {weighted} THEN 1D
                      WHEN neighbors[0].distance = 0 THEN double(voter.distance = 0)
                      ELSE 1 / voter.distance END"""
    class_exprs = (
        f"aggregate(slice(neighbors, 1, {k}), 0D, (total, voter) -> IF(voter.label = {code}, total + {weight_expr}, total))"
        for code in range(num_classes)
    )
    return array_of(class_exprs)


@dataclass(frozen=True)
class NeighborsModel(Model):
    """A k-NN model that stores its training `points` as a distributed DataFrame."""

    points: DataFrame
    setting: Hyperparameters
    width: int
    classes: int

    def explain(self, df: DataFrame) -> DataFrame:
        """Score the rows and add a `neighbors` column with each row's nearest neighbors."""
        k = self.setting["k"]
        neighbors_df = NeighborIndex(self.points, self.width, k).join(
            df, self.setting["metric"]
        )
        votes_expr = _class_votes(
            str(k), _IS_WEIGHTED[self.setting["weights"]], self.classes
        )
        votes_df = neighbors_df.selectExpr("*", f"{votes_expr} AS votes")
        total_expr = " + ".join(f"votes[{code}]" for code in range(self.classes))
        probability_expr = array_of(
            f"votes[{code}] / ({total_expr})" for code in range(self.classes)
        )
        return votes_df.selectExpr(
            "* EXCEPT (votes)", f"{probability_expr} AS probability"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.explain(df).drop("neighbors")


def _downsample(df: DataFrame, num_rows: int, max_points: int | None) -> DataFrame:
    return (
        df
        if max_points is None
        else checkpointed(sample_deterministically(df, num_rows, max_points))
    )


def fit_neighbors(data: TrainingData, specs: Sequence[FitSpec]) -> list[NeighborsModel]:
    """Build one k-NN model per spec from all its training rows, or from a random sample if `max_points` is set.

    With dozens of features, a search has to scan most points. Capping their number keeps the cost per query fixed.
    """

    def get_training_points(spec: FitSpec) -> DataFrame:
        train_df = data.source.filter(F.col("part").isin(list(spec.parts))).drop("part")
        return _downsample(train_df, data.size(spec.parts), spec.setting["max_points"])

    return [
        NeighborsModel(
            get_training_points(spec), dict(spec.setting), data.width, len(data.classes)
        )
        for spec in specs
    ]


def validate_neighbors(
    data: TrainingData, param_sets: Sequence[Hyperparameters]
) -> np.ndarray:
    """Return cross-validation confusion matrices, indexed by `[param_set, fold, actual, predicted]`.

    One search per metric and `max_points` value covers all folds, values of `k` and weighting schemes.
    As for the final model, `max_points` rows are sampled from all folds. Each fold is then scored
    against the sampled points of the other folds.
    """
    df = data.rows.withColumnRenamed("part", "fold")
    num_classes = len(data.classes)
    max_k = max(params["k"] for params in param_sets)
    neighbor_indexes = {
        max_points: NeighborIndex(
            _downsample(df, data.size(data.parts), max_points),
            data.width,
            max_k,
            across_folds=True,
        )
        for max_points in {params["max_points"] for params in param_sets}
    }
    get_search_key = itemgetter("max_points", "metric")

    def count_predictions(search_key: tuple[int | None, str]) -> list:
        param_indices = [
            idx
            for idx, params in enumerate(param_sets)
            if get_search_key(params) == search_key
        ]
        variants_expr = array_of(
            f"struct({param_sets[idx]['k']} AS k, {_IS_WEIGHTED[param_sets[idx]['weights']]} AS weighted)"
            for idx in param_indices
        )
        max_points, metric = search_key
        votes_expr = f"transform({variants_expr}, way -> {_class_votes('way.k', 'way.weighted', num_classes)})"
        # Skip vote aggregation when all neighbors share a label, since every parameter set predicts that label.
        predictions_expr = f"""IF(array_min(neighbors.label) = array_max(neighbors.label),
                          array_repeat(neighbors[0].label, {len(param_indices)}),
                          transform({votes_expr}, votes -> {array_argmax("votes")})) AS verdicts"""
        predictions_df = neighbor_indexes[max_points].join(
            df.drop("id"), metric, kept=["fold", "label", predictions_expr]
        )
        exploded_df = predictions_df.selectExpr(
            "posexplode(verdicts) AS (variant, predicted)", "fold", "label"
        )
        count_rows = (
            exploded_df.groupBy("variant", "fold", "label", "predicted")
            .count()
            .collect()
        )
        return [(param_indices[variant], *rest) for variant, *rest in count_rows]

    counts = np.zeros(
        (len(param_sets), len(data.parts), num_classes, num_classes), np.int64
    )
    for search_counts in map_concurrently(
        data.spark, count_predictions, set(map(get_search_key, param_sets))
    ):
        for idx, fold, actual, predicted, n in search_counts:
            counts[idx, data.parts.index(fold), actual, predicted] = n
    return counts
