"""Text quality scoring with a small neural network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.calibrated_network import CalibratedNetwork, fit_calibrated_network
from skytab.llm.corpus import get_consistent_labels
from skytab.llm.kernels import make_arrow_udf
from skytab.llm.word_vectors import WordVectors, train_word_vectors

MAX_EXAMPLES = 10_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from the text alone. Null texts and texts without words score 0."""

    vectors: WordVectors
    network: CalibratedNetwork

    def _score_words(self, words: np.ndarray) -> float:
        return (
            float(self.network.probabilities(self.vectors.pooled(words)))
            if len(words)
            else 0.0
        )

    def _score(self, spark: SparkSession) -> Column:
        return make_arrow_udf(spark, self._score_words, "double")(
            self.vectors.word_rows()
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is high quality."""
        return docs.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least `threshold`, without modifying them or triggering a shuffle."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled vectors and labels for the `max_examples` labelled ids with the lowest hashes, one text per id."""
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    matched_labels = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    pool_udf = make_arrow_udf(docs.sparkSession, vectors.pooled, "array<float>")
    examples = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(matched_labels.orderBy(*sample_order).limit(max_examples)),
            "doc_id",
        )
        .select("doc_id", "good", pool_udf(vectors.word_rows()).alias("features"))
        .groupBy("doc_id", "good")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, vectors.pooled_size), examples["good"].to_numpy()


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 42
) -> QualityClassifier:
    """Train word vectors on all `docs`, then fit the network on at most `max_examples` labelled documents.

    `labels` maps `doc_id` to a `quality` of 0 or 1; null and conflicting labels are ignored. With no labels,
    every text with words scores 0.5; with a single class, it gets the smoothed class frequency. The model
    depends on the rows and the seed, not on row order or partitioning.
    """
    vectors = train_word_vectors(docs, seed=seed)
    features, targets = _collect_training_examples(
        docs, labels, vectors, max_examples, seed
    )
    return QualityClassifier(
        vectors, fit_calibrated_network(features, targets, seed=seed)
    )
