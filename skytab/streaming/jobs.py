"""Streaming jobs whose output is independent of arrival order, batch boundaries and restarts.

Records and their duplicates can arrive arbitrarily late, so there is no watermark: all keys are retained
in Spark's state store, partitioned by key. Each job stores its tables and checkpoints under one
output directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytab.catalog import KEY, MAIN_FEATURES
from skytab.functions.expressions import all_finite, finite_or_null, quoted, text
from skytab.learning.model import class_probability_columns
from skytab.learning.store import ModelStore
from skytab.operators import metrics
from skytab.operators.engineering import with_row_features
from skytab.operators.moments import SAMPLE_STD, feature_name_expr, grouped_moments
from skytab.operators.profiling import classify_severity
from skytab.sources.tables import SCHEMAS
from skytab.streaming.arrivals import Arrivals
from skytab.streaming.keyed_table import UpsertTable

DETECTION_KEY = "detection_id"


@dataclass(frozen=True)
class StreamJob(ABC):
    arrivals: Arrivals
    output_dir: str

    @abstractmethod
    def start(self) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run(self) -> DataFrame:
        """Run until all queries terminate, then return the output table."""
        queries = self.start()
        try:
            # Poll each query with a short timeout so that a failure in any of them fails the job.
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.table()

    def _keyed(self, name: str, *key_cols: str) -> UpsertTable:
        return UpsertTable(self.arrivals.spark, f"{self.output_dir}/{name}", key_cols)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        return self.arrivals.start(writer, f"{self.output_dir}/progress/{name}")

    def _append(self, name: str, df: DataFrame) -> StreamingQuery:
        return self._start(
            name,
            df.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{name}"
            ),
        )

    def _detections(self) -> DataFrame:
        return self.arrivals.read(SCHEMAS["new_detections"])


class FeatureStream(StreamJob):
    """Deduplicate detections and append their row-wise features to the `features` table."""

    def _features(self) -> DataFrame:
        detections = (
            self._detections()
            .drop("received_at", "field")
            .dropDuplicates([DETECTION_KEY])
        )
        features_df = with_row_features(detections, ids=[DETECTION_KEY, KEY])
        return features_df.select(
            DETECTION_KEY,
            KEY,
            "observed_at",
            *features_df.columns[len(detections.columns) :],
        )

    def start(self) -> list[StreamingQuery]:
        return [self._append("features", self._features())]

    def table(self) -> DataFrame:
        return self.arrivals.spark.read.schema(self._features().schema).parquet(
            f"{self.output_dir}/features"
        )


class QualityStream(StreamJob):
    """Maintain `daily_quality`: missing counts and summary statistics per main feature and UTC observation date."""

    @property
    def _table(self) -> UpsertTable:
        return self._keyed("daily_quality", "day", "feature")

    def start(self) -> list[StreamingQuery]:
        day_expr = "date_from_unix_date(int(floor(unix_seconds(coalesce(observed_at, received_at)) / 86400)))"
        detections = self._detections().selectExpr(
            DETECTION_KEY, f"{day_expr} AS day", *MAIN_FEATURES
        )
        profile_df = grouped_moments(
            detections.dropDuplicates([DETECTION_KEY]), MAIN_FEATURES, ["day"]
        ).selectExpr(
            "day",
            feature_name_expr(MAIN_FEATURES),
            "rows AS n",
            "rows - n AS missing_count",
            f"{classify_severity('(rows - n)', 'rows')} AS severity",
            "mean",
            f"{SAMPLE_STD} AS std",
            "low AS min_value",
            "high AS max_value",
        )
        return [self._start("daily_quality", self._table.sink(profile_df))]

    def table(self) -> DataFrame:
        return self._table.read()


class MetricsStream(StreamJob):
    """Maintain `model_metrics`: each model's cumulative accuracy, precision, recall and F1."""

    @property
    def _table(self) -> UpsertTable:
        return self._keyed("model_metrics", "model")

    def start(self) -> list[StreamingQuery]:
        confusion_df = metrics.confusion(
            self.arrivals.read(SCHEMAS["model_predictions"])
        )

        def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(metrics.model_scores(batch_df), batch_id)

        writer = confusion_df.writeStream.outputMode("update").foreachBatch(
            upsert_metrics
        )
        return [self._start("model_metrics", writer)]

    def table(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class ClassificationStream(StreamJob):
    """Maintain `latest_classes`: each object's predicted class from its latest complete detection.

    Incomplete detections are quarantined in `invalid_detections` with a rejection reason. The model must
    support row-wise scoring, which all models except nearest-neighbor do.
    """

    store: ModelStore
    model: str

    @property
    def _table(self) -> UpsertTable:
        return self._keyed("latest_classes", KEY)

    def start(self) -> list[StreamingQuery]:
        classifier = self.store.load(self.model)
        features = classifier.scaler.columns
        detections = self._detections()
        confidence = f"array_max(array({', '.join(map(quoted, class_probability_columns(classifier.classes)))}))"
        # Structs compare field by field, nulls first, so a late-arriving older detection never replaces a newer one.
        latest_expr = f"max(struct(observed_at, received_at, {DETECTION_KEY}, predicted, {confidence} AS confidence))"
        latest = (
            classifier.classify(detections.filter(all_finite(features)))
            .groupBy(KEY)
            .agg(F.expr(latest_expr).alias("latest"))
            .select(
                KEY,
                f"latest.{DETECTION_KEY}",
                "latest.observed_at",
                "latest.predicted",
                "latest.confidence",
            )
        )
        missing_cols = ", ".join(
            f"IF({finite_or_null(quoted(name))} IS NULL, {text(name)}, NULL)"
            for name in features
        )
        invalid = (
            detections.filter(f"({all_finite(features)}) IS NOT TRUE")
            .dropDuplicates([DETECTION_KEY])
            .selectExpr(
                "*",
                f"concat('no finite value for ', concat_ws(', ', {missing_cols})) AS reason",
            )
        )
        return [
            self._start("latest_classes", self._table.sink(latest)),
            self._append("invalid_detections", invalid),
        ]

    def table(self) -> DataFrame:
        return self._table.read()
