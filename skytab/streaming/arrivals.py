"""Streaming source for directories of incoming Parquet files."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytab.runtime import SHUFFLE_PARTITIONS_KEY, task_count
from skytab.sources import files

_KEYS_PER_STATE_PARTITION = (2_000, 20_000_000)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """A file source that ingests up to `bytes_per_batch` per micro-batch, but always at least one file.

    Without a trigger `interval` such as "1 minute", a job processes the available files and then stops;
    on restart, it processes only new files. Spark fixes the number of `state_partitions` when a job
    first starts; it defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    bytes_per_batch: int = 64 << 30
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def backfill(cls, spark: SparkSession, table_path: str) -> Arrivals:
        """Create a source that streams an existing table in place, sizing state partitions by row count."""
        row_count = spark.read.parquet(table_path).count()
        return cls(
            spark,
            table_path,
            state_partitions=task_count(spark, row_count, *_KEYS_PER_STATE_PARTITION),
        )

    def read(self, ddl: str) -> DataFrame:
        files.require_path(self.spark, self.folder, "Arrival folder")
        reader = self.spark.readStream.schema(ddl).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        # The file source only accepts a single file if its path is a glob pattern.
        parent, sep, name = self.folder.rpartition("/")
        return reader.parquet(
            f"{parent}{sep}{{{name}}}"
            if files.is_file(self.spark, self.folder)
            else self.folder
        )

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a query that checkpoints its offsets and state to `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config on start, so the original value can be restored immediately.
        with _start_lock:
            original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
            )
            try:
                return (
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
