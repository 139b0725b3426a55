"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytab.sources.results import get_latest_run, publish


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends its changed rows, and reads return the latest row per key.

    Append cost scales with the number of changed rows rather than the table size, and replaying a batch
    after a failure is idempotent. Every `compact_every` batches, the table is compacted into a new run.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    compact_every: int = 50

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*versions.columns), "_batch").alias("newest")
        return versions.groupBy(*self.key).agg(latest_row).select("newest.*")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        versions = batch_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        run = get_latest_run(self.spark, self.folder)
        if run and batch_id % self.compact_every:
            versions.write.mode("append").parquet(run.path("rows"))
            return
        with publish(self.spark, self.folder) as new_run:
            new_run.write_table(
                "rows",
                (
                    self._latest(versions.unionByName(run.read_table("rows")))
                    if run
                    else versions
                ),
            )

    def sink(self, updates: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the output of a streaming aggregation grouped by this table's key."""
        return updates.writeStream.outputMode("update").foreachBatch(self.upsert)

    def read(self) -> DataFrame:
        run = get_latest_run(self.spark, self.folder)
        if run is None:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet.")
        return self._latest(run.read_table("rows")).drop("_batch")
