"""Versioned output directories with atomic publishing, so readers only see complete runs.

Each run writes to a new `run-NNNNNN` directory and adds a completion marker last. The highest-numbered
complete run is the current result. A rerun therefore supersedes earlier results as a whole, a failed
run leaves the current result unchanged, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytab.functions.expressions import quoted
from skytab.runtime import map_concurrently
from skytab.sources import files
from skytab.sources.tables import export_csv

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)")
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """The output directory of a single run, containing named tables and small files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps don't recompute it."""
        (df.coalesce(1) if df.isLocal() else df).write.partitionBy(
            *partition_by
        ).parquet(self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write_table(name, builders[name]()), builders
        )
        return dict(zip(builders, stored_dfs))

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table. An empty partitioned table has no data files, so it requires `schema`."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write_csv(self, name: str, df: DataFrame) -> None:
        export_csv(df, self.path(name))

    def write_text(self, name: str, content: str) -> None:
        files.write_bytes(self.spark, self.path(name), content.encode())

    def read_text(self, name: str) -> str:
        return files.read_bytes(self.spark, self.path(name)).decode()

    def write_json(self, name: str, content: Any) -> None:
        self.write_text(name, json.dumps(content, indent=2))

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))


def _list_run_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    matches = map(_RUN_NAME_PATTERN.fullmatch, files.list_subdirs(spark, output_dir))
    return sorted(int(match[1]) for match in matches if match)


def _get_run(spark: SparkSession, output_dir: str, run_number: int) -> Run:
    return Run(spark, f"{output_dir.rstrip('/')}/run-{run_number:06d}")


@contextmanager
def publish(spark: SparkSession, output_dir: str) -> Iterator[Run]:
    """Start a new run and commit it as the current result if the block exits without an error."""
    run = _get_run(
        spark, output_dir, max(_list_run_numbers(spark, output_dir), default=0) + 1
    )
    run.write_text(_STARTED, "")
    yield run
    run.write_text(_COMPLETE, "")


def get_latest_run(spark: SparkSession, output_dir: str) -> Run | None:
    """Return the latest complete run in `output_dir`, or None if there is none."""
    runs = (
        _get_run(spark, output_dir, run_number)
        for run_number in reversed(_list_run_numbers(spark, output_dir))
    )
    return next((run for run in runs if files.exists(spark, run.path(_COMPLETE))), None)
