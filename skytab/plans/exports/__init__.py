"""Queries over the raw CSV exports in `catalog_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from skytab.jobs.dashboard import build_dashboard
from skytab.plans import create_scratch_run
from skytab.runtime import scratch_path
from skytab.sources.tables import read_catalog, read_table


def build_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table for each dashboard view and return a summary of the engineered features."""
    with create_scratch_run(spark, "dashboard") as run:
        return build_dashboard(read_table(spark, data_dir, "catalog_lines"), run)
