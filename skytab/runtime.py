"""Cluster-safe utilities for shared scratch space, size-limited small tables and concurrent jobs."""

from __future__ import annotations

import io
import math
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skytab.functions.expressions import quoted
from skytab.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SMALL_TABLE_ROWS = 50_000
SMALL_TABLE_BYTES = 32 << 20
MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_setup_lock = threading.RLock()
_shipped_to: set[str] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="skytab-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpointed` for wide tables that benefit from column pruning."""
    path = scratch_path(df.sparkSession, "stage")
    # Measurements have high cardinality, so dictionary encoding only adds overhead.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per column or per model."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _collect_within_limit(df: DataFrame, rows: int) -> pa.Table | None:
    head = df.limit(rows + 1).toArrow()
    return head if head.num_rows <= rows else None


def materialize_if_small(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of `df`, or None if it exceeds `SMALL_TABLE_ROWS` or `SMALL_TABLE_BYTES`.

    Only variable-length columns count toward the byte limit. For rows over the per-row byte budget,
    only the size is collected until the total is known to fit.
    """
    varlen_cols = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    size_expr = " + ".join(
        ["0L", *(f"coalesce(octet_length(string({name})), 0)" for name in varlen_cols)]
    )
    limit = SMALL_TABLE_BYTES // SMALL_TABLE_ROWS
    masked_cols = (
        f"IF({size_expr} <= {limit}, {name}, NULL) AS {name}"
        for name in map(quoted, df.columns)
    )
    table = _collect_within_limit(
        df.selectExpr(f"{size_expr} AS _bytes", *masked_cols), SMALL_TABLE_ROWS
    )
    if table is None or (sizes := table.column(0).to_numpy()).sum() > SMALL_TABLE_BYTES:
        return None
    return df.sparkSession.createDataFrame(
        df.toArrow() if (sizes > limit).any() else table.remove_column(0), df.schema
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[dict]:
    """Collect a small table, such as a model's classes. Raise ValueError if it exceeds `max_rows`."""
    table = _collect_within_limit(df, max_rows)
    if table is None:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return table.to_pylist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def task_count(
    spark: SparkSession, rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the task count for compute-bound work: one per core, subject to the rows-per-task bounds."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, math.ceil(rows / max_rows_per_task), min(cores, rows // min_rows_per_task)
    )


def round_up_to_full_waves(spark: SparkSession, num_tasks: int) -> int:
    """If tasks outnumber cores, round up to a multiple of the core count so no core idles in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return num_tasks if num_tasks <= cores else math.ceil(num_tasks / cores) * cores


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned or checkpointed DataFrame if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `action` to each item in a thread pool so Spark jobs run concurrently. Results preserve input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent zero-argument callables with `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per application."""
    package_dir = Path(__file__).resolve().parent
    sc = spark.sparkContext
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive passed to --py-files.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        if _is_local(spark):
            paths = [str(package_dir.parent), sc.environment.get("PYTHONPATH")]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            archive_path = f"{scratch_path(spark, package_dir.name)}.zip"
            files.write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(files.qualify_path(spark, archive_path))
        _shipped_to.add(sc.applicationId)
