"""SparkSession factory with this library's default configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every key, so use RocksDB to avoid being limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets halve Python task overhead. On a cluster, the temp directory path may be too long for them.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under `spark-submit`, omit `master` and set it on the command line."""
    local_settings = (
        _LOCAL_SETTINGS
        if os.name == "posix" and (master or "").split("[")[0] == "local"
        else {}
    )
    builder = SparkSession.builder.appName("skytab").config(
        map={**_SETTINGS, **local_settings, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
