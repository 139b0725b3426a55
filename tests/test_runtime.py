import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from skytab import runtime

SIMULATED_CLUSTER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from skytab import runtime
from skytab.session import build_session

runtime._is_local = lambda spark: False
spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[2]})
runtime.ship_library(spark)
print(spark.sparkContext.parallelize([0]).map(lambda _: __import__("skytab").__file__).first())
"""


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_tasks_import_shipped_package(tmp_path):
    command = [
        sys.executable,
        "-c",
        SIMULATED_CLUSTER_SCRIPT,
        str(Path(runtime.__file__).parents[1]),
        str(tmp_path),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300, check=True
    )
    assert ".zip/skytab" in result.stdout


def test_materialize_if_small_enforces_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 10)
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 1000)
    assert runtime.materialize_if_small(spark.range(10)).count() == 10
    assert runtime.materialize_if_small(spark.range(11)) is None
    assert (
        runtime.materialize_if_small(spark.range(1).selectExpr("repeat('x', 2000)"))
        is None
    )


def test_long_strings_are_not_collected_from_oversized_table(spark, monkeypatch):
    remarks_df = spark.range(2000).selectExpr(
        "id", "repeat(string(id % 10), 25000) AS remark"
    )
    fetched = []
    to_arrow = type(remarks_df).toArrow
    monkeypatch.setattr(
        type(remarks_df),
        "toArrow",
        lambda df: fetched.append(to_arrow(df)) or fetched[-1],
    )
    assert (
        runtime.materialize_if_small(remarks_df) is None
        and sum(table.nbytes for table in fetched) < 100_000
    )
    assert runtime.materialize_if_small(remarks_df.filter("id = 3")).collect() == [
        (3, "3" * 25000)
    ]
