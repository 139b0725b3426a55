"""Check that streaming jobs produce correct tables after restarts, crashes and duplicate deliveries."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skytab.operators.splitting import select_training_objects
from skytab.plans import sql_of, streams
from skytab.streaming.arrivals import Arrivals
from skytab.streaming.jobs import FeatureStream, MetricsStream, QualityStream
from skytab.streaming.keyed_table import UpsertTable
from tests.support import assert_same_rows, load, run_sql


class StreamFeeder:
    """Writes a table to a stream's input directory in two overlapping batches, the second in reverse row order."""

    def __init__(self, spark, folder, table, tmp_path):
        self.path = tmp_path / "inbox"
        self.output = str(tmp_path / "output")
        self.path.mkdir()
        self.arrivals = Arrivals(spark, str(self.path))
        rows = pq.read_table(f"{folder}/{table}.parquet")
        self.parts = [rows[: len(rows) // 2], rows[len(rows) // 3 :][::-1]]

    def deliver(self, part_index):
        pq.write_table(self.parts[part_index], self.path / f"{part_index}.parquet")


def run_with_crash_and_restart(job, feeder):
    """Run the job, fail the second batch after its upsert, then restart to replay it and return the result."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise ConnectionError

    feeder.deliver(0)
    job.run()
    feeder.deliver(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        job.run()
    return job.run().toArrow()


def test_feature_stream_deduplicates_across_restarts(spark, awkward, tmp_path):
    feeder = StreamFeeder(spark, awkward, "new_detections", tmp_path)
    for part_index in (1, 0):
        feeder.deliver(part_index)
        result_df = FeatureStream(feeder.arrivals, feeder.output).run()
    assert_same_rows(
        result_df.toArrow(), run_sql(sql_of(streams.stream_engineer_features), awkward)
    )


def test_daily_quality_recovers_from_crash_and_ignores_session_time_zone(
    spark, awkward, tmp_path
):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    feeder = StreamFeeder(tokyo_session, awkward, "new_detections", tmp_path)
    actual = run_with_crash_and_restart(
        QualityStream(feeder.arrivals, feeder.output), feeder
    )
    assert_same_rows(actual, run_sql(sql_of(streams.stream_daily_quality), awkward))


def test_upsert_table_keeps_latest_rows_after_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    for batch in (0, 1, 1, 2, 2, 3):
        table.upsert(
            spark.range(batch, batch + 2, numPartitions=1).selectExpr(
                "id", f"{batch} AS seen"
            ),
            batch,
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Arrival folder"):
        MetricsStream(Arrivals(spark, str(tmp_path / "nowhere")), str(tmp_path)).run()
