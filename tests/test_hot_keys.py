"""Tests that shuffle joins stay correct and balanced with Spark's built-in skew handling disabled."""

import pytest
from pyspark.sql import functions as F

from skytab import runtime
from skytab.operators import joins
from skytab.operators.joins import salted_join, prefilter_by_keys

PARTITIONS = 8


@pytest.fixture(scope="module")
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(runtime.SHUFFLE_PARTITIONS_KEY, PARTITIONS)
    return session


def assert_balanced_partitions(df) -> None:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / PARTITIONS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(unaided, how):
    skewed_df = unaided.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = unaided.range(0, 9000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = salted_join(skewed_df, lookup_df, ["k"], how, spread_by=["id"])
    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(lookup_df, "k", how).orderBy("id").collect()
    )
    assert_balanced_partitions(joined_df)


@pytest.mark.parametrize(
    ("words", "most_passing"), [(1 << 20, 1010), (2, 100_000)], ids=["roomy", "full"]
)
def test_prefilter_keeps_all_matches_without_shuffling(
    unaided, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    filtered_df = prefilter_by_keys(
        unaided.range(100_000, numPartitions=3), unaided.range(0, 100_000, 100), ["id"]
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() <= most_passing
    )
    assert filtered_df.rdd.getNumPartitions() == 3
