import pytest

from skytab.operators import blocks
from skytab.operators.blocks import merge_all


@pytest.mark.parametrize(
    "numbers", [0, 10**9], ids=["small summaries", "large summaries"]
)
def test_multilevel_merge_preserves_order(spark, numbers):
    letters = [chr(ord("A") + i) for i in range(50)]
    overpartitioned_rdd = spark.sparkContext.parallelize(letters, 70)
    assert (
        merge_all(overpartitioned_rdd, conclude=str.lower, numbers=numbers)
        == "".join(letters).lower()
    )
    assert (
        merge_all(
            spark.sparkContext.parallelize([], 2), conclude=str.lower, numbers=numbers
        )
        is None
    )


@pytest.mark.parametrize(
    "numbers", [0, 10**9], ids=["small summaries", "large summaries"]
)
def test_merge_from_cache_cleans_up_only_its_own_shuffles(spark, numbers):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    initial_ids = get_shuffle_ids()
    cached_rdd = spark.sparkContext.parallelize(range(100), 2).repartition(10).cache()
    assert cached_rdd.count() == 100
    upstream_ids = get_shuffle_ids() - initial_ids
    assert merge_all(cached_rdd.map(abs), numbers=numbers, from_cache=True) == 4950
    assert len(upstream_ids) == 1 and get_shuffle_ids() - initial_ids == upstream_ids
    cached_rdd.unpersist()


@pytest.mark.parametrize(("numbers", "merged"), [(300_000, "(" * 11), (10**9, "(" * 8)])
def test_medium_sized_aggregates_are_merged_in_fewer_stages(spark, numbers, merged):
    letters_rdd = spark.sparkContext.parallelize("ABCDEFGHIJKL", 12)
    assert merge_all(letters_rdd, "({}{})".format, numbers=numbers).startswith(
        f"{merged}AB)"
    )


@pytest.mark.parametrize(
    ("rows", "groups", "tasks"),
    [(300, 40, 3), (900, 40, 16), (1600, 40, 16), (900, 10, 10)],
)
def test_map_random_groups_rounds_partition_count_to_fill_eight_cores(
    spark, monkeypatch, rows, groups, tasks
):
    monkeypatch.setattr(blocks, "_MOST_VALUES_PER_TASK", 100)
    grouped_rdd = blocks.map_random_groups(
        spark.range(rows), rows, 1, groups, lambda group: group["id"].to_pylist()
    )
    actual = grouped_rdd.collect()
    assert (grouped_rdd.getNumPartitions(), len(actual)) == (tasks, groups)
    assert sorted(key for group in actual for key in group) == list(range(rows))
