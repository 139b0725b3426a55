import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from skytab.operators import ordering


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "b", "B", ""], 500).tolist()
    return pd.DataFrame(
        {
            "g": [*groups, "alone"],
            "key": rng.permutation(501),
            "w": rng.integers(0, 4, 501),
        }
    )


def test_running_totals_continue_across_slices(spark, rows):
    actual = ordering.with_running_totals(
        spark.createDataFrame(rows), ["g"], [F.desc("key")], ["w"]
    ).toPandas()
    actual = actual.sort_values("key", ascending=False)
    assert actual.running_w.tolist() == actual.groupby("g").w.cumsum().tolist()
    assert actual.total_w.tolist() == actual.groupby("g").w.transform("sum").tolist()
    assert len(actual) == len(rows)


def test_random_row_number_is_a_permutation_independent_of_order_and_partitioning(
    spark, rows
):
    def assign_row_numbers(pdf, num_partitions, seed=1):
        df = spark.createDataFrame(pdf).repartition(num_partitions)
        return (
            ordering.with_random_row_number(df, ["g"], ["key"], seed)
            .toPandas()
            .set_index("key")
            .sort_index()
        )

    baseline = assign_row_numbers(rows, 1)
    for _, group in baseline.groupby("g"):
        assert sorted(group.place) == list(range(len(group))) and set(
            group.group_size
        ) == {len(group)}
    assert baseline.equals(assign_row_numbers(rows[::-1], 7))
    assert not baseline.equals(assign_row_numbers(rows, 1, seed=2))
