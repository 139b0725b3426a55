import numpy as np
import pytest

from skytab.operators.binning import compute_bin_edges
from skytab.operators.sampling import equal_frequency_edges


@pytest.mark.parametrize("blocks", [1, 11])
def test_bin_edges_match_full_sort(spark, blocks):
    rng, size = np.random.default_rng(1), 5000
    columns = [
        rng.normal(size=size),
        1e6 + rng.random(size) / 1e6,
        rng.choice([-1, 1], size) * 10 ** rng.uniform(-300, 300, size),
        np.where(rng.random(size) < 0.4, -9999, rng.exponential(size=size)),
        rng.choice([0.0, -0.0, 1, np.nan, np.inf, -np.inf], size),
    ]
    chunks = np.array_split(np.array(columns), blocks, axis=1)
    actual = compute_bin_edges(
        spark.sparkContext.parallelize(chunks, 3), len(columns), 32
    )
    for values, edges in zip(columns, actual):
        finite_values = values[np.isfinite(values)]
        assert edges.tolist() == [
            finite_values.min(),
            *equal_frequency_edges(values, 32),
            finite_values.max(),
        ]


@pytest.mark.parametrize("blocks", [[], [[np.array([np.nan])]]])
def test_bin_edges_are_zero_for_empty_or_all_nan_input(spark, blocks):
    assert compute_bin_edges(
        spark.sparkContext.parallelize(blocks, 1), 1, 4
    ).tolist() == [[0] * 5]
