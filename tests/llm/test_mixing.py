"""Tests for source mixing and the splitting tree that assigns source blocks to shards."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytab.llm import queries
from skytab.llm.corpus import read_corpus_table
from skytab.llm.mixing import MixSettings, allocate_capped_targets, mix_sources
from skytab.llm.splitting_tree import SplittingTree, permute_indices
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_tuples,
    words,
)
from tests.support import load


def reference_targets(sizes, weights) -> list[float]:
    capped = set()
    while True:
        remaining_size = sum(sizes) - sum(3 * sizes[source] for source in capped)
        remaining_weight = sum(weights) - sum(weights[source] for source in capped)
        targets = [
            3 * size if i in capped else remaining_size * weights[i] / remaining_weight
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            source
            for source, target in enumerate(targets)
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def assert_mixed_by_rotating_weights(usage, rows) -> None:
    assert sorted_tuples(
        (row.doc_id, row.source, row["size"]) for row in usage
    ) == sorted_tuples((row[0], row[3], len(words(row[1]))) for row in rows)
    sources = sorted(
        {row.source for row in usage}, key=lambda name: (name is None, name)
    )
    groups = [[row for row in usage if row.source == source] for source in sources]
    sizes = [sum(row["size"] for row in group) for group in groups]
    for group, size, target in zip(
        groups, sizes, reference_targets(sizes, [1 + i % 3 for i in range(len(sizes))])
    ):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in group
        )
        assert all(
            row.taken in (0, row["size"], 2 * row["size"], 3 * row["size"])
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(1, 3)), min_size=1, max_size=9
    )
)
@settings(deadline=None, database=None)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert allocate_capped_targets(sizes, weights, sum(sizes), 3) == pytest.approx(
        reference_targets(sizes, weights)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size)) and (
        size < 16 or first != second
    )


def test_tree_assigns_each_block_once_to_balanced_shards():
    tree = SplittingTree((700, 0, 1, 302), shards=13, seed=1)
    all_shards = [
        (shard, sources.tolist(), blocks.tolist())
        for shard, sources, blocks in tree.blocks(range(13))
    ]
    assigned = [
        pair for _, sources, blocks in all_shards for pair in zip(sources, blocks)
    ]
    assert sorted(assigned) == [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    assert {len(blocks) for _, _, blocks in all_shards} == {77, 78}
    assert [
        (shard, s.tolist(), b.tolist()) for shard, s, b in tree.blocks(range(5, 8))
    ] == all_shards[5:8]


def test_source_counts_per_shard_are_hypergeometric():
    tree = SplittingTree((60_000, 140_000), shards=2000, seed=3)
    counts = [(sources == 0).sum() for _, sources, _ in tree.blocks(range(2000))]
    assert np.mean(counts) == 30 and np.var(counts) == pytest.approx(
        100 * 0.3 * 0.7, rel=0.1
    )


def test_query_meets_targets_regardless_of_partitioning(spark, medium):
    usage = queries.source_mix(spark, medium).collect()
    assert_mixed_by_rotating_weights(
        usage, load(medium, "documents").itertuples(index=False)
    )
    repartitioned_usage = mix_sources(
        read_corpus_table(spark, medium).repartition(7), queries.rotating_weights
    ).usage()
    assert sorted_tuples(repartitioned_usage.collect()) == sorted_tuples(usage)


def test_shards_are_shuffled_and_match_source_weights(spark):
    rows = [
        (
            n,
            generate_text(n, 10),
            "en",
            "hot" if n < 1500 else "rare" if n < 1900 else "unwanted",
        )
        for n in range(2000)
    ]
    mix = mix_sources(
        documents(spark, rows),
        {"hot": 1, "rare": 1},
        MixSettings(block_words=20, min_shards=4),
    )
    result = mix.documents().toPandas()
    assert Counter(result.source) == {"hot": 1000, "rare": 1000}
    for _, shard in result.groupby("shard"):
        is_rare = (shard.source == "rare").to_numpy()
        assert (
            len(shard) == 500
            and 200 < is_rare.sum() < 300
            and (is_rare[1:] != is_rare[:-1]).sum() > 200
        )


@pytest.mark.parametrize("seed", range(3))
def test_fills_remaining_quota_with_best_fit_document(spark, seed):
    docs = documents(
        spark, [(size, generate_text(size, size)) for size in (105, 180, 300, 415)]
    )
    usage = mix_sources(docs, {"web": 1}, MixSettings(share=0.1, seed=seed)).usage()
    assert sorted_tuples(
        usage.where("taken > 0").select("doc_id", "taken").collect()
    ) == [(105, 105)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = mix_sources(odd_docs, queries.rotating_weights)
    usage = mix.usage().collect()
    mixed_docs = mix.documents()
    assert_mixed_by_rotating_weights(usage, EDGE_CASE_ROWS)
    assert sorted(mixed_docs.columns) == sorted(odd_docs.columns)
    assert sorted_tuples(
        (row.doc_id, len(words(row.text)), row.shard) for row in mixed_docs.collect()
    ) == sorted_tuples(
        (row.doc_id, row["size"], shard) for row in usage for shard in row.shards
    )
    empty_mix = mix_sources(no_docs, {})
    assert empty_mix.usage().isEmpty() and empty_mix.documents().isEmpty()
