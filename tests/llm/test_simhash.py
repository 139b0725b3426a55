"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import itertools
import random

import pytest
import xxhash

from skytab.llm import queries
from skytab.llm.components import connected_components
from skytab.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from skytab.runtime import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sorted_tuples
from tests.support import load


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = [bits for _, bits in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    members = {
        bits: [
            doc_id for doc_id, other in doc_fingerprints if other in components[bits]
        ]
        for bits in fingerprints
    }
    return sorted_tuples(
        (
            doc_id,
            f"{bits:016x}",
            min(set(members[bits]) - {None}, default=None),
            len(members[bits]),
        )
        for doc_id, bits in doc_fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        bits = rng.getrandbits(64)
        for _ in range(30):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(bits)
    signed = [bits - (bits >> 63 << 64) for bits in fingerprints]
    edges = find_hamming_edges(
        create_small_table(spark, zip(signed), "bits bigint"), radius
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_close_pairs(signed, radius)
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    cluster = [(1 << a | 1 << b,) for a, b in itertools.combinations(range(63), 2)]
    edges = find_hamming_edges(create_small_table(spark, cluster, "bits bigint"))
    assert edges.count() < 20 * len(cluster)
    assert sorted_tuples(
        connected_components(edges).groupBy("root").count().collect()
    ) == [(3, len(cluster) - 1)]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-900, 900), 1500)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5001),
        (5001, 5000),
    ]
    result = connected_components(
        create_small_table(spark, edges, "left bigint, right bigint")
    ).collect()
    components = find_connected_components(itertools.chain(*edges), edges)
    assert sorted_tuples(result) == sorted_tuples(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_query_matches_reference(spark, medium):
    expected = reference_groups(load(medium, "documents").itertuples(index=False))
    assert sorted_tuples(queries.simhash_groups(spark, medium).collect()) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert sorted_tuples(
        find_near_duplicate_groups(odd_docs).collect()
    ) == reference_groups(EDGE_CASE_ROWS)
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(spark, odd_docs, no_docs):
    text = generate_text(1, 3000)
    uppercase_text = text.upper().replace("É", "é")
    docs = documents(
        spark,
        [
            (9, text),
            (4, text + " more"),
            (7, uppercase_text),
            (8, generate_text(2, 3000)),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [4, 8]

    deduped = drop_near_duplicates(odd_docs)
    assert (
        deduped.columns == odd_docs.columns and drop_near_duplicates(no_docs).isEmpty()
    )
    assert sorted_tuples(deduped.select("doc_id").collect()) == sorted_tuples(
        zip([1, 1, 3, 6, 7, -8, 2**62, 2**62 + 1, None])
    )


def test_rejects_too_large_hamming_radius(no_docs):
    with pytest.raises(ValueError, match="radius"):
        find_near_duplicate_groups(no_docs, radius=7)
