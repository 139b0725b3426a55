"""Tests for quartile-based fingerprints and fingerprint distance."""

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from skytab.llm import kernels
from skytab.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    compare_texts,
    fingerprint_distance,
    digest,
)
from skytab.runtime import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, generate_text, sorted_tuples


def decode_fingerprint(fingerprint: str) -> list[int]:
    return [code for digit in fingerprint[4:] for code in divmod(int(digit, 16), 4)]


def reference_difference(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[part], 16) - int(right[part], 16)) for part in (slice(2), 2, 3)
    ]
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_fingerprint(left), decode_fingerprint(right))
    )
    return min(
        MAX_DISTANCE,
        body_distance
        + sum(diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs),
    )


@given(st.binary(max_size=400))
@settings(deadline=None, database=None)
def test_digest_encodes_quartile_of_each_bucket(content):
    padded, counts = bytes(4) + content, [0] * 256
    offset_pairs = enumerate(itertools.combinations(range(4), 2), 1)
    for start, (exponent, (a, b)) in itertools.product(
        range(len(content)), offset_pairs
    ):
        triplet = int.from_bytes(
            [padded[start + a], padded[start + b], padded[start + 4]]
        )
        counts[triplet * 0x9E3779B1**exponent % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    assert decode_fingerprint(digest(content)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_chunked_bucket_counts_match_single_pass(monkeypatch):
    content = generate_text(1, 500).encode()
    expected = bucket_counts(content)
    monkeypatch.setattr(kernels, "SLAB_LENGTH", 97)
    assert (bucket_counts(content) == expected).all() and expected.sum() == 6 * len(
        content
    )


def test_fingerprint_distance_matches_reference(spark):
    fingerprints = [
        digest(generate_text(seed, 2**seed).encode()) for seed in range(12)
    ] + ["0" * 132, "f" * 132]
    pairs = create_small_table(
        spark, itertools.product(fingerprints, fingerprints), "a string, b string"
    )
    for a, b, distance in pairs.select(
        "*", fingerprint_distance(pairs.a, pairs.b)
    ).collect():
        assert distance == reference_difference(a, b)


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(1, 400)
    noise = random.Random(1).randbytes(2000).hex()
    sizes = (len(text) * percent // 100 for percent in (0, 2, 20, 60, 100))
    edits = [(size, text, noise[:size] + text[size:]) for size in sizes]
    result = compare_texts(
        create_small_table(spark, edits, "doc_id int, text string, new string"),
        {"edit": "new"},
    )
    scores = [row.near_edit for row in result.orderBy("doc_id").collect()]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.9
        and 0 <= scores[-1] < 0.3
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result = compare_texts(odd_docs, {"same": "text", "label": "lang"}).select(
        "doc_id", "fingerprint", "near_same"
    )
    assert sorted_tuples(result.collect()) == sorted_tuples(
        (row[0], digest((row[1] or "").encode()), 1.0) for row in EDGE_CASE_ROWS
    )
    assert digest(b"") == "0" * 132 and compare_texts(no_docs, {}).isEmpty()
