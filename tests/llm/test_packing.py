"""Tests for length bucketing and token-budget batching."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytab.llm import queries
from skytab.llm.packing import (
    optimal_boundaries,
    build_padded_batches,
    assign_token_budget_batches,
    tokenize_documents,
)
from skytab.llm.tokenizer import Tokenizer
from skytab.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import load


def total_padding(histogram, boundaries) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def assert_full_batches(rows, n_buckets: int, token_budget: int) -> None:
    boundaries = optimal_boundaries(Counter(rows.n_tokens), n_buckets)
    assert (rows.bucket == np.searchsorted(boundaries, rows.n_tokens)).all()
    assert (rows.padded_length == np.take(boundaries, rows.bucket)).all()
    assert sorted(set(rows.batch_id)) == list(range(rows.batch_id.nunique()))
    for (batch_id, length), batch in rows.groupby(["batch_id", "padded_length"]):
        is_last = batch_id == rows.batch_id[rows.padded_length == length].max()
        assert sorted(batch.slot) == list(range((rows.batch_id == batch_id).sum()))
        assert len(batch) * length <= token_budget and (
            is_last or (len(batch) + 1) * length > token_budget
        )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=12),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*candidate, longest]) for candidate in candidates
    )


def test_batches_are_full_with_skewed_lengths(spark):
    lengths = [7] * 2000 + random.Random(1).choices(range(1, 101), k=1000) + [None, 0]
    sequences = with_conflicting_columns(
        create_small_table(spark, zip(lengths), "n_tokens int")
    )
    result = (
        assign_token_budget_batches(sequences, buckets=5, token_budget=300)
        .drop("tags")
        .toPandas()
    )
    assert sorted(result.n_tokens) == sorted(lengths[:-2]) and set(
        result["row"]
    ) == set(result["odd.name"]) == {"extra"}
    assert_full_batches(result, 5, 300)


def test_query_preserves_all_tokens(spark, medium):
    result = queries.length_bucket_batches(spark, medium).toPandas()
    assert_full_batches(result, 16, 65_536)
    assert result.piece.max() > 0 and (result.token_start == 4096 * result.piece).all()
    tokens_by_doc = result.sort_values("piece").groupby("doc_id").tokens.agg(b"".join)
    reference_tokenizer = Tokenizer.from_file("byte_bpe_50k.json")
    for row in load(medium, "documents").itertuples():
        assert np.frombuffer(
            tokens_by_doc[row.doc_id], "<u2"
        ).tolist() == reference_tokenizer.encode(row.text)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(queries.TRAINING_TOKENIZER)
    result = assign_token_budget_batches(
        tokenize_documents(odd_docs, tokenizer, 256), 4, 1024
    )
    encoded = [(row[0], tokenizer.encode(row[1] or "")) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(sequence))
        for doc_id, ids in encoded
        for sequence in itertools.batched(ids, 256)
    ]
    assert sorted_tuples(
        result.select("doc_id", "n_tokens").collect()
    ) == sorted_tuples(expected)
    assert assign_token_budget_batches(tokenize_documents(no_docs, tokenizer)).isEmpty()


def test_padded_batches_round_trip_all_sequences(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(queries.TRAINING_TOKENIZER)
    pad_id = 50_256
    sequences = []

    def build_batches(docs):
        return build_padded_batches(
            assign_token_budget_batches(
                tokenize_documents(docs, tokenizer, 256), 4, 1024
            ),
            tokenizer,
            pad_id,
        )

    for batch in build_batches(odd_docs).collect():
        matrix = np.frombuffer(batch.input_ids, "<u2").reshape(
            len(batch.sequences), batch.padded_length
        )
        assert matrix.size <= 1024
        for ids, (_, doc_id, start, length) in zip(matrix, batch.sequences):
            assert (ids[length:] == pad_id).all()
            sequences.append((doc_id, start, ids[:length].tolist()))
    encoded = [
        (row[0], tokenizer.encode(row[1] or "").tolist()) for row in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, i, ids[i : i + 256])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 256)
    ]
    assert (
        sorted_tuples(sequences) == sorted_tuples(expected)
        and build_batches(no_docs).isEmpty()
    )


def test_tokenizes_long_runs_of_repeated_characters(spark):
    texts = ["a" + " " * 1_200_000 + "b", "z" * 1_200_000]
    sequences = tokenize_documents(
        documents(spark, enumerate(texts)),
        Tokenizer.from_file(queries.TRAINING_TOKENIZER),
    )
    assert sorted_tuples(sequences.groupBy("doc_id").sum("n_tokens").collect()) == [
        (0, 1_200_001),
        (1, 600_000),
    ]


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        assign_token_budget_batches(
            create_small_table(spark, [(11,)], "n_tokens int"), token_budget=10
        )
