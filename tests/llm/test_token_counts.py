"""Tests for token counting and the token count cache."""

import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from skytab.llm import queries
from skytab.llm.token_counts import count_tokens
from skytab.llm.tokenizer import Tokenizer
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_tuples
from tests.support import load

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def make_reference_token_counter(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECES:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [PIECES, BYTES, "word_bpe_49k.json"])
def test_edge_case_counts_match_reference_tokenizer(odd_docs, tmp_path, name):
    count = make_reference_token_counter(name)
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    actual = count_tokens(odd_docs, Tokenizer.from_file(name), str(tmp_path))
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        (doc_id, len(text.encode()), count(text), False) for doc_id, text in texts
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_and_inspect_cache(texts, name=PIECES, **kwargs):
        counts = count_tokens(
            documents(spark, enumerate(texts)),
            Tokenizer.from_file(name),
            str(tmp_path),
            **kwargs,
        )
        return [
            row.cached for row in counts.orderBy("doc_id").collect()
        ], spark.read.parquet(str(tmp_path)).count()

    assert count_and_inspect_cache(["a b", "a b", None, "", *["hot"] * 300]) == (
        [False] * 304,
        3,
    )
    assert count_and_inspect_cache(["a b", "A B", "A B"]) == ([True, False, False], 4)
    assert count_and_inspect_cache(["HOT"], normalise=F.lower) == ([True], 4)
    assert count_and_inspect_cache(["a b"], BYTES) == ([False], 5)


def test_cached_counts_are_used_despite_duplicate_entries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(PIECES)
    # Use a sentinel count that tokenizing this text could never produce.
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('a b', 256)) AS digest", "999L AS n_tokens"
    )
    cache_df.write.parquet(f"{tmp_path}/tokenizer={tokenizer.version}")
    actual = count_tokens(documents(spark, [(1, "a b")]), tokenizer, str(tmp_path))
    assert sorted_tuples(actual.collect()) == [(1, 3, 999, True)]


def test_query_flags_texts_exceeding_context_length(spark, small):
    count = make_reference_token_counter(PIECES)
    expected = [
        (row.doc_id, len(row.text.encode()), count(row.text), count(row.text) > 4096)
        for row in load(small, "documents").itertuples()
    ]
    assert sorted_tuples(queries.token_counts(spark, small).collect()) == sorted_tuples(
        expected
    )
    assert any(row[3] for row in expected)


def test_handles_empty_input_and_rejects_unknown_tokenizer_file(no_docs, tmp_path):
    assert count_tokens(no_docs, Tokenizer.from_file(PIECES), str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="tokenizer file"):
        Tokenizer.from_file("README.md")
