"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from skytab.llm.corpus import read_corpus_table
from skytab.llm.queries import TRAINING_TOKENIZER
from skytab.llm.tokenizer import Tokenizer
from skytab.runtime import create_small_table, stage_as_parquet
from tests.llm.support import EDGE_CASE_ROWS, sorted_tuples, words
from tests.support import load


@pytest.fixture(scope="module")
def tables(spark, medium):
    """Return the input documents followed by each stage's output, as pandas DataFrames."""
    results = [read_corpus_table(spark, medium)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_as_parquet(stage(spark, results[-1], medium)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.toPandas() for result in results]


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    tables, medium
):
    labels = load(medium, "labels")
    retention_rates = (
        labels.doc_id.isin(tables[1].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98


def test_dedup_stages_remove_duplicates_without_adding_content(tables):
    filtered, line_deduped, doc_deduped = (
        table.set_index("doc_id") for table in tables[1:4]
    )
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert 0 < (line_deduped.text != filtered.text[line_deduped.index]).mean() < 0.2
    assert all(
        set(text.split("\n")) <= set(filtered.text[doc_id].split("\n"))
        for doc_id, text in line_deduped.text.items()
    )
    assert (
        doc_deduped.text.is_unique
        and not line_deduped.text.is_unique
        and doc_deduped.equals(line_deduped.loc[doc_deduped.index])
    )


def test_mixing_preserves_corpus_size_and_packing_preserves_token_counts(tables):
    doc_deduped, mixed, packed = tables[3:]
    assert not mixed.doc_id.is_unique and set(mixed.doc_id) < set(doc_deduped.doc_id)
    assert len(words(" ".join(mixed.text))) == pytest.approx(
        len(words(" ".join(doc_deduped.text))), rel=0.03
    )
    tokenizer = Tokenizer.from_file(TRAINING_TOKENIZER)
    expected = Counter()
    for row in mixed.itertuples():
        expected[row.doc_id] += len(tokenizer.encode(row.text))
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == expected


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, odd_docs, tmp_path):
    create_small_table(
        spark, [(None, None)], "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    results = [
        stage(spark, odd_docs, str(tmp_path))
        for _, stage in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes == odd_docs.dtypes for result in results)
    filtered, line_deduped, doc_deduped, mixed = (
        result.collect() for result in results
    )

    assert sorted_tuples(row[:2] for row in filtered) == sorted_tuples(
        row[:2] for row in EDGE_CASE_ROWS if words(row[1])
    )
    assert sorted_tuples(row[:2] for row in line_deduped) == sorted_tuples(
        {row[:2] for row in EDGE_CASE_ROWS if row[0] != 2}
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in line_deduped
    )
    assert [row.doc_id for row in doc_deduped if not words(row.text)] == [3]
    assert [row.doc_id for row in doc_deduped if row.text == EDGE_CASE_ROWS[0][1]] == [
        1
    ]
    assert mixed and all(words(row.text) and row.shard == "extra" for row in mixed)


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_full_pipeline_handles_edge_cases_and_empty_input(
    spark, request, tmp_path, corpus
):
    request.getfixturevalue(corpus).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_table(
        spark, [(None, None)], "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (corpus == "no_docs")
