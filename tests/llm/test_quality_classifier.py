"""Tests for word vectors, the calibrated network, and the quality classifier built on them."""

import zlib

import numpy as np
import pytest

from skytab.llm import kernels, queries, word_vectors
from skytab.llm.calibrated_network import fit_temperature, fit_calibrated_network
from skytab.llm.corpus import read_corpus_table
from skytab.llm.quality_classifier import fit_quality_classifier
from skytab.llm.word_vectors import WordVectors, train_word_vectors
from skytab.runtime import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_tuples, words
from tests.support import load

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def scores(spark, medium):
    return (
        queries.quality_scores(spark, medium)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_aggregate_counts_includes_all_rows_across_partitions(spark):
    def update_counts(counts, number):
        counts[number % 3, number % 1000] += number

    expected = np.zeros((3, 1000), int)
    for number in range(5000):
        update_counts(expected, number)
    assert (
        kernels.aggregate_counts(
            spark.range(5000, numPartitions=7), (3, 1000), update_counts
        )
        == expected
    ).all()


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [
        "a small cat purrs loudly",
        "a small kitten purrs loudly",
        "the heavy truck drives off",
    ]
    vectors = train_word_vectors(documents(spark, enumerate(texts)))
    (indices,) = (
        documents(spark, [(1, "cat kitten truck")]).select(vectors.word_rows()).first()
    )
    cat, kitten, truck = vectors.table[indices]
    assert cat @ kitten > 0.4 and cat @ truck < 0


def test_chunked_pooling_matches_single_pass(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = WordVectors(rng.normal(size=(20, 4)))
    indices = rng.integers(20, size=101)
    monkeypatch.setattr(word_vectors, "SLAB_LENGTH", 10)
    embeddings = vectors.table[indices]
    rms_diffs = np.sqrt((np.diff(embeddings, axis=0) ** 2).sum(axis=0) / 101)
    expected = [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        *rms_diffs,
        np.log(102),
    ]
    np.testing.assert_allclose(vectors.pooled(indices), expected, rtol=1e-5)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.06)


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    x = rng.choice([-1, 1], (6000, 2)) + rng.normal(0, 0.2, (6000, 2))
    labels = x[:, 0] * x[:, 1] > 0
    probabilities = fit_calibrated_network(
        x[:4000], labels[:4000] ^ (rng.random(4000) < 0.2)
    ).probabilities(x[4000:])
    assert ((probabilities >= 0.5) == labels[4000:]).mean() > 0.99
    assert probabilities[labels[4000:]].mean() == pytest.approx(0.8, abs=0.04)


def test_recall_on_held_out_documents(scores, medium):
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    test_set = load(medium, "labels").join(scores, "doc_id").query("held_out")
    recalls = (test_set.predicted == test_set.quality).groupby(test_set.quality).mean()
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, scores, medium, tmp_path
):
    text_only_docs = read_corpus_table(spark, medium).select("doc_id", "text")
    text_only_docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    labels = load(medium, "labels")
    flipped = labels.quality.mask(
        labels.doc_id.map(scores.held_out), 1 - labels.quality
    )
    labels.assign(quality=flipped).to_parquet(tmp_path / "labels.parquet")
    rescored = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    np.testing.assert_allclose(rescored.score, scores.score, atol=1e-6)


def test_handles_edge_cases(spark, odd_docs):
    labels = [(1, 1), (1, 1), (2, 1), (-8, 1), (2**62, 0), (2**62 + 1, 0)]
    labels += [(6, 0), (6, 1), (7, None), (None, 0), (99, 0)]
    classifier = fit_quality_classifier(
        odd_docs, create_small_table(spark, labels, LABEL_SCHEMA)
    )
    scored_rows = classifier.scores(odd_docs).collect()
    filtered = classifier.keep_good(odd_docs)
    score_by_id = dict(map(tuple, scored_rows))
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and score_by_id[3] == score_by_id[4] == score_by_id[5] == 0
    )
    assert (
        max(score_by_id[2**62], score_by_id[2**62 + 1])
        < 0.5
        < min(score_by_id[2], score_by_id[-8])
    )
    assert filtered.columns == odd_docs.columns
    assert sorted_tuples(filtered.select("doc_id").collect()) == sorted_tuples(
        [row.doc_id] for row in scored_rows if row.score >= 0.5
    )


@pytest.mark.parametrize(
    ("labels", "most", "expected"),
    [([], 9, 1 / 2), ([(1, 1), (2, 1)], 9, 3 / 4), ([(1, 0), (2, 0)], 1, 1 / 3)],
)
def test_falls_back_to_smoothed_prior_without_both_classes(
    spark, odd_docs, labels, most, expected
):
    scored_rows = (
        fit_quality_classifier(
            odd_docs, create_small_table(spark, labels, LABEL_SCHEMA), most
        )
        .scores(odd_docs)
        .collect()
    )
    expected_scores = sorted(expected * bool(words(row[1])) for row in EDGE_CASE_ROWS)
    assert sorted(row.score for row in scored_rows) == pytest.approx(expected_scores)


def test_handles_empty_input(spark, no_docs):
    assert (
        fit_quality_classifier(no_docs, create_small_table(spark, [], LABEL_SCHEMA))
        .keep_good(no_docs)
        .isEmpty()
    )
