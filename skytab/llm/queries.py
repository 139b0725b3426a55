"""Predefined queries that apply the corpus operators to the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) for a
subset of the documents, and raw web `pages` (page_id, url, html). Tokenizer files are loaded from `TOKENIZER_DIR`.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.corpus import is_held_out, read_corpus_table
from skytab.llm.language_id import fit_text_model, identify_languages, prepare_pages
from skytab.llm.line_dedup import find_repeated_chunks
from skytab.llm.mixing import Source, mix_sources
from skytab.llm.packing import assign_token_budget_batches, tokenize_documents
from skytab.llm.quality_classifier import THRESHOLD, fit_quality_classifier
from skytab.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from skytab.llm.simhash import find_near_duplicate_groups
from skytab.llm.specimens import generate_synthetic_credentials
from skytab.llm.token_counts import count_tokens
from skytab.llm.tokenizer import Tokenizer
from skytab.runtime import scratch_path, stage_as_parquet

TRAINING_TOKENIZER = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the third that is held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, ... to the sources in order."""
    return dict(zip(sources, itertools.cycle((1, 2, 3))))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into chunks and assign the chunks to batches that minimize padding."""
    docs = read_corpus_table(spark, data_dir)
    return assign_token_budget_batches(
        tokenize_documents(
            docs, Tokenizer.from_file(TRAINING_TOKENIZER), CONTEXT_TOKENS
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix using `rotating_weights`."""
    return mix_sources(read_corpus_table(spark, data_dir), rotating_weights).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the held-out set."""
    docs = read_corpus_table(spark, data_dir)
    scores = fit_quality_classifier(docs, read_training_labels(spark, data_dir)).scores(
        docs
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming radius 4)."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, radius=4
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has either a `page_id` or a `doc_id`.

    The text model is cross-fitted on all documents in two folds, so no document is scored using its own label.
    Documents have no declared language, and their source is used as the host.
    """
    docs = read_corpus_table(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    combined_df = docs.selectExpr("doc_id", "text", "source AS url").unionByName(
        prepare_pages(pages), allowMissingColumns=True
    )
    return identify_languages(
        combined_df, fit_text_model(docs, folds=2), ids=["doc_id", "page_id"]
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the fixed and learned quality rules."""
    stats_df = stage_as_parquet(text_statistics(read_corpus_table(spark, data_dir)))
    rules = learn_quality_rules(stats_df, read_training_labels(spark, data_dir))
    return apply_quality_rules(stats_df, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context length. The cache starts empty."""
    tokenizer = Tokenizer.from_file(COUNTING_TOKENIZER)
    cache_dir = scratch_path(spark, "token-counts")
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer, cache_dir
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the chunks of lines that occurred earlier in the corpus."""
    return find_repeated_chunks(read_corpus_table(spark, data_dir))
