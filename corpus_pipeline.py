"""Build training batches from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory and `docs` is the output of the
previous stage. Every stage except the last returns the `documents` columns and preserves any extra columns,
regardless of their names. Texts are never truncated, and an empty input produces an empty output.

The command writes one row per batch, with its token ids as a padded matrix.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.corpus import read_corpus_table
from skytab.llm.line_dedup import drop_repeated_chunks
from skytab.llm.mixing import mix_sources
from skytab.llm.packing import (
    build_padded_batches,
    assign_token_budget_batches,
    tokenize_documents,
)
from skytab.llm.quality_classifier import fit_quality_classifier
from skytab.llm.queries import (
    CONTEXT_TOKENS,
    TRAINING_TOKENIZER,
    rotating_weights,
    read_training_labels,
)
from skytab.llm.simhash import drop_near_duplicates
from skytab.llm.tokenizer import Tokenizer
from skytab.runtime import stage_as_parquet
from skytab.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    Texts that are null or contain no words are dropped. Predictions depend only on the text, so duplicate
    texts and rows get the same result. Documents scoring exactly 0.5 are kept.
    """
    return fit_quality_classifier(docs, read_training_labels(spark, sf_dir)).keep_good(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, drop documents left empty as a result, and recompute `n_chars`.

    Each chunk is kept in the document with the smallest id (nulls last). Identical rows are deduplicated.
    Null and empty texts pass through unchanged, and a null text has a null `n_chars`.
    """
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates.

    The document with the smallest id is kept (nulls last), with ties broken by row hash. Texts that are null
    or contain no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    A null source is treated as the last source, and duplicate rows are counted individually. Texts that are
    null or contain no words are never sampled.
    """
    return mix_sources(docs, rotating_weights).documents(with_shard=False)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign the resulting sequences to batches.

    Long texts are split into multiple sequences; null or empty texts produce none. Every upsampled copy is
    packed, and `doc_id` is the only input column retained.
    """
    return assign_token_budget_batches(
        tokenize_documents(
            docs, Tokenizer.from_file(TRAINING_TOKENIZER), CONTEXT_TOKENS
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediate results in the shared directory."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the batches")
    arguments = parser.parse_args()
    placed = run(build_session(), arguments.data)
    build_padded_batches(placed, Tokenizer.from_file(TRAINING_TOKENIZER)).write.parquet(
        arguments.output
    )
