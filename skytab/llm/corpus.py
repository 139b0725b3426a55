"""Shared helpers for corpus operators: table loading, word tokenization and row keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.functions.expressions import quoted
from skytab.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Stored keys are read back with nullable fields. Joining them to non-nullable keys would reshuffle the text.
_KEY_SCHEMA = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Otherwise, a column referenced in a lambda is re-evaluated for every element once the optimizer inlines it.
    """
    return F.transform(F.array(value), func)[0]


def row_key(docs: DataFrame) -> Column:
    """Build a compact hash-based key that identifies exact duplicate rows. Keys sort by `doc_id`, nulls last."""
    row_hash = F.xxhash64(
        *(F.xxhash64(F.col(quoted(name)).cast("string")) for name in docs.columns)
    )
    return (
        F.struct(F.isnull("doc_id"), "doc_id", row_hash).cast(_KEY_SCHEMA).alias("key")
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Drop duplicate rows. Return each row's `key`, with its columns nested in `row` to avoid name collisions."""
    return docs.select(row_key(docs), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def is_held_out() -> Column:
    """Check whether a document is in the holdout set: the third of IDs whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return `doc_id` and a boolean `good` for IDs with no conflicting 0/1 `quality` labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter("worst = best")
        .selectExpr("doc_id", "best = 1 AS good")
    )
