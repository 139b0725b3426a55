"""Token counting with a cache keyed by content hash, to avoid re-encoding a text with the same tokenizer.

The cache is an append-only Parquet table of (`digest`, `n_tokens`), partitioned by tokenizer version. A count
depends only on the text digest and the tokenizer version, so interrupted or concurrent runs can leave
missing or duplicate entries, but never incorrect ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.corpus import sanitize_text
from skytab.llm.kernels import make_arrow_udf
from skytab.llm.tokenizer import Tokenizer
from skytab.operators.joins import salted_join, prefilter_by_keys
from skytab.runtime import create_small_table, stage_as_parquet
from skytab.sources import files

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not files.exists(spark, cache_path):
        return create_small_table(spark, [], _CACHE_SCHEMA)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens`, and whether its count was already `cached` in `cache_dir`.

    Before hashing and counting, text is sanitized to valid UTF-8 and passed through `normalise`, with null
    treated as empty. `normalise` defaults to a no-op because case and whitespace affect tokenization. Only
    cache misses are encoded, once per distinct text, and their counts are appended to the cache.
    If the cache exists, cache hits are filtered out before the remaining texts are shuffled. Empty input
    leaves the cache unchanged.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    texts = docs.select(
        "doc_id", F.coalesce(normalise(sanitize_text()), F.lit("")).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    doc_digests = stage_as_parquet(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    cache_misses = stage_as_parquet(
        doc_digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, cache_path), "digest", "left_anti")
    )

    if not cache_misses.isEmpty():
        count_udf = make_arrow_udf(
            spark, lambda text: len(tokenizer.encode(text)), "bigint"
        )
        candidates = (
            prefilter_by_keys(texts, cache_misses, ["digest"])
            if files.exists(spark, cache_path)
            else texts
        )
        uncached_texts = (
            candidates.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        uncached_texts.select("digest", count_udf("text").alias("n_tokens")).write.mode(
            "append"
        ).parquet(cache_path)

    counts = _read_cached_counts(spark, cache_path).join(
        cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
    )
    return salted_join(
        doc_digests, counts, ["digest"], "left", spread_by=["doc_id"]
    ).select("doc_id", "n_bytes", "n_tokens", F.isnull("missed").alias("cached"))
