"""Joins that keep tasks balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.functions.expressions import quoted
from skytab.runtime import checkpointed, materialize_if_small, get_shuffle_partitions

# A key is hot if it has over 1/8 of an average partition's rows. Its salt buckets are a quarter of that
# threshold, so that several hashing to the same partition by chance don't cause skew.
_HOT_KEY_THRESHOLD_DIVISOR = 8
_SALTS_PER_HOT_THRESHOLD = 4
_MIN_HOT_KEY_ROWS = 50
# Bloom filter size: 64 million bits, in a table of at most 16 MB.
_SIEVE_WORDS = 1 << 20
_MARK = "_key_mark"
_PARTS = "_key_parts"
_PART = "_key_part"


def _find_hot_keys(key_hashes: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets.

    Fewer than `max_hot_keys` keys can exceed the threshold, which bounds the rows to collect.
    """
    max_hot_keys = _HOT_KEY_THRESHOLD_DIVISOR * get_shuffle_partitions(
        key_hashes.sparkSession
    )
    frequent_keys = (
        key_hashes.rollup(_MARK).count().filter(F.col("count") > _MIN_HOT_KEY_ROWS)
    )
    counts = dict(
        map(
            tuple,
            frequent_keys.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect(),
        )
    )
    threshold = max(_MIN_HOT_KEY_ROWS, counts.pop(None, 0) / max_hot_keys)
    return {
        key_hash: math.ceil(_SALTS_PER_HOT_THRESHOLD * n / threshold)
        for key_hash, n in counts.items()
        if n > threshold
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join `rows` to a `table` that has one row per key, salting hot keys. Either side may be of any size.

    Rows with a hot key are salted by hashing their input partition ID and the columns in `spread_by`,
    and the matching `table` row is replicated for each salt. `how` must not emit unmatched right-side
    rows: use inner, left, left_semi or left_anti. The keys of `rows` are counted eagerly,
    so `rows` should be cheap to read twice.
    """
    key_hash = F.xxhash64(*map(quoted, keys))
    hot_keys = _find_hot_keys(rows.select(key_hash.alias(_MARK)))
    if not hot_keys:
        return rows.join(table, list(keys), how)

    values_sql = ", ".join(
        f"({key}L, {num_salts})" for key, num_salts in hot_keys.items()
    )
    salt_counts = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS hot({_MARK}, {_PARTS})")
    )
    num_salts = F.coalesce(_PARTS, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(_MARK, key_hash)
            .join(salt_counts, _MARK, "left")
            .withColumn(_PART, salt)
            .drop(_MARK, _PARTS)
        )

    salted_df = add_salt(
        rows, F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, _PART], how).drop(_PART)


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter wide `rows` before a shuffle join with a `table` that contains few of their keys.

    The table's keys are broadcast as a fixed-size, single-hash Bloom filter, so every matching row is kept.
    The false positive rate is about 1.5% per million keys and reaches 100% once the filter is saturated.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"shiftright({key_hash}, 6) & {_SIEVE_WORDS - 1}")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter = table.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(bit_mask).alias("_sieve_bits")
    )
    might_contain = (word_index == F.col("_sieve_word")) & (
        bit_mask.bitwiseAND(F.col("_sieve_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Use a broadcast join if `table` is small, to avoid shuffling `rows`; otherwise fall back to `salted_join`."""
    small_table = materialize_if_small(table)
    if small_table is None:
        return salted_join(rows, checkpointed(table), keys, how, spread_by)
    return rows.join(F.broadcast(small_table), list(keys), how)
