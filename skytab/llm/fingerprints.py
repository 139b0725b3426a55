"""Locality-sensitive text fingerprints: quartile digests of hashed byte triplets.

Triplets from a five-byte sliding window are counted in 256 buckets. The digest has a header for the text
length and quartile ratios, followed by the quartile of each bucket's count. The approach follows TLSH
(Oliver, Cheng and Chen, 2013), but the digests are not TLSH-compatible.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.corpus import bind_once, sanitize_text
from skytab.llm.kernels import make_arrow_udf, iter_chunks

BUCKETS = 256
MAX_DISTANCE = 512

_WINDOW_SIZE = 5
_LENGTH_GROWTH = 1.25
_HEADER_DIGITS = 4
_DIGITS_PER_WORD = 8
_LOW_BITS_MASK = 0x55555555
_HEADER_PENALTY = 12
# One odd multiplier for each pair of earlier byte positions in the window.
_HASH_MULTIPLIERS = {
    pair: np.uint32(pow(0x9E3779B1, exponent, 1 << 32))
    for exponent, pair in enumerate(
        itertools.combinations(range(_WINDOW_SIZE - 1), 2), start=1
    )
}


def bucket_counts(content: bytes) -> np.ndarray:
    """Count the triplets in each hash bucket. The input is left-padded with zeros, so every byte ends six triplets."""
    counts = np.zeros(BUCKETS, np.int64)
    for chunk in iter_chunks(
        np.frombuffer(bytes(_WINDOW_SIZE - 1) + content, np.uint8), _WINDOW_SIZE - 1
    ):
        values = chunk.astype(np.uint32)
        num_windows = len(chunk) - _WINDOW_SIZE + 1
        high = values << 16
        middle = values << 8
        low = values[_WINDOW_SIZE - 1 :]
        for (first, second), multiplier in _HASH_MULTIPLIERS.items():
            triplets = (
                high[first : first + num_windows]
                | middle[second : second + num_windows]
                | low
            )
            counts += np.bincount((triplets * multiplier) >> 24, minlength=BUCKETS)
    return counts


def digest(content: bytes) -> str:
    """Return a 132-digit hex digest: two digits for length, two for quartile ratios, then two bits per bucket."""
    counts = bucket_counts(content)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts)
    ratios = 15 * quartiles[:2] // max(quartiles[2], 1)
    body = (codes.reshape(-1, 4) @ [64, 16, 4, 1]).astype(np.uint8)
    return f"{int(math.log(len(content) + 1, _LENGTH_GROWTH)):02x}{ratios[0]:x}{ratios[1]:x}{body.tobytes().hex()}"


def fingerprint(spark: SparkSession, text: Column) -> Column:
    """Compute the `digest` of a text's UTF-8 bytes. There is no minimum length or entropy requirement."""
    return make_arrow_udf(spark, digest, "string")(text.cast("binary"))


def _parse_hex_field(hex_digest: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substring(hex_digest, start + 1, length), 16, 10).cast("bigint")


def _header_distance(left: Column, right: Column, start: int, length: int) -> Column:
    """Return the distance for one header field. Near-duplicates can differ by 1, so only larger gaps are penalized."""
    diff = F.abs(
        _parse_hex_field(left, start, length) - _parse_hex_field(right, start, length)
    )
    return F.when(diff <= 1, diff).otherwise((diff - 1) * _HEADER_PENALTY)


def _bucket_distance(words: Column) -> Column:
    """Sum the absolute differences of the two-bit codes packed in two words, scoring opposite quartiles as 6."""
    left = words[0]
    diff_bits = words[0].bitwiseXOR(words[1])
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    both_differ = low.bitwiseAND(high)
    adjacent = both_differ.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    return (
        F.bit_count(low)
        + 2 * F.bit_count(high)
        + 3 * F.bit_count(both_differ)
        - 5 * F.bit_count(adjacent)
    )


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the fingerprint distance: 0 if equal, about 400 for unrelated bytes, capped at `MAX_DISTANCE`."""

    def add_word_distance(acc: Column, start: Column) -> Column:
        words = F.array(
            _parse_hex_field(left, start, _DIGITS_PER_WORD),
            _parse_hex_field(right, start, _DIGITS_PER_WORD),
        )
        return acc + bind_once(words, _bucket_distance)

    header_distance = sum(
        _header_distance(left, right, start, length)
        for start, length in ((0, 2), (2, 1), (3, 1))
    )
    word_offsets = F.lit(
        list(range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 2, _DIGITS_PER_WORD))
    )
    return F.least(
        F.aggregate(word_offsets, header_distance, add_word_distance),
        F.lit(MAX_DISTANCE),
    )


def likeness(left: Column, right: Column) -> Column:
    """Convert `fingerprint_distance` to a similarity score in [0, 1], where 1 means identical fingerprints."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def compare_texts(
    docs: DataFrame,
    other_cols: Mapping[str, str],
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint each row's `text` and compare it with `other_cols`, a mapping of output name to text column.

    Returns `keep_cols`, `fingerprint`, and for each name `<name>_fingerprint` and the similarity `near_<name>`.
    Null text is treated as an empty string, whose fingerprint is all zeros. Equal texts have equal fingerprints.
    """
    columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in other_cols.items()
    }
    digests = (
        fingerprint(docs.sparkSession, sanitize_text(column)).alias(name)
        for name, column in columns.items()
    )
    similarities = {
        f"near_{name}": likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint"))
        for name in other_cols
    }
    return docs.select(*keep_cols, *digests).withColumns(similarities)
