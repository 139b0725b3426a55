"""Near-duplicate detection with SimHash, using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance `radius` only if some variant lies within half the radius
of both. Each fingerprint therefore emits all such variants (2,081 for a radius of 4), a shuffle co-locates
equal variants, and colliding fingerprints are verified and connected by an edge.

Variants are partitioned by *cell*, a bucket id computed by XOR-folding their bits into a few positions.
Folding is linear, so the variants of one fingerprint fall into few cells. Those in the same cell are shuffled
as a single row and expanded afterwards, which makes the shuffle up to 26 times smaller. Every bit contributes
to the fold, so even a dense cluster of fingerprints spreads over many cells, which limits skew.
"""

from __future__ import annotations

import itertools
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.llm.components import connected_components, spanning_stars
from skytab.llm.corpus import deduplicate_rows, row_key, sanitize_text, split_words
from skytab.llm.kernels import make_arrow_udf, iter_chunks
from skytab.operators.joins import salted_join
from skytab.runtime import ship_library, get_shuffle_partitions, stage_as_parquet

SHINGLE_WORDS = 4
RADIUS = 4

_BITS = 64
_MAX_RADIUS = 6
_VARIANTS_PER_GROUP = 1_000_000
_GROUPS_PER_PARTITION = 4
_CELLS_PER_GROUP = 8


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    for chunk in iter_chunks(hashes, 0):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_simhashes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `key` and SimHash `bits`: a bigint of the bits set in over half of its XXH64 shingle hashes."""
    words = F.col("words")

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_words))
            )
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    majority_udf = make_arrow_udf(docs.sparkSession, _majority_bits, "bigint")
    return docs.select(
        row_key(docs), split_words(lowercase_text).alias("words")
    ).select("key", majority_udf(hashes).alias("bits"))


@dataclass(frozen=True)
class _HammingBall:
    """XOR masks that flip up to ceil(`radius` / 2) bits. The group at `starts[i]` XORs the cell with `moves[i]`."""

    radius: int
    flips: np.ndarray
    moves: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, radius: int, cell_bits: int) -> _HammingBall:
        combinations = (
            itertools.combinations(range(_BITS), num_flips)
            for num_flips in range(math.ceil(radius / 2) + 1)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in itertools.chain(*combinations)],
            np.uint64,
        )
        folded = np.bitwise_xor.reduce(
            [flip_masks >> shift for shift in range(0, _BITS, cell_bits)]
        ) % (1 << cell_bits)
        order = np.argsort(folded)
        cell_deltas, starts, sizes = np.unique(
            folded[order], return_index=True, return_counts=True
        )
        return cls(radius, flip_masks[order], cell_deltas, starts, sizes)

    def variants(
        self, fingerprints: np.ndarray, move_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (fingerprint, move index) rows into variants and return them with their source fingerprints."""
        sizes = self.sizes[move_indices]
        flip_indices = np.repeat(
            self.starts[move_indices] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        sources = np.repeat(fingerprints, sizes)
        return sources ^ self.flips[flip_indices], sources

    def links(self, group: pa.Table) -> pa.Table:
        """Return verified edges connecting the fingerprints that collide in this group of cells.

        Fingerprints that share a variant are compared only with the one nearest to that variant. If any two
        are within the radius via the variant, both are within the radius of the nearest, so connectivity is preserved.
        """
        variants, sources = self.variants(
            group["bits"].to_numpy().view(np.uint64), group["move"].to_numpy()
        )
        is_collision = _duplicate_mask(variants)
        variants = variants[is_collision]
        sources = sources[is_collision]
        order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
        variants = variants[order]
        sources = sources[order]
        nearest = sources[np.searchsorted(variants, variants)]
        within_radius = np.bitwise_count(sources ^ nearest) <= self.radius
        left, right = spanning_stars(
            sources[within_radius].view(np.int64), nearest[within_radius].view(np.int64)
        )
        return pa.table({"left": left, "right": right})


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once. Fast when duplicates are rare."""
    sorted_values = np.sort(values)
    duplicates = np.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    if not duplicates.size:
        return np.zeros(len(values), bool)
    return duplicates.take(np.searchsorted(duplicates, values), mode="clip") == values


def find_hamming_edges(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return edges (`left`, `right`) over the distinct `bits` with the same connectivity as all pairs within `radius`.

    The number of cells scales with the number of fingerprints to keep per-task memory bounded.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {_MAX_RADIUS} bits, not {radius}."
        )
    spark = fingerprints.sparkSession
    ship_library(spark)
    num_variants = fingerprints.count() * sum(
        math.comb(_BITS, num_flips) for num_flips in range(math.ceil(radius / 2) + 1)
    )
    num_groups = max(
        math.ceil(num_variants / _VARIANTS_PER_GROUP),
        _GROUPS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    cell_bits = (num_groups * _CELLS_PER_GROUP - 1).bit_length()
    ball = _HammingBall.of(radius, cell_bits)

    fold_sql = " ^ ".join(
        f"shiftrightunsigned(bits, {shift})" for shift in range(0, _BITS, cell_bits)
    )
    cell_deltas_sql = ", ".join(f"{delta}L" for delta in ball.moves)
    return (
        fingerprints.selectExpr(
            "bits", f"({fold_sql}) & {(1 << cell_bits) - 1}L AS cell"
        )
        .selectExpr("*", f"posexplode(array({cell_deltas_sql})) AS (move, change)")
        .selectExpr(
            "bits", "move", f"pmod(xxhash64(cell ^ change), {num_groups}) AS cells"
        )
        .groupBy("cells")
        .applyInArrow(lambda group: ball.links(group), "left bigint, right bigint")
    )


def _fingerprints_and_roots(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row `bits`, and each distinct fingerprint's `first` row key, row count `rows` and component `root`."""
    fingerprints = stage_as_parquet(_compute_simhashes(docs, shingle_words))
    distinct_df = stage_as_parquet(
        fingerprints.groupBy("bits").agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        find_hamming_edges(distinct_df, radius)
    ).withColumnRenamed("node", "bits")
    return fingerprints, distinct_df.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint`, `component_id` and `component_size` in rows.

    Each group is a connected component, identified by its smallest `doc_id`, which is null only if all its
    ids are null. ASCII letters are lowercased, and a text with fewer than `shingle_words` words is one shingle.
    Null and empty texts have fingerprint 0, which is matched like any other. Fingerprints are deduplicated
    before the search.
    """
    fingerprints, members = _fingerprints_and_roots(docs, shingle_words, radius)
    components = members.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id"),
        F.sum("rows").alias("component_size"),
    )
    component_lookup = salted_join(
        members.select("bits", "root"), components, ["root"], spread_by=["bits"]
    )
    return salted_join(
        fingerprints, component_lookup, ["bits"], spread_by=["key"]
    ).selectExpr(
        "key.doc_id",
        "lpad(lower(hex(bits)), 16, '0') AS fingerprint",
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, breaking ties by hash."""
    _, members = _fingerprints_and_roots(docs, shingle_words, radius)
    keys_to_keep = members.groupBy("root").agg(F.min("first").alias("key"))
    return deduplicate_rows(docs).join(keys_to_keep, "key", "left_semi").select("row.*")
