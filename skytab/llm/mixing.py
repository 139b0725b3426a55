"""Weighted mixing of corpus sources into balanced, shuffled shards.

Each source's documents are concatenated in random order and repeated over epochs up to its target word count.
The remaining gap is filled with the best-fitting document, so a source misses its target by at most half a document,
and usually far less. The stream is then split into equal-sized blocks, which a `SplittingTree` assigns to shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.llm.corpus import deduplicate_rows, row_key, sanitize_text, split_words
from skytab.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from skytab.operators.joins import salted_join
from skytab.operators.ordering import with_running_totals
from skytab.runtime import (
    collect_small,
    ship_library,
    get_shuffle_partitions,
    create_small_table,
    stage_as_parquet,
)

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_BLOCKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, with each source capped at `max_epochs` epochs.

    A shard holds up to `shard_blocks` blocks of `block_words` words; the block size grows to limit the block count.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 512
    min_shards: int = 256
    seed: int = 42


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    weights = [Fraction(weight) for weight in weights]
    targets = [0.0] * len(sizes)
    remaining_words = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            remaining_words * weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - weights[source],
        )
    return targets


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_shard = batch["id"][0].as_py()
            for shard, sources, blocks in tree.blocks(
                range(first_shard, first_shard + batch.num_rows)
            ):
                yield pa.record_batch(
                    {
                        "source_no": sources,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

    ship_library(spark)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, sum(tree.quotas) // _BLOCKS_PER_TASK
    )
    shards = spark.range(tree.shards, numPartitions=n_partitions)
    return shards.mapInArrow(
        generate_assignments, "source_no bigint, block bigint, shard bigint"
    )


@dataclass(frozen=True)
class CorpusMix:
    """A sampled mix of `docs`. `sizes` has one row per input row, and `placements` has one per sampled copy."""

    docs: DataFrame
    sizes: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and the words `taken` across all copies."""
        shards_by_row = self.placements.groupBy("serial").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        return (
            self.sizes.join(shards_by_row, "serial", "left")
            .withColumn("shards", F.coalesce("shards", F.array()))
            .withColumn("taken", F.col("size") * F.size("shards"))
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "shards",
            )
        )

    def documents(self, with_shard: bool = True) -> DataFrame:
        """Return the sampled copies with the input columns, each shard randomly ordered within a single partition.

        `with_shard` adds a `shard` column, replacing any input column of that name.
        """
        copies = self.placements.select("key", "shard", "order")
        extra_cols = ["shard"] if with_shard else []
        input_cols = (
            F.col("row")[name].alias(name)
            for name in self.docs.columns
            if name.lower() not in extra_cols
        )
        return (
            salted_join(
                copies, deduplicate_rows(self.docs), ["key"], spread_by=["order"]
            )
            .repartitionById(
                get_shuffle_partitions(self.docs.sparkSession),
                F.col("shard").cast("int"),
            )
            .sortWithinPartitions("shard", "order")
            .select(*input_cols, *extra_cols)
        )


def _sample_copies(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample document copies to meet each source's target, each with its `start` offset in the source's stream."""
    eligible = (
        sizes.filter("size > 0")
        .drop("source")
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "key"))
    )
    copies = (
        stage_as_parquet(
            with_running_totals(
                eligible, ["source_no"], ["draw", "key", "serial"], ["size"]
            )
        )
        .selectExpr("*", f"explode(sequence(0, {settings.max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + running_size - size AS start")
    )
    overflow = copies.filter("start + size > target")
    source_gaps = overflow.filter("start < target").selectExpr(
        "source_no", "epoch", "start AS gap_start"
    )
    best_fits = (
        overflow.join(F.broadcast(source_gaps), ["source_no", "epoch"])
        .filter("gap_start + size / 2 < target")
        .groupBy("source_no", "gap_start")
        .agg(
            F.expr(
                "min(struct(abs(gap_start + size - target), start, serial, key)) AS best"
            )
        )
        .select("best.serial", "best.key", "source_no", "gap_start")
    )
    return (
        copies.filter("start + size <= target")
        .select("serial", "key", "source_no", "start")
        .union(best_fits)
    )


def _assign_placements(
    sizes: DataFrame, targets: Sequence[float], settings: MixSettings
) -> DataFrame:
    block_words = max(settings.block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = tuple(math.ceil(target / block_words) for target in targets)
    n_shards = max(settings.min_shards, math.ceil(sum(quotas) / settings.shard_blocks))
    copies = _sample_copies(sizes, settings).selectExpr(
        "*",
        f"start DIV {block_words} AS block",
        f"xxhash64({settings.seed}, key, start) AS order",
    )
    assignments = _assign_blocks_to_shards(
        sizes.sparkSession, SplittingTree(quotas, n_shards, settings.seed)
    )
    # Force a sort-merge join: Spark estimates this table's size from the small shard range and would broadcast it.
    return stage_as_parquet(
        copies.join(assignments.hint("merge"), ["source_no", "block"])
    )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> CorpusMix:
    """Sample whole documents so that each `source` contributes words in proportion to its weight.

    `weights` is a mapping, or a function that builds one from the sources, sorted by code point with null last.
    Null is treated as a regular source, and sources without a weight contribute nothing. Documents without words
    are never sampled; duplicate rows count as separate documents. Sampling depends only on the rows and the
    settings. Planning shuffles no text and collects one row per source to the driver, up to 50,000 sources.
    """
    word_counts = stage_as_parquet(
        docs.select(
            row_key(docs),
            F.monotonically_increasing_id().alias("serial"),
            F.col("source").cast("string"),
            F.size(split_words(sanitize_text())).cast("bigint").alias("size"),
        )
    )
    totals = collect_small(
        word_counts.groupBy("source").agg(F.sum("size").alias("words")), "sources"
    )
    totals.sort(key=lambda row: (row["source"] is None, row["source"]))
    names = [row["source"] for row in totals]
    source_sizes = [row["words"] for row in totals]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_targets(
        source_sizes,
        [source_weights.get(name, 0) for name in names],
        settings.share * sum(source_sizes),
        settings.max_epochs,
    )

    sources = create_small_table(
        docs.sparkSession,
        zip(range(len(names)), names, source_sizes, targets),
        "source_no bigint, name string, source_size bigint, target double",
    )
    sizes = word_counts.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    return CorpusMix(docs, sizes, _assign_placements(sizes, targets, settings))
