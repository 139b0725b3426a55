"""Labelled feature vectors, prepared once and shared by every fit."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from skytab.catalog import CLASSES, KEY, SEED, TARGET
from skytab.functions.arrays import to_matrix
from skytab.functions.expressions import index_of, quoted, uniform
from skytab.operators.binning import compute_bin_edges
from skytab.operators.blocks import (
    cached,
    repartition_randomly,
    map_batches,
    map_random_groups,
)
from skytab.operators.sampling import sample_vectors
from skytab.operators.scaling import Scaler

Parts = Collection[int]
Hyperparameters = Mapping[str, Any]

BINS = 128


class FitSpec(NamedTuple):
    """Specification of a model to fit: its hyperparameters and the data parts to train on."""

    setting: Hyperparameters
    parts: tuple[int, ...]


class Block(NamedTuple):
    """A batch of a few thousand rows with its own random seed."""

    x: np.ndarray
    label: np.ndarray
    part: np.ndarray
    seed: int

    @classmethod
    def of(cls, num_features: int, batch: pa.RecordBatch | pa.Table) -> Block:
        label, part = (
            batch[name].to_numpy().astype(np.intp) for name in ("label", "part")
        )
        return cls(
            to_matrix(batch["features"], num_features),
            label,
            part,
            abs(batch["id"][0].as_py()),
        )

    def rows_in(self, parts: Parts) -> np.ndarray:
        return np.flatnonzero(np.isin(self.part, list(parts)))

    def only(self, parts: Parts) -> Block:
        indices = self.rows_in(parts)
        return Block(
            self.x.take(indices, axis=0),
            self.label[indices],
            self.part[indices],
            self.seed,
        )


class TrainingData:
    """A dataset of `(id, label, part, features)` rows, where `part` is a small integer such as the fold index.

    Fits reference the parts they train on instead of copying those rows, so a learner can train all
    hyperparameter combinations and folds of a search in the same pass. Use it as a context manager to
    unpersist cached RDDs on exit. `source` is read several times, so it should be cheap to evaluate.
    """

    def __init__(
        self,
        source: DataFrame,
        features: Sequence[str],
        classes: Sequence[str] = CLASSES,
    ):
        self.spark = source.sparkSession
        self.source = source
        self.features = list(features)
        self.classes = list(classes)
        self._lock, self._known = threading.RLock(), {}

    @classmethod
    def of(
        cls,
        df: DataFrame,
        scaler: Scaler,
        part_expr: str = "0",
        classes: Sequence[str] = CLASSES,
        key: str = KEY,
        target: str = TARGET,
    ) -> TrainingData:
        """Build scaled training data from a labelled DataFrame. `part_expr` is a SQL expression over its columns."""
        label_expr = index_of(classes, quoted(target))
        scaled_df = df.selectExpr(
            f"{quoted(key)} AS id",
            f"{label_expr} AS label",
            f"int({part_expr}) AS part",
            scaler.vector(),
        )
        return cls(scaled_df, scaler.columns, classes)

    def __enter__(self) -> TrainingData:
        return self

    def __exit__(self, *_) -> None:
        for cache_key in [
            cache_key
            for cache_key, value in self._known.items()
            if isinstance(value, RDD)
        ]:
            self._known.pop(cache_key).unpersist()

    def _once(self, cache_key, compute: Callable[[], Any]):
        with self._lock:
            if cache_key not in self._known:
                self._known[cache_key] = compute()
            return self._known[cache_key]

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def _tally(self) -> list:
        return self._once(
            "tally", lambda: self.source.groupBy("part", "label").count().collect()
        )

    @property
    def parts(self) -> tuple[int, ...]:
        """Sorted IDs of the non-empty parts."""
        return tuple(sorted({row.part for row in self._tally}))

    def class_sizes(self, parts: Parts) -> np.ndarray:
        class_counts = np.zeros(len(self.classes), np.int64)
        for part, label, count in self._tally:
            class_counts[label] += count * (part in parts)
        return class_counts

    def size(self, parts: Parts) -> int:
        return int(self.class_sizes(parts).sum())

    @property
    def rows(self) -> DataFrame:
        """The source DataFrame, evenly repartitioned and checkpointed."""
        return self._once(
            "rows",
            lambda: repartition_randomly(
                self.source, self.size(self.parts), self.width
            ),
        )

    def rows_in(self, parts: Parts) -> DataFrame:
        return self.rows.filter(self.rows["part"].isin(list(parts)))

    @property
    def blocks(self) -> RDD[Block]:
        return self._once(
            "blocks",
            lambda: cached(map_batches(self.rows, partial(Block.of, self.width))),
        )

    def random_blocks(self, num_blocks: int) -> RDD[Block]:
        """Split all rows into `num_blocks` random blocks that are identical on any cluster.

        Use this for fits whose result depends on how rows are assigned to blocks.
        """
        shape = self.size(self.parts), self.width, num_blocks
        return self._once(
            ("blocks", num_blocks),
            lambda: cached(
                map_random_groups(self.source, *shape, partial(Block.of, self.width))
            ),
        )

    def edges(
        self, fits: Sequence[FitSpec], num_bins: int = BINS
    ) -> dict[tuple[int, ...], np.ndarray]:
        """Return each feature's exact edges for `num_bins` equal-frequency bins, keyed by a fit's parts.

        Edges are computed from all rows in those parts and no others.
        """
        part_sets = tuple(sorted({fit.parts for fit in fits}))
        resolution = num_bins if BINS % num_bins else BINS

        def compute_edges() -> dict:
            columns_rdd = self.blocks.map(
                lambda block: [
                    values for parts in part_sets for values in block.only(parts).x.T
                ]
            )
            return dict(
                zip(
                    part_sets,
                    np.split(
                        compute_bin_edges(
                            columns_rdd, len(part_sets) * self.width, resolution
                        ),
                        len(part_sets),
                    ),
                )
            )

        edges_by_parts = self._once(("edges", part_sets, resolution), compute_edges)
        return {
            parts: edges[:, :: resolution // num_bins]
            for parts, edges in edges_by_parts.items()
        }

    def sample(self, parts: Parts, max_rows: int) -> np.ndarray:
        """Return a random sample of at most `max_rows` feature vectors from the given parts."""
        return self._once(
            ("sample", tuple(parts), max_rows),
            lambda: sample_vectors(
                self.rows_in(parts), self.width, self.size(parts), max_rows
            ),
        )

    def fingerprint(self) -> list:
        """Return a fingerprint that changes with the data but ignores floating-point noise in the features."""
        projection_expr = " + ".join(
            f"{uniform(SEED + i, 'id')} * features[{i}]" for i in range(self.width)
        )
        digest_df = self.source.selectExpr(
            "count(*)",
            "bit_xor(xxhash64(id, label, part))",
            f"round(avg({projection_expr}), 9)",
        )
        return self._once(
            "fingerprint", lambda: [*digest_df.first(), self.features, self.classes]
        )
