"""Exact nearest-neighbor joins that avoid a cross join of points and queries.

Small point sets are broadcast and searched within each query partition. Otherwise feature space is
partitioned into cells with roughly equal point counts. Each query first searches its own cell, which
bounds the distance to its k-th neighbor, and then only the other cells within that distance. A cell
with too many points or queries is split into tiles, so every task has a bounded load.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.functions.arrays import to_list_array
from skytab.functions.expressions import quoted
from skytab.functions.kdtree import METRIC_POWERS, ROUNDING_MARGIN, KdTree, PointIndex
from skytab.operators.cells import (
    CellPartitioning,
    CellRows,
    to_coordinates,
    append_columns,
    group_leaves_by_query,
    extend_schema,
)
from skytab.runtime import checkpointed, ship_library, ensure_parallelism

DEFAULT_NEIGHBORS = 5
BROADCAST_VALUES = 2_000_000
TILE_VALUES = 2_000_000

_NEIGHBORS_TYPE = "array<struct<distance: double, id: bigint, label: int>>"


class _SearchConfig(NamedTuple):
    """Parameters and helpers that a task uses to search its subset of the points."""

    width: int
    k: int
    across_folds: bool
    power: int = METRIC_POWERS["euclidean"]
    slack: float = 0.0

    def reach(self, radius: np.ndarray) -> np.ndarray:
        return radius**self.power * (1 + ROUNDING_MARGIN)

    def in_reach(
        self, tree: KdTree, queries: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        coordinates = to_coordinates(queries["features"], self.width)
        distance_bounds = self.reach(queries["_radius"].to_numpy())
        return tree.leaves_in_reach(
            coordinates, distance_bounds, self.power, self.slack
        )

    def index(self, points: pa.Table) -> PointIndex:
        metadata = (points[name].to_numpy() for name in ("id", "label", "fold"))
        return PointIndex(to_coordinates(points["features"], self.width), *metadata)

    def by_leaf(self, index: PointIndex, queries: pa.Table) -> np.ndarray:
        """Return indices that sort queries by k-d tree leaf, so that each batch searches only a few leaves."""
        return np.argsort(
            index.tree.leaf_of(to_coordinates(queries["features"], self.width)),
            kind="stable",
        )

    def neighbors(
        self, index: PointIndex, queries: pa.RecordBatch, radius: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return up to `k` neighbors within each query's radius, and the updated search radius."""
        folds = queries["fold"].to_numpy() if self.across_folds else None
        query_indices, point_indices, distances = index.nearest(
            to_coordinates(queries["features"], self.width),
            folds,
            self.reach(radius),
            self.k,
            self.power,
            self.slack,
        )
        fields = {
            "distance": distances,
            "id": index.ids[point_indices],
            "label": index.labels[point_indices],
        }
        counts = np.bincount(query_indices, minlength=len(queries))
        max_distances = np.append(np.inf, distances)[counts.cumsum()]
        neighbor_lists = to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), counts
        )
        return neighbor_lists, np.where(counts == self.k, max_distances, radius)


class _BroadcastPoints:
    def __init__(self, points: DataFrame, search: _SearchConfig):
        self._index = points.sparkSession.sparkContext.broadcast(
            search.index(points.toArrow())
        )

    def join(
        self, queries: DataFrame, search: _SearchConfig, kept: Sequence[str]
    ) -> DataFrame:
        index = self._index

        def add_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield append_columns(
                    batch,
                    neighbors=search.neighbors(
                        index.value, batch, np.full(len(batch), np.inf)
                    )[0],
                )

        neighbors_df = ensure_parallelism(checkpointed(queries)).mapInArrow(
            add_neighbors, extend_schema(queries, f"neighbors {_NEIGHBORS_TYPE}")
        )
        return neighbors_df.selectExpr(*kept)


class _PartitionedPoints:
    def __init__(
        self,
        points: DataFrame,
        point_count: int,
        search: _SearchConfig,
        rows_per_tile: int,
    ):
        self._cells = CellPartitioning(points, point_count, search.width, rows_per_tile)
        self._points = CellRows(
            self._cells.points,
            self._cells.extents,
            rows_per_tile,
            search.index,
            search.by_leaf,
        )
        self._seen_at_once = self._cells.single_tile_regions(rows_per_tile)

    def join(
        self, queries: DataFrame, search: _SearchConfig, kept: Sequence[str]
    ) -> DataFrame:
        regions = self._cells.regions
        single_tile_regions = self._seen_at_once

        def search_own_cell(index: PointIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
            """Find initial neighbors and the `_regions` that may hold closer points, possibly including the query's own."""
            neighbor_lists, radius = search.neighbors(
                index, batch, np.full(len(batch), np.inf)
            )
            result_batch = append_columns(
                batch, neighbors=neighbor_lists, _radius=pa.array(radius)
            )
            searched_regions = single_tile_regions & {batch["_cell"][0].as_py()}
            pending_regions = (
                (region, rows)
                for region, rows in search.in_reach(regions, result_batch)
                if region not in searched_regions
            )
            return append_columns(
                result_batch,
                _regions=group_leaves_by_query(pending_regions, len(batch)),
            )

        def search_candidate_cell(
            index: PointIndex, batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            neighbor_lists, _ = search.neighbors(
                index, batch, batch["_radius"].to_numpy()
            )
            return append_columns(batch, nearer=neighbor_lists).filter(
                neighbor_lists.value_lengths().to_numpy() > 0
            )

        assigned_df = self._cells.placed(
            queries.withColumn("_query", F.monotonically_increasing_id()), "_query"
        )
        added_fields = (
            f"neighbors {_NEIGHBORS_TYPE}, _radius double, _regions array<bigint>"
        )
        # For queries resolved within their own cell, checkpoint only the output columns.
        split_exprs = (
            f"IF(size(_regions) = 0, struct({', '.join(kept)}), NULL)",
            "IF(size(_regions) > 0, struct(*), NULL)",
        )
        first_pass_df = self._points.receive(
            assigned_df, "_query", search_own_cell, added_fields
        )
        split_df = checkpointed(
            first_pass_df.selectExpr(*split_exprs).toDF("settled", "travelling")
        )
        resolved_df, pending_df = (
            split_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in split_df.columns
        )

        probe_columns = [
            "_query",
            "features",
            "_radius",
            *(["fold"] if search.across_folds else []),
        ]
        probes_df = pending_df.selectExpr(
            *probe_columns, "_cell AS _home", "explode(_regions) AS _cell"
        )
        probes_df = self._cells.narrowed(probes_df, "_query", search.in_reach)
        pending_shards = (
            "filter(sequence(0, _shards - 1), shard -> shard > 0 OR _cell != _home)"
        )
        second_pass_df = self._points.receive(
            probes_df,
            "_query",
            search_candidate_cell,
            f"nearer {_NEIGHBORS_TYPE}",
            pending_shards,
        )
        candidates_df = second_pass_df.groupBy("_query").agg(
            F.expr("flatten(collect_list(nearer)) AS _nearer")
        )

        top_k_expr = f"slice(sort_array(concat(neighbors, _nearer)), 1, {search.k})"
        nearest = F.expr(f"IF(_nearer IS NULL, neighbors, {top_k_expr})")
        merged_df = pending_df.join(candidates_df, "_query", "left").withColumn(
            "neighbors", nearest
        )
        return resolved_df.union(merged_df.selectExpr(*kept))


class NeighborIndex:
    """A reusable k-nearest-neighbor index over `(id, label, features)` points.

    With `across_folds`, points and queries also have a `fold` column, and each query excludes points
    in its own fold, so a single search covers all cross-validation folds.
    """

    def __init__(
        self,
        points: DataFrame,
        num_features: int,
        k: int = DEFAULT_NEIGHBORS,
        across_folds: bool = False,
    ):
        ship_library(points.sparkSession)
        self._search = _SearchConfig(num_features, k, across_folds)
        # Ties are broken by lowest id, so only the first k points with identical features can be selected.
        dedup_key = ", ".join(
            [
                "xxhash64(features)",
                *(f"features[{axis}]" for axis in range(num_features)),
            ]
        )
        candidates_df = checkpointed(
            points.selectExpr(
                "bigint(id)",
                "int(label)",
                f"int({'fold' if across_folds else 0})",
                "features",
            )
            .toDF("id", "label", "fold", "features")
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {dedup_key}, fold ORDER BY id) AS copy",
            )
            .filter(f"copy <= {k}")
            .drop("copy")
        )
        point_count = candidates_df.count()
        if point_count * num_features <= BROADCAST_VALUES:
            self._points = _BroadcastPoints(candidates_df, self._search)
        else:
            self._points = _PartitionedPoints(
                candidates_df, point_count, self._search, TILE_VALUES // num_features
            )

    def join(
        self,
        queries: DataFrame,
        metric: str = "euclidean",
        slack: float = 0.0,
        kept: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add `neighbors` for each row's `features`: an array of `(distance, id, label)` sorted by distance, then id.

        The search is exact unless `slack` is positive, in which case it prunes regions that could reduce
        a neighbor's distance by at most that fraction. The reported distances are still exact.

        `kept` lists expressions to select instead of all columns, which avoids materializing most neighbor lists.
        """
        if metric not in METRIC_POWERS:
            raise ValueError(
                f"Unknown metric {metric!r}; choose from {sorted(METRIC_POWERS)}."
            )
        search = self._search._replace(power=METRIC_POWERS[metric], slack=slack)
        return self._points.join(
            queries, search, kept or [*map(quoted, queries.columns), "neighbors"]
        )


def with_neighbors_excluding_self(
    queries: DataFrame, points: DataFrame, num_features: int, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Add `neighbors` to queries that also appear in `points`, excluding self-matches."""
    neighbors_df = NeighborIndex(points, num_features, k + 1).join(queries)
    return neighbors_df.withColumn(
        "neighbors",
        F.expr(f"slice(filter(neighbors, other -> other.id != id), 1, {k})"),
    )
