"""Partition feature space into any number of roughly equal-count cells and run queries against each cell.

A top-level k-d tree, shipped to every task, splits the space into *regions*. Usually these are the cells. If that tree
would be too large, each region is split further by its own subtree, stored in a DataFrame and cogrouped like other data.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytab.catalog import SEED
from skytab.functions.arrays import to_list_array, to_matrix
from skytab.functions.expressions import array_of, number, quoted, uniform
from skytab.functions.kdtree import KdTree
from skytab.operators.joins import join_lookup
from skytab.operators.sampling import sample_vectors
from skytab.runtime import checkpointed, task_count

_MOST_SAMPLED_VALUES = 8_000_000
_SAMPLES_PER_CELL = 32
_QUERY_BATCH_SIZE = 10_000
# Beyond this, squared distances would overflow.
_MAX_COORDINATE = 1e150
_TILE_KEYS = ["_cell", "_shard", "_lane"]
_TREE_SCHEMA = "_cell bigint, id bigint, tree binary"

# Given a tree and a batch of queries, yields each candidate leaf with the indices of the queries that must search it.
CandidateLeafFinder = Callable[
    [KdTree, pa.RecordBatch], Iterable[tuple[int, np.ndarray]]
]


def to_coordinates(features: pa.Array, num_features: int) -> np.ndarray:
    return to_matrix(features, num_features).clip(-_MAX_COORDINATE, _MAX_COORDINATE)


def append_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def group_leaves_by_query(
    candidates: Iterable[tuple[int, np.ndarray]], num_queries: int
) -> pa.Array:
    """Invert `(leaf, query indices)` pairs into one list of leaves per query."""
    pairs = (
        np.column_stack([indices, np.full(len(indices), leaf)])
        for leaf, indices in candidates
    )
    indices, leaves = np.concatenate([np.empty((0, 2), int), *pairs]).T
    return to_list_array(
        leaves[np.argsort(indices)], np.bincount(indices, minlength=num_queries)
    )


@dataclass(frozen=True)
class CellRows:
    """Reference rows, with `id` and `_cell` columns, that can be queried by cell.

    `sizes` holds the row count `n` of each cell, and `arrange` builds a local index from a tile's rows.
    The optional `line_up` returns the best order in which to run a table of queries against that index.
    """

    rows: DataFrame
    sizes: DataFrame
    tile_rows: int
    arrange: Callable[[pa.Table], Any]
    line_up: Callable[[Any, pa.Table], np.ndarray] | None = None

    def receive(
        self,
        queries: DataFrame,
        by: str,
        query_fn: Callable[..., pa.RecordBatch],
        added_ddl: str,
        shards: str = "array(0)",
    ) -> DataFrame:
        """Apply `query_fn` to append columns to each query, once for each of the given shards of its `_cell`.

        A cell's reference rows are hashed into shards, and its queries into lanes on the `by` column.
        A tile is one (shard, lane) pair.
        """
        counts = (
            queries.groupBy("_cell")
            .count()
            .join(self.sizes.select("_cell", "n"), "_cell", "left")
        )
        size_exprs = {"_shards": "coalesce(n, 1)", "_lanes": "count"}
        layout = checkpointed(
            counts.selectExpr(
                "_cell",
                *(
                    f"int(ceil({n} / {self.tile_rows})) AS {name}"
                    for name, n in size_exprs.items()
                ),
            )
        )
        (num_tiles,) = layout.selectExpr(
            "coalesce(sum(bigint(_shards) * _lanes), 0)"
        ).first()
        num_tasks = task_count(queries.sparkSession, num_tiles, 1, 4)
        build_index = self.arrange
        order_fn = self.line_up

        def group_by_tile(
            rows: DataFrame, spread_by: str, shard_expr: str, lane_expr: str
        ) -> GroupedData:
            tiled_df = join_lookup(rows, layout, ["_cell"], spread_by=[spread_by])
            tiled_df = tiled_df.selectExpr(
                "*", f"{shard_expr} AS _shard", f"{lane_expr} AS _lane"
            )
            task_expr = (
                f"int(pmod(_cell + _shard * _lanes + _lane, {num_tasks})) AS _task"
            )
            assigned_df = tiled_df.selectExpr(
                *map(quoted, rows.columns), "_shard", "_lane", task_expr
            )
            return assigned_df.repartitionById(num_tasks, "_task").groupBy(
                "_task", *_TILE_KEYS
            )

        def process_tile(tile_references: pa.Table, tile_queries: pa.Table) -> pa.Table:
            if not len(tile_queries):
                return pa.table({})
            index, query_table = build_index(
                tile_references
            ), tile_queries.drop_columns(["_shard", "_lane", "_task"])
            if order_fn:
                query_table = query_table.take(order_fn(index, query_table))
            return pa.Table.from_batches(
                [
                    query_fn(index, batch)
                    for batch in query_table.to_batches(_QUERY_BATCH_SIZE)
                ]
            )

        reference_groups = group_by_tile(
            self.rows,
            "id",
            "pmod(hash(id), _shards)",
            "explode(sequence(0, _lanes - 1))",
        )
        query_groups = group_by_tile(
            queries, by, f"explode({shards})", f"pmod(hash({by}), _lanes)"
        )
        return reference_groups.cogroup(query_groups).applyInArrow(
            process_tile, extend_schema(queries, added_ddl)
        )


def _compute_bounding_boxes(points: DataFrame, num_features: int) -> DataFrame:
    """Return the point count `n` and the bounding box corners `min` and `max` of each `_cell`."""
    corners = (
        array_of(f"{agg}(features[{axis}])" for axis in range(num_features))
        + f" AS {agg}"
        for agg in ("min", "max")
    )
    return checkpointed(
        points.groupBy("_cell").agg(F.expr("count(*) AS n"), *map(F.expr, corners))
    )


def _set_bounding_boxes(tree: KdTree, extents: pa.Table) -> None:
    corners = (
        to_coordinates(extents[bound], tree.low.shape[1]) for bound in ("min", "max")
    )
    tree.set_boxes(extents["_cell"].to_numpy() % tree.leaves, *corners)


class _RegionTrees:
    """One subtree of the given `depth` per region. A cell ID is the region ID followed by the bits of the leaf ID."""

    def __init__(
        self,
        points: DataFrame,
        sample_fraction: float,
        num_features: int,
        depth: int,
        tile_rows: int,
    ):
        def serialize_tree(tree: KdTree, region: int) -> pa.Table:
            return pa.table(
                {"_cell": [region], "id": [region], "tree": [pickle.dumps(tree)]}
            )

        def deserialize_tree(trees: pa.Table) -> KdTree:
            return (
                pickle.loads(trees["tree"][0].as_py())
                if len(trees)
                else KdTree(np.empty((0, num_features)), depth)
            )

        def build_tree(sample: pa.Table) -> pa.Table:
            return serialize_tree(
                KdTree(to_coordinates(sample["features"], num_features), depth),
                sample["_cell"][0].as_py(),
            )

        def add_bounds(
            region_key: tuple, trees: pa.Table, extents: pa.Table
        ) -> pa.Table:
            _set_bounding_boxes(tree := deserialize_tree(trees), extents)
            return serialize_tree(tree, region_key[0].as_py())

        def to_cell_rows(trees: DataFrame) -> CellRows:
            trees = checkpointed(trees)
            return CellRows(
                trees, trees.selectExpr("_cell", "1 AS n"), tile_rows, deserialize_tree
            )

        sample = points.filter(
            f"{uniform(SEED, 'id')} < {number(sample_fraction)}"
        ).select("_cell", "features")
        self._depth = depth
        self._trees = to_cell_rows(
            sample.groupBy("_cell").applyInArrow(build_tree, _TREE_SCHEMA)
        )
        self.points = self.placed(points, "id")
        self.extents = _compute_bounding_boxes(self.points, num_features)
        by_region = self.extents.withColumn(
            "region", F.shiftright("_cell", depth)
        ).groupBy("region")
        self._trees = to_cell_rows(
            self._trees.rows.groupBy("_cell")
            .cogroup(by_region)
            .applyInArrow(add_bounds, _TREE_SCHEMA)
        )

    def _into_leaves(self, rows: DataFrame) -> DataFrame:
        cell_id = F.shiftleft("_cell", self._depth) + F.col("_leaf")
        return checkpointed(rows.withColumn("_cell", cell_id).drop("_leaf"))

    def placed(self, rows: DataFrame, by: str) -> DataFrame:
        def assign_leaf(tree: KdTree, batch: pa.RecordBatch) -> pa.RecordBatch:
            return append_columns(
                batch,
                _leaf=pa.array(
                    tree.leaf_of(to_coordinates(batch["features"], tree.low.shape[1]))
                ),
            )

        return self._into_leaves(
            self._trees.receive(rows, by, assign_leaf, "_leaf bigint")
        )

    def narrowed(
        self, queries: DataFrame, by: str, find_leaves: CandidateLeafFinder
    ) -> DataFrame:
        def add_candidate_leaves(tree: KdTree, batch: pa.RecordBatch) -> pa.RecordBatch:
            return append_columns(
                batch, _leaf=group_leaves_by_query(find_leaves(tree, batch), len(batch))
            )

        candidates = self._trees.receive(
            queries, by, add_candidate_leaves, "_leaf array<bigint>"
        )
        return self._into_leaves(candidates.withColumn("_leaf", F.explode("_leaf")))


class CellPartitioning:
    """Partition points into cells of about half a tile each. The `points` attribute includes the assigned `_cell`."""

    def __init__(
        self, points: DataFrame, num_points: int, num_features: int, tile_rows: int
    ):
        target_cells = task_count(
            points.sparkSession,
            num_points,
            max(1, tile_rows // 64),
            max(1, tile_rows // 2),
        )
        max_regions = _MOST_SAMPLED_VALUES // (_SAMPLES_PER_CELL * num_features)
        depth, region_depth = (
            math.ceil(math.log2(cells))
            for cells in (target_cells, min(target_cells, max_regions))
        )
        sample = sample_vectors(
            points,
            num_features,
            num_points,
            max(4096, _SAMPLES_PER_CELL << region_depth),
        )
        self.regions = region_tree = KdTree(
            sample.clip(-_MAX_COORDINATE, _MAX_COORDINATE), region_depth
        )

        def find_region(features: pa.Array) -> pa.Array:
            return pa.array(region_tree.leaf_of(to_coordinates(features, num_features)))

        self._region_of = F.arrow_udf(find_region, "bigint")
        self._inner = None
        self.points = self.placed(points, "id")
        self.extents = _compute_bounding_boxes(self.points, num_features)
        _set_bounding_boxes(region_tree, self.extents.toArrow())
        if depth > region_depth:
            sample_fraction = (_SAMPLES_PER_CELL << depth) / num_points
            self._inner = _RegionTrees(
                self.points,
                sample_fraction,
                num_features,
                depth - region_depth,
                tile_rows,
            )
            self.points, self.extents = self._inner.points, self._inner.extents

    def single_tile_regions(self, tile_rows: int) -> set[int]:
        """Return the regions that fit in a single tile, so that one lookup covers all their points."""
        return (
            set()
            if self._inner
            else {row[0] for row in self.extents.filter(f"n <= {tile_rows}").collect()}
        )

    def placed(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row a `_cell` based on its `features`. `by` is a column that uniquely identifies rows."""
        region_df = checkpointed(rows.withColumn("_cell", self._region_of("features")))
        return self._inner.placed(region_df, by) if self._inner else region_df

    def narrowed(
        self, queries: DataFrame, by: str, find_leaves: CandidateLeafFinder
    ) -> DataFrame:
        """Expand queries whose `_cell` is a region ID into one row per candidate cell in that region."""
        return (
            self._inner.narrowed(queries, by, find_leaves) if self._inner else queries
        )
