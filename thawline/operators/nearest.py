"""K-nearest-neighbour search for low-dimensional vectors, without an all-pairs comparison.

The space is partitioned into cells with roughly equal point counts. Each query point first searches its own cell to
get an upper bound on the distance to its true neighbours, then probes only the cells within that radius. Spark shuffles
points by cell, and each task compares a cell's query points with its reference points and returns the top matches per
query. This search is exact. In high dimensions, the number of cells within the radius grows with the point count, so
an approximate search can probe only the closest few instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.operators.skew import SkewAwareLookup
from thawline.sinks.scratch import materialize

POINTS_PER_CELL = 512
_SAMPLES_PER_CELL = 16
_MAX_DEPTH = 15
_BROADCAST_LISTS = 100_000
_MAX_DIFFERENCES = 1_000_000
_TOLERANCE = 1e-9
# Clip the sample to these quantiles before choosing splits; a few outliers would otherwise dominate the principal axes.
_INLIER_QUANTILES = (0.01, 0.99)


@dataclass(frozen=True)
class _CellTree:
    """A k-d tree of bounding boxes along the principal axes. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    depth: int
    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def halving(cls, sample: np.ndarray, depth: int) -> _CellTree:
        """Build a tree of the given ``depth``, splitting each node at the median of its highest-variance axis."""
        sample = sample.clip(
            *np.quantile(sample, _INLIER_QUANTILES, axis=0, method="nearest")
        )
        centred = sample - sample.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred)[1]
        high = np.full((2 ** (depth + 1) - 1, sample.shape[1]), np.inf)
        low, node_points = -high, [sample @ axes]
        for node in range(2**depth - 1):
            points = node_points[node]
            left = 2 * node + 1
            right = 2 * node + 2
            axis = points.std(axis=0).argmax()
            sorted_points = points[points[:, axis].argsort()]
            mid = len(points) // 2
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = sorted_points[mid, axis]
            node_points += [sorted_points[: max(mid, 1)], sorted_points[mid:]]
        return cls(depth, axes, low, high)

    def within(
        self, points: np.ndarray, radius: np.ndarray, most: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with up to ``most`` nearest cells within each point's radius, closest first."""
        projected = points @ self.axes
        padded_radius = radius + _TOLERANCE * (1 + np.linalg.norm(points, axis=1))
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            index = np.repeat(index, 2)
            node = (2 * node[:, None] + [1, 2]).ravel()
            axis_distances = np.maximum(
                0,
                np.maximum(
                    self.low[node] - projected[index],
                    projected[index] - self.high[node],
                ),
            )
            box_distances = np.linalg.norm(axis_distances, axis=1)
            order = np.lexsort((box_distances, index))
            selected = order[
                (box_distances[order] <= padded_radius[index])
                & (np.arange(len(index)) - np.searchsorted(index, index) < most)
            ]
            index, node = index[selected], node[selected]
        return index, node

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.within(points, np.zeros(len(points)), most=1)[1]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _brute_force_knn(
    queries: np.ndarray, references: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest reference points, batching to bound memory use."""
    k = min(k, len(references))
    batch_size = max(1, _MAX_DIFFERENCES // references.size)
    indices = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        differences = queries[batch, None] - references
        squared_distances = np.einsum("ijk,ijk->ij", differences, differences)
        indices[batch] = np.argpartition(squared_distances, k - 1, axis=1)[:, :k]
        distances[batch] = np.sqrt(
            np.take_along_axis(squared_distances, indices[batch], axis=1)
        )
    return indices, distances


def _fit_cells(points: DataFrame, cell_points: int) -> _CellTree | None:
    """Fit the tree to a sample with size bounded by ``_MAX_DEPTH``. Splits affect speed, not exact search results."""
    n_points = points.count()
    if n_points == 0:
        return None
    depth = min(_MAX_DEPTH, max(0, math.ceil(math.log2(n_points / cell_points))))
    sample = (
        points.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(_SAMPLES_PER_CELL << depth)
    )
    return _CellTree.halving(_to_matrix(sample.toArrow()["vector"]), depth)


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_points: int = POINTS_PER_CELL,
    most_visits: float = math.inf,
) -> DataFrame:
    """Return ``id``, ``neighbour`` and ``distance`` for each point's ``k`` nearest neighbours.

    Each point must have a unique ``id`` and a ``vector``. Duplicate vectors are queried once, and only ``k + 1`` copies
    are indexed because further copies cannot be closer. Setting ``most_visits`` caps the cells probed per point and
    makes the search approximate: a true neighbour may be missed and replaced by the next closest.
    """
    points = materialize(points.select("id", "vector"), "points")
    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    reference_points = materialize(
        points.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k + 1),
        "points",
    )
    tree = _fit_cells(reference_points, cell_points)
    if tree is None:
        return points.select(
            "id", F.col("id").alias("neighbour"), F.lit(0.0).alias("distance")
        )

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.home(_to_matrix(vectors)))

    def plan_probes(cell: pa.Table) -> pa.Table:
        references = _to_matrix(cell["vector"])
        query_indices = np.flatnonzero(cell["copy_no"].to_numpy() == 1)
        radius = np.full(len(query_indices), np.inf)
        if len(references) > k:
            radius = _brute_force_knn(references[query_indices], references, k + 1)[
                1
            ].max(axis=1)
        index, probe_cells = tree.within(references[query_indices], radius, most_visits)
        return pa.table(
            {"vector": cell["vector"].take(query_indices[index]), "cell": probe_cells}
        )

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        neighbour_indices = np.empty((0, 0), dtype=np.int64)
        distances = np.empty((0, 0))
        if len(queries) and len(cell):
            neighbour_indices, distances = _brute_force_knn(
                _to_matrix(queries["vector"]), _to_matrix(cell["vector"]), k + 1
            )
        query_indices = np.repeat(
            np.arange(len(neighbour_indices)), neighbour_indices.shape[1]
        )
        columns = [
            queries["vector"].take(query_indices),
            cell["id"].take(neighbour_indices.ravel()),
            distances.ravel(),
        ]
        return pa.table(columns, names=["vector", "neighbour", "distance"])

    def group_by_cell():
        return reference_points.withColumn(
            "cell", F.arrow_udf(assign_cells, "bigint")("vector")
        ).groupBy("cell")

    probes = group_by_cell().applyInArrow(
        plan_probes, "vector array<double>, cell bigint"
    )
    candidate_schema = f"vector array<double>, neighbour {points.schema['id'].dataType.simpleString()}, distance double"
    candidates = (
        probes.groupBy("cell")
        .cogroup(group_by_cell())
        .applyInArrow(search_cell, candidate_schema)
    )

    rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("distance", "neighbour")
    )
    top_candidates = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
    )
    neighbour_lists = top_candidates.agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("nearest")
    )
    neighbours_excluding_self = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("id")),
        1,
        k,
    )
    points_with_neighbours = SkewAwareLookup(
        materialize(neighbour_lists, "neighbours"), ["vector"], _BROADCAST_LISTS
    ).join(points, spread_by="id")
    return points_with_neighbours.select("id", F.inline(neighbours_excluding_self))
