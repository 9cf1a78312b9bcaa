"""Deterministic k-means for points in the unit ball.

MLlib's implementation depends on partitioning and may return fewer than k clusters, which is
unsuitable for regions that reports refer to by number. Here each iteration is one Spark aggregation
of exact integer sums, and an empty cluster is reseeded at the point farthest from its centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.errors import ConvergenceError
from lauter.functions.geo import squared_norm

# Coordinates are summed as integer multiples of this value, so sums do not depend on row order.
_RESOLUTION = 1e-6
# Grid resolutions in steps per unit. Centroids are initialised on the first with enough cells.
_GRID_STEPS = [20 * 4**level for level in range(8)]
_CELLS_PER_CLUSTER = 10
_NUM_RESTARTS = 8
_GRID_ITERATIONS = 20


def k_means(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    tolerance: float = 0.002,
    max_iterations: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its centroid as the array column `centre`.

    Converges when every centroid is within `tolerance` of the mean of its points, and raises
    `ConvergenceError` if that takes more than `max_iterations`. Returns fewer than `k` clusters
    only if there are fewer than `k` distinct points. `points` is scanned once per iteration.
    """
    weights, cells = _summarise_grid(points, axes, k * _CELLS_PER_CLUSTER)
    if not len(cells):
        return _assign_clusters(points, axes, np.zeros((1, len(axes))))
    centroids = _init_centres(
        cells, weights, min(k, len(cells)), np.random.default_rng(seed)
    )
    for _ in range(max_iterations):
        assigned = _assign_clusters(points, axes, centroids)
        nonempty_ids, sizes, means = _collect_group_means(
            assigned, axes, F.col("cluster")
        )
        splittable_ids = [
            cluster for cluster, size in zip(nonempty_ids, sizes) if size > 1
        ]
        outlier = (
            _find_farthest_point(assigned, axes, splittable_ids)
            if len(nonempty_ids) < k
            else None
        )
        if outlier is not None:
            centroids = np.vstack([centroids[nonempty_ids], outlier])
        elif (
            len(nonempty_ids) < len(centroids)
            or np.linalg.norm(means - centroids, axis=1).max() > tolerance
        ):
            centroids = means
        else:
            return assigned
    raise ConvergenceError(f"k-means has not settled after {max_iterations} iterations")


def _assign_clusters(
    points: DataFrame, axes: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    centroid_array = F.from_json(F.lit(str(centroids.tolist())), "array<array<double>>")
    distances = F.array(
        *(_squared_distance(axes, centroid_array[i]) for i in range(len(centroids)))
    )
    nearest = (F.array_position("_distances", F.array_min("_distances")) - 1).cast(
        "int"
    )
    return (
        points.withColumn("_distances", distances)
        .withColumns({"cluster": nearest, "centre": centroid_array[nearest]})
        .drop("_distances")
    )


def _squared_distance(axes: Sequence[str], centroid: Column) -> Column:
    return squared_norm(F.col(axis) - centroid[i] for i, axis in enumerate(axes))


def _collect_group_means(
    points: DataFrame, axes: Sequence[str], key: Column
) -> tuple[list, np.ndarray, np.ndarray]:
    """Collect group keys, sizes and means, sorted by key. The number of groups must be bounded."""
    sums = (F.sum(F.rint(F.col(axis) / _RESOLUTION).cast("bigint")) for axis in axes)
    groups = sorted(points.groupBy(key).agg(F.count("*"), *sums).collect())
    totals = np.array([group[1:] for group in groups], dtype=float).reshape(
        -1, len(axes) + 1
    )
    return (
        [group[0] for group in groups],
        totals[:, 0],
        totals[:, 1:] / totals[:, :1] * _RESOLUTION,
    )


def _summarise_grid(
    points: DataFrame, axes: Sequence[str], target_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return grid cell sizes and means: in 3-D, at most 41**3 or 64 * `target_cells` cells."""
    for steps in _GRID_STEPS:
        cell = F.array(*(F.floor(F.col(axis) * steps) for axis in axes))
        _, sizes, means = _collect_group_means(points, axes, cell)
        if len(sizes) >= min(target_cells, sizes.sum()):
            break
    return sizes, means


def _find_farthest_point(
    assigned: DataFrame, axes: Sequence[str], cluster_ids: list[int]
) -> list[float] | None:
    """Return the point in `cluster_ids` farthest from its centroid; None if all distances are 0."""
    distance = _squared_distance(axes, F.col("centre"))
    candidates = assigned.filter(F.col("cluster").isin(cluster_ids) & (distance > 0))
    farthest = candidates.agg(F.max(F.array(distance, *axes))).first()[0]
    return farthest[1:] if farthest else None


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on the weighted grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (costs := weights * squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        for _ in range(_GRID_ITERATIONS):
            nearest = squared_distances(centroids).argmin(axis=1)
            masks = (nearest == cluster for cluster in np.unique(nearest))
            centroids = np.array(
                [np.average(cells[mask], 0, weights[mask]) for mask in masks]
            )
        return centroids

    runs = (fit_once() for _ in range(_NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
