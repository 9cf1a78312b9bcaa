"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

Inner products do not satisfy the triangle inequality, so each vector is augmented with a coordinate
that equalizes all norms, and queries are padded with 0 (Bachrach et al., 2014). The nearest point
on the unit sphere is then the vector with the largest inner product.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict, deque
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from lauter.llm.arrays import bounds_of

# Floating-point tolerances for a cosine and for a distance derived from one.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-5

# Per-pass fractions of a query's search radius: its own leaf, then nearby leaves, then the rest.
_RINGS = (0, 0.25, np.inf)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree, numbered in level order with the leaves last.

    Internal node `n` has the points within `radii[n]` of `vantages[n]` under node `2n + 1`, and
    points at least that far away under node `2n + 2`. `ids` and `vectors` are stored contiguously
    by leaf, delimited by `leaf_bounds`.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    leaf_bounds: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree from at least one vector. All vectors must be finite and nonzero."""
        points, _ = _project_to_unit_sphere(vectors)
        depth = max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
        leaves = deque([np.argsort(ids, kind="stable")])
        vantages = []
        radii = []
        for _ in range(2**depth - 1):
            rows = leaves.popleft()
            node_points = points[rows]
            # The point farthest from the centroid gives the widest spread of distances.
            vantages.append(
                node_points[np.argmin(node_points @ node_points.mean(axis=0))].copy()
            )
            distances = _cosine_to_euclidean(node_points @ vantages[-1])
            inside, outside = np.array_split(np.argsort(distances, kind="stable"), 2)
            radii.append(distances[inside[-1]])
            leaves.extend([rows[inside], rows[outside]])
        order = np.concatenate(leaves)
        bounds = bounds_of(np.array(list(map(len, leaves))))
        return cls(
            ids[order], vectors[order], np.array(vantages), np.array(radii), bounds
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> VantageTree:
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's `.npz` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def sphere(self) -> tuple[np.ndarray, float]:
        """The vectors projected onto the unit sphere, and the maximum vector norm."""
        return _project_to_unit_sphere(self.vectors)

    @cached_property
    def lift(self) -> float:
        """The distance from the minimum-norm vector's point to a query in the same direction."""
        points = self.sphere[0]
        return float(
            _cosine_to_euclidean(np.linalg.norm(points[points[:, -1].argmax(), :-1]))
        )


class KnnSearch:
    """A batched top-`k` search that accumulates results over successive trees.

    A subtree is pruned if the triangle inequality puts it outside a query's search radius: the k-th
    best distance, with its angular component divided by `relaxation`. At 1 the search is exact. The
    component attributable to unequal norms, the tree's `lift`, is never divided, because one
    large-norm vector moves all other points far from every query, including the best matches.

    `ids` and `scores` hold each query's current results, ordered by descending score and then by
    id; empty slots score negative infinity. `compared` counts the query-vector pairs evaluated.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self.query_ids = ids
        self._queries = queries.astype(np.float64)
        self._k = k
        self._relaxation = relaxation
        self._lift = 0.0
        self._lengths = np.hypot.reduce(abs(self._queries), axis=1, keepdims=True)
        self._points = np.column_stack(
            [self._queries / self._lengths, np.zeros(len(ids))]
        )
        self.ids = np.zeros((len(ids), k), np.int64)
        self.scores, self._cosines = np.full((2, len(ids), k), -np.inf)
        self.compared = 0

    def visit(self, tree: VantageTree) -> KnnSearch:
        """Search `tree` and update the top-k results, pruning with those from earlier trees.

        Queries are queued at a node with a lower bound on the distance to any point in its subtree,
        which is negative on the path to a query's own leaf. Each pass admits a wider radius, based
        on the results from nearer leaves. No query visits a node twice, so rounding errors cannot
        produce duplicate results.
        """
        self._cosines, self._lift = (
            self.scores / self._lengths / tree.sphere[1],
            tree.lift,
        )
        all_query_indices = np.arange(len(self.query_ids))
        pending = defaultdict(
            list, {0: [(all_query_indices, np.full(len(all_query_indices), -1.0))]}
        )
        for radius_fraction in _RINGS:
            pass_radii = radius_fraction * np.minimum(self._reach(all_query_indices), 2)
            for node in range(2 * len(tree.radii) + 1):
                if node not in pending:
                    continue
                query_indices, lower_bounds = map(
                    np.concatenate, zip(*pending.pop(node))
                )
                in_radius = lower_bounds <= self._reach(query_indices)
                in_pass = lower_bounds < pass_radii[query_indices]
                if (deferred := in_radius & ~in_pass).any():
                    pending[node].append(
                        (query_indices[deferred], lower_bounds[deferred])
                    )
                if (active := in_radius & in_pass).any():
                    self._enter(
                        tree, node, query_indices[active], lower_bounds[active], pending
                    )
        return self

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        squared_distances = np.square(
            _cosine_to_euclidean(self._cosines[query_indices, -1]) + _DISTANCE_SLACK
        )
        norm_component = np.minimum(squared_distances, self._lift**2)
        return np.sqrt(
            norm_component + (squared_distances - norm_component) / self._relaxation**2
        )

    def _enter(
        self,
        tree: VantageTree,
        node: int,
        query_indices: np.ndarray,
        lower_bounds: np.ndarray,
        pending: dict,
    ) -> None:
        """Scan a leaf, or enqueue the queries at both children of an internal node."""
        if (leaf := node - len(tree.radii)) >= 0:
            self._scan(tree, slice(*tree.leaf_bounds[leaf : leaf + 2]), query_indices)
            return
        margins = (
            _cosine_to_euclidean(self._points[query_indices] @ tree.vantages[node])
            - tree.radii[node]
        )
        for child, is_far_side in (
            (2 * node + 1, margins > 0),
            (2 * node + 2, margins <= 0),
        ):
            pending[child].append(
                (
                    query_indices,
                    np.where(
                        is_far_side,
                        np.maximum(lower_bounds, abs(margins)),
                        lower_bounds,
                    ),
                )
            )

    def _scan(self, tree: VantageTree, rows: slice, query_indices: np.ndarray) -> None:
        """Select candidates with one matrix product, then rerank them by exact inner product."""
        ids = tree.ids[rows]
        vectors = tree.vectors[rows]
        k = self._k
        cosines = self._points[query_indices] @ tree.sphere[0][rows].T
        self.compared += cosines.size
        has_candidates = (
            cosines.max(axis=1, initial=-np.inf)
            >= self._cosines[query_indices, -1] - _COSINE_SLACK
        )
        query_indices, cosines = query_indices[has_candidates], cosines[has_candidates]
        cosines[self.query_ids[query_indices, None] == ids] = -np.inf
        thresholds = np.partition(
            np.hstack([self._cosines[query_indices], cosines]), -k
        )[:, -k, None]
        query_rows, candidate_indices = np.nonzero(
            (cosines >= thresholds - _COSINE_SLACK) & (cosines > -np.inf)
        )
        if not len(query_rows):
            return
        candidates = vectors[candidate_indices].astype(np.float64)
        scores = np.einsum(
            "ij,ij->i", self._queries[query_indices[query_rows]], candidates
        )
        slots = k + np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)

        def append_candidates(
            top_k: np.ndarray, values: np.ndarray, fill_value: float
        ) -> np.ndarray:
            combined = np.full(
                (len(query_indices), slots.max() + 1), fill_value, top_k.dtype
            )
            combined[:, :k], combined[query_rows, slots] = top_k[query_indices], values
            return combined

        merged = (
            append_candidates(self.ids, ids[candidate_indices], 0),
            append_candidates(self.scores, scores, -np.inf),
            append_candidates(
                self._cosines, cosines[query_rows, candidate_indices], -np.inf
            ),
        )
        order = np.lexsort([merged[0], -merged[1]])[:, :k]
        for top_k, combined in zip((self.ids, self.scores, self._cosines), merged):
            top_k[query_indices] = np.take_along_axis(combined, order, axis=1)


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    max_abs = float(abs(vectors).max())
    scaled = vectors.astype(np.float64) / max_abs
    squared_norms = np.square(scaled).sum(axis=1)
    max_norm = math.sqrt(squared_norms.max())
    return (
        np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        / max_norm,
        max_abs * max_norm,
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
