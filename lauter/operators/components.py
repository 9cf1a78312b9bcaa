"""Connected components of a large undirected graph, using iterative graph contraction.

Each pass partitions the edges by node. Every task finds the components within a bounded chunk of
its edges and assigns each a local root (`leader`). Roots that share a node form the next, smaller
graph. Roots are chosen by a hash that is reseeded on each pass, so even a long chain shrinks by
roughly half or more each time and the number of passes is logarithmic. Once few enough edges
remain, a single task processes them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_FEW_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the (`source`, `target`) edges with its root node as `component`."""
    with ScratchDir(edges.sparkSession, "component-passes") as scratch:
        return ScratchDir(edges.sparkSession, "components").keep(
            _merge_in_passes(edges, scratch)
        )


def _merge_in_passes(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    pass_results = []
    while not pass_results or (edge_count := edges.count()) > _FEW_EDGES:
        seed = len(pass_results)
        local_roots = scratch.keep(_find_local_roots(edges, seed))
        assignments = local_roots.groupBy("node").agg(
            F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("component"),
            F.count("*").alias("leaders"),
        )
        pass_results.append(assignments.drop("leaders"))
        shared_nodes = join_lookup(
            local_roots, assignments.filter(F.col("leaders") > 1), ["node"]
        )
        root_edges = shared_nodes.select(
            F.col("leader").alias("source"), F.col("component").alias("target")
        )
        edges = scratch.keep(
            root_edges.filter(F.col("source") != F.col("target")).distinct()
        )

    components = (
        _merge_edges(edges.coalesce(1), 0, None) if edge_count else pass_results.pop()
    )
    while pass_results:
        roots = scratch.keep(components.toDF("component", "root"))
        merged = join_lookup(pass_results.pop(), roots, ["component"], "left")
        components = merged.select(
            "node", F.coalesce("root", "component").alias("component")
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its local root (`leader`), once per edge chunk it appears in."""
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        )
    )
    # Rebalancing co-locates a node's edges but splits skewed, high-degree nodes across tasks.
    return _merge_edges(
        symmetric_edges.hint("rebalance", "source"), seed, _BATCHES_PER_CHUNK
    )


def _merge_edges(
    edges: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    ranks = {
        f"{side}_rank": F.xxhash64(side, F.lit(seed)) for side in ("source", "target")
    }
    merge = partial(_merge_chunks, batches_per_chunk)
    return edges.withColumns(ranks).mapInArrow(
        merge, edges.toDF("node", "leader").schema
    )


def _merge_chunks(
    size: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, size)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_tables(
            pa.table({"node": edges[side], "rank": edges[f"{side}_rank"]})
            for side in ("source", "target")
        )
        nodes = pc.unique(endpoints.sort_by("rank")["node"])
        sources, targets = np.split(pc.index_in(endpoints["node"], nodes).to_numpy(), 2)
        roots = nodes.take(_label_components(sources, targets, len(nodes)))
        yield pa.record_batch({"node": nodes, "leader": roots})


def _label_components(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component, using union-find."""
    parents = np.arange(num_nodes)
    while not np.array_equal(left := parents[sources], right := parents[targets]):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
