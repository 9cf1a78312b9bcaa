"""Nearest neighbour search by inner product, using a persisted vantage-point tree per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each shard's tree is built once and stored as a row of a Parquet table.

Queries are hash-partitioned into blocks in the same way. Each task holds one block in memory and
streams through several trees, pruning each with the results so far; Spark then merges the task
results. The trees are replicated per block, so only a few blocks are searched at a time, and their
shuffle files are freed before the next round. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm.vantage_tree import KnnSearch, VantageTree
from lauter.operators.ordering import top_n_per_group
from lauter.workspace import ScratchDir, new_folder, ship_package

_MIN_SHARDS = 8
_QUERY_BATCH_SIZE = 512

# Cap on values per shard or block, regardless of embedding dimension: 32 MB as doubles.
_MAX_VALUES = 1 << 22

_TREES_SCHEMA = "shard int, tree binary"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Vantage-point tree index persisted at `path` and reusable across Spark sessions.

    Vectors and queries need a `vec_id` and an `embedding`; other columns are ignored. Rows are
    skipped if the id is null, or if the embedding is null, all zeros or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically largest embedding.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        shard_rows: int = 1 << 16,
        leaf_size: int = 256,
    ) -> VectorIndex:
        """Build an index at `path`, which must not exist yet. Empty input gives an empty index."""
        ship_package(vectors.sparkSession)
        num_shards = max(_compute_partition_count(vectors, shard_rows), _MIN_SHARDS)
        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_to_partition(num_shards)
        )
        by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")

        def build_trees(rows: pa.Table) -> pa.Table:
            trees = [
                VantageTree.build(*group, leaf_size)
                for group in _group_by_dimension(rows).values()
            ]
            serialized = [tree.to_bytes() for tree in trees]
            return pa.table(
                {"shard": rows["shard"][: len(serialized)], "tree": serialized}
            )

        by_shard.applyInArrow(build_trees, _TREES_SCHEMA).write.parquet(path)
        return cls(vectors.sparkSession, path)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 2.0,
        block_rows: int = 1 << 16,
        trees_per_task: int = 16,
        max_concurrent_blocks: int = 2,
    ) -> DataFrame:
        """Return each query's top `k` neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the double-precision inner product. A `relaxation` of 1 gives exact results;
        higher values prune more and may miss neighbours (see `recall`). Ties go to the smaller
        `vec_id`, and a query never matches its own id. Queries are only compared with vectors of
        the same dimension and return no rows if there are none, as with an empty index.

        The other parameters only affect partitioning. Executors need disk for `max_concurrent_blocks`
        copies of the index; raising it or lowering `trees_per_task` increases parallelism.
        """
        if relaxation < 1 or k < 1:
            raise ValueError("k and relaxation must be at least 1")
        ship_package(self.spark)
        trees = self.spark.read.schema(_TREES_SCHEMA).parquet(self.path)
        num_lanes = max(math.ceil(trees.count() / trees_per_task), _MIN_SHARDS)
        results_dir = ScratchDir(self.spark, "neighbours")
        paths = []
        with ScratchDir(self.spark, "neighbour-queries") as scratch:
            valid_queries = scratch.keep(_filter_valid_vectors(queries))
            num_blocks = _compute_partition_count(valid_queries, block_rows)
            for first_block in range(0, num_blocks, max_concurrent_blocks):
                num_active_blocks = min(max_concurrent_blocks, num_blocks - first_block)
                with_block = valid_queries.withColumn(
                    "block", _hash_to_partition(num_blocks) - first_block
                )
                active_queries = with_block.filter(
                    F.col("block").between(0, num_active_blocks - 1)
                )
                candidates = _build_search_partitions(
                    trees, active_queries, num_lanes, num_active_blocks
                ).mapInArrow(
                    partial(_search_partition, k, relaxation), _CANDIDATES_SCHEMA
                )
                top_k = top_n_per_group(
                    candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
                )
                paths.append(results_dir.store(top_k))
        return self.spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(*paths)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 2.0,
    shard_rows: int = 1 << 16,
    leaf_size: int = 256,
) -> DataFrame:
    """Build a `VectorIndex` of `vectors` in the shared directory and search it once."""
    path = new_folder(vectors.sparkSession, "vector-index")
    index = VectorIndex.build(vectors, path, shard_rows, leaf_size)
    return index.search(queries, k, relaxation, block_rows=shard_rows)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and sorts nulls first.
    min_value = F.get(F.sort_array("embedding"), 0)
    max_value = F.array_max("embedding")
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )


def _compute_partition_count(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_values = vectors.agg(
        F.count("*"), F.sum(F.array_size("embedding"))
    ).first()
    return math.ceil(
        max(num_rows / rows_per_partition, (num_values or 0) / _MAX_VALUES, 1)
    )


def _hash_to_partition(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _build_search_partitions(
    trees: DataFrame, queries: DataFrame, num_lanes: int, num_blocks: int
) -> DataFrame:
    """Build one partition per query block and lane (group of trees), with queries sorted first."""

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    trees = trees.withColumn("lane", F.col("shard") % num_lanes).withColumn(
        "block", explode_range(num_blocks)
    )
    combined = queries.withColumn("lane", explode_range(num_lanes)).unionByName(
        trees, allowMissingColumns=True
    )
    partition_id = F.col("block") * num_lanes + F.col("lane")
    return combined.repartitionById(
        num_lanes * num_blocks, partition_id
    ).sortWithinPartitions("shard")


def _search_partition(
    k: int, relaxation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries, searches = [], None
    for batch in batches:
        queries.append(batch.select(["vec_id", "embedding"]).drop_null())
        for serialized in batch["tree"].drop_null():
            if searches is None:
                searches = list(
                    _batch_searches(pa.Table.from_batches(queries), k, relaxation)
                )
            tree = VantageTree.from_bytes(serialized.as_py())
            for dim, search in searches:
                if dim == tree.vectors.shape[1]:
                    search.visit(tree)
    for _, search in searches or ():
        hits = np.nonzero(search.scores > -np.inf)
        columns = [search.query_ids[hits[0]], search.ids[hits], search.scores[hits]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _batch_searches(
    queries: pa.Table, k: int, relaxation: float
) -> Iterator[tuple[int, KnnSearch]]:
    """Yield a (dimension, search) pair for each small batch of queries with the same dimension."""
    for dim, (ids, matrix) in _group_by_dimension(queries).items():
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            yield dim, KnnSearch(ids[batch_slice], matrix[batch_slice], k, relaxation)


def _group_by_dimension(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Deduplicate by id and map each dimension to its sorted ids and embedding matrix."""
    ids = rows["vec_id"].to_numpy()
    embeddings = rows["embedding"].combine_chunks()
    order = np.argsort(ids)
    ids, starts, counts = np.unique(ids[order], return_index=True, return_counts=True)
    selected_rows = order[starts]
    for i in np.flatnonzero(counts > 1):
        duplicate_rows = order[starts[i] : starts[i] + counts[i]]
        selected_rows[i] = max(duplicate_rows, key=lambda row: embeddings[row].as_py())
    dims = embeddings.value_lengths().to_numpy()[selected_rows]
    matrices = {}
    for dim in np.unique(dims):
        values = embeddings.take(selected_rows[dims == dim]).flatten().to_numpy()
        matrices[dim] = ids[dims == dim], values.reshape(-1, dim)
    return matrices
