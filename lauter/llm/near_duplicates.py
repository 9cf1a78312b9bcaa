"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked up front; only the minimum id is processed further.
2. Each document is indexed by every (coordinate, value) of its signature. Two signatures that match
   in T of K coordinates must share one of their K - T + 1 shortest posting lists (prefix filtering).
   Longer lists, where boilerplate accumulates, are skipped, as are documents with too few collisions.
3. Posting lists with the same leader (minimum id) form a candidate group. A task counts collisions
   in the group, verifies pairs on their full shingle sets, and emits at most one edge per document.
4. A candidate group too large for one task is processed in blocks. If it still spans several
   connected components, documents outside the largest are compared with all blocks. This covers
   every pair while keeping the cost of a very large group of duplicates linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.arrays import to_binary_array, flat_bytes, to_list_array, slice_batches
from lauter.llm.corpus import texts
from lauter.llm.minhash import MinHash
from lauter.operators.components import connected_components
from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

# A document's weight is 1, plus 1 per this many shingles. Each block totals about `block_size`.
_SHINGLES_PER_WEIGHT = 4096

# One in this many documents is replicated to a second block, to connect the blocks of a group.
_PROBE_RATE = 16


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the group's minimum id) and `kept` for each `doc_id`.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id
    are treated as one document, with the matches of all its texts and its largest shingle count.
    The similarity threshold is inclusive. Texts are not truncated, and `block_size` only affects
    partitioning. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    spark = documents.sparkSession
    corpus = texts(documents)
    with ScratchDir(spark, "near-duplicate-links") as scratch:
        signatures = scratch.keep(
            corpus.mapInArrow(
                partial(_compute_signatures, minhash),
                "doc_id long, n_shingles long, fingerprint binary, signature array<long>",
            )
        )
        non_empty = signatures.filter(F.col("n_shingles") > 0)
        canonical_ids = non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        with_canonical = scratch.keep(
            join_lookup(non_empty, canonical_ids, ["fingerprint"])
        )
        is_canonical = F.col("doc_id") == F.col("first")
        exact_edges = with_canonical.filter(~is_canonical).select("doc_id", "first")

        prefixes = _prefixes(with_canonical.filter(is_canonical), minhash, scratch)
        members = scratch.keep(
            _add_shingles_and_signatures(
                corpus.join(prefixes, "doc_id").distinct(), minhash
            )
        )
        members = members.withColumns(
            {
                "leader": F.explode("leaders"),
                "weight": 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT),
            }
        )
        block_counts = members.groupBy("leader").agg(
            F.ceil(F.sum("weight") / block_size).alias("blocks")
        )
        oversized_groups = scratch.keep(block_counts.filter(F.col("blocks") > 1))
        block_edges = scratch.keep(
            _find_component_edges(_assign_blocks(members, oversized_groups), minhash)
        )
        components = scratch.keep(
            _find_component_min_ids(block_edges.union(exact_edges))
        )
        oversized_group_members = join_lookup(
            members, oversized_groups, ["leader"], "left_semi"
        )
        block_pairs = _build_block_pairs(
            oversized_group_members, components, block_size, scratch
        )
        cross_block_edges = scratch.keep(_find_component_edges(block_pairs, minhash))

        groups = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = _remap_component_ids(
            groups.withColumn("component_id", F.col("doc_id")), components
        )
        if not cross_block_edges.isEmpty():
            groups = _remap_component_ids(
                groups, scratch.keep(_find_component_min_ids(cross_block_edges))
            )
        groups = groups.withColumn("kept", F.col("component_id") == F.col("doc_id"))
        return ScratchDir(spark, "near-duplicates").keep(groups)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum `doc_id` of each near-duplicate group.

    If several rows have that id, keep one whose text sorts last.
    """
    canonical_ids = (
        find_near_duplicate_groups(documents, minhash).filter("kept").select("doc_id")
    )
    canonical_rows = documents.join(canonical_ids, "doc_id", "left_semi")
    max_text_row = F.max_by(F.struct(documents["*"]), F.struct("text")).alias("chosen")
    return canonical_rows.groupBy("doc_id").agg(max_text_row).select("chosen.*")


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, bounds = minhash.shingle_sets(batch["text"])
        signatures = minhash.signatures(shingles, bounds).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "fingerprint": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1]))
                ),
                "signature": to_list_array(
                    signatures, minhash.coordinates * np.arange(len(bounds))
                ),
            }
        )


def _prefixes(
    signatures: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return each candidate document's `prefix` entries and the `leaders` of their posting lists.

    Single-document lists are the shortest, so they count towards the prefix length but are omitted.
    """
    postings = signatures.select("doc_id", F.explode("signature").alias("entry"))
    posting_stats = postings.groupBy("entry").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    shared_entries = scratch.keep(posting_stats.filter(F.col("size") > 1))
    lists_by_size = F.sort_array(F.collect_set(F.struct("size", "leader", "entry")))
    ranked = (
        postings.join(shared_entries, "entry")
        .groupBy("doc_id")
        .agg(lists_by_size.alias("lists"))
    )
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    prefix = F.slice("lists", 1, prefix_length)
    return scratch.keep(
        ranked.filter(prefix_length > 0).select(
            "doc_id",
            prefix["entry"].alias("prefix"),
            F.array_distinct(prefix["leader"]).alias("leaders"),
        )
    )


def _add_shingles_and_signatures(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace `text` with `n_shingles`, plus `shingles` and `signature` as packed longs."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = minhash.shingle_sets(batch["text"])
            new_columns = {
                "n_shingles": np.diff(bounds),
                "shingles": to_binary_array(shingles, bounds),
                "signature": [
                    row.tobytes() for row in minhash.signatures(shingles, bounds)
                ],
            }
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "prefix", "leaders")
            }
            yield pa.record_batch(passthrough_columns | new_columns).filter(
                np.diff(bounds) > 0
            )

    return members.mapInArrow(
        shingle_batches,
        "doc_id long, prefix array<long>, leaders array<long>, "
        "n_shingles long, shingles binary, signature binary",
    )


def _hash_to_block(num_blocks: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(seed)), num_blocks)


def _assign_blocks(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Assign documents to comparison blocks, one block per candidate group unless it is oversized."""
    primary_block = _hash_to_block("blocks")
    probe_block = F.when(
        _hash_to_block(F.lit(_PROBE_RATE), 1) == 0, _hash_to_block("blocks", 2)
    ).otherwise(primary_block)
    assignments = join_lookup(members, oversized_groups, ["leader"], "left").fillna(
        {"blocks": 1}
    )
    assignments = assignments.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary_block, probe_block)))
    )
    return assignments.withColumns(
        {"other_block": F.col("block"), "component": F.col("doc_id")}
    )


def _build_block_pairs(
    members: DataFrame, components: DataFrame, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Pair each non-core block of an oversized candidate group with every block of that group.

    The core is the group's largest component by weight; its documents are already connected.
    """
    with_component = members.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    weights = with_component.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    total_weight = F.sum("weight")
    core_weight = F.max("weight")
    block_plans = weights.groupBy("leader").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        F.ceil(core_weight / block_size).alias("core_blocks"),
        F.ceil((total_weight - core_weight) / block_size).alias("outer_blocks"),
        (total_weight > block_size).alias("split"),
    )
    block_plans = scratch.keep(
        block_plans.filter(F.col("split") & (F.col("outer_blocks") > 0))
    )

    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    num_pairs = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    return join_lookup(with_component, block_plans, ["leader"]).withColumns(
        {
            "block": F.when(
                in_core, outer_blocks + _hash_to_block("core_blocks")
            ).otherwise(_hash_to_block(outer_blocks)),
            "other_block": F.explode(F.sequence(F.lit(0), num_pairs - 1)),
        }
    )


def _find_component_edges(assignments: DataFrame, minhash: MinHash) -> DataFrame:
    """Find edges between different components by comparing each `block` with its `other_block`."""

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks().to_batches()[0]
        components = rows["component"].to_numpy()
        blocks = rows["block"].to_numpy()
        shingles, bounds = flat_bytes(rows["shingles"])
        groups = minhash.link(
            np.split(shingles.view(np.int64), bounds[1:-1] // 8),
            flat_bytes(rows["signature"])[0].view(np.int64).reshape(len(rows), -1),
            rows["prefix"].to_pylist(),
            blocks == rows["other_block"].to_numpy()[:, None],
            components,
        )
        return pa.table({"source": components, "target": groups}).filter(
            groups != components
        )

    pair_key = F.sort_array(F.array("block", "other_block")).alias("pair")
    columns = (
        "doc_id",
        "component",
        "block",
        "other_block",
        "prefix",
        "shingles",
        "signature",
    )
    by_block_pair = assignments.select("leader", pair_key, *columns).groupBy(
        "leader", "pair"
    )
    return by_block_pair.applyInArrow(find_edges, "source long, target long")


def _find_component_min_ids(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` in an edge list to the minimum id in its connected component."""
    components = connected_components(edges.toDF("source", "target"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    with_min_id = join_lookup(components, min_ids, ["component"])
    return with_min_id.select(
        F.col("node").alias("doc_id"), F.col("least").alias("component")
    )


def _remap_component_ids(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `component_id` with the id of the component it was merged into, if any."""
    merged = join_lookup(
        groups, components.toDF("component_id", "into"), ["component_id"], "left"
    )
    return merged.withColumn("component_id", F.coalesce("into", "component_id")).drop(
        "into"
    )
