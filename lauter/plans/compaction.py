"""Small-file compaction for partitioned tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.joins import join_lookup, mark_candidates
from lauter.session import pack_small_files
from lauter.sources.tables import BUCKET, Table

# Each task writes up to this many files, and only the last can be undersized.
_FILES_PER_SHARD = 8


def compute_file_statistics(table: Table) -> DataFrame:
    """Return `row_count`, `file_count` and `largest_file_rows` per folder. Reads no data columns."""
    table_df = table.read_with_buckets()
    folder_cols = table.folder_columns(table_df)
    file_row_counts = table_df.groupBy(*folder_cols, "_metadata.file_path").count()
    return file_row_counts.groupBy(folder_cols).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )


def compact(
    table: Table, max_file_rows: int, changing: DataFrame | None = None
) -> None:
    """Rewrite the folders that have oversized files, or more files than a rewrite would produce.

    Each folder is sharded by row count, so a large one is written by many tasks and a small one by
    a single task. Row contents are unchanged, and an interrupted run loses no data.

    `changing` holds the keys of pending changes. In a bucketed table, their rows move to dedicated
    buckets and all other rows to the regular ones. Otherwise, scattered changes would touch every
    bucket and each batch would rewrite the whole table. Other keys can still be merged.
    """
    table.recover()
    files_needed = F.ceil(F.col("row_count") / max_file_rows)
    shard_count = F.ceil(files_needed / _FILES_PER_SHARD)

    def repartition_by_shard(staged: DataFrame) -> DataFrame:
        folder_cols = table.folder_columns(staged)
        row_counts = staged.groupBy(folder_cols).agg(F.count("*").alias("row_count"))
        # Safe to broadcast: one row per rewritten folder, and `folders_of` has checked their count.
        shard_counts = F.broadcast(
            row_counts.select(*folder_cols, shard_count.alias("_shards"))
        )
        # Salting by file position also spreads duplicate rows and is stable across task retries.
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        salted = join_lookup(
            staged.withColumn("_place", salt), shard_counts, folder_cols
        )
        return salted.repartition(*folder_cols, F.pmod("_place", "_shards")).drop(
            "_place", "_shards"
        )

    has_excess_files = F.col("file_count") >= files_needed + shard_count
    has_oversized_file = F.col("largest_file_rows") > max_file_rows
    sharded_table = replace(
        table, max_file_rows=max_file_rows, layout=repartition_by_shard
    )
    with pack_small_files(table.spark):
        folders = set(
            table.folders_of(
                compute_file_statistics(table).filter(
                    has_excess_files | has_oversized_file
                )
            )
        )
        table_df = table.read_with_buckets()
        if changing is not None and BUCKET in table_df.columns:
            rebucketed = _reassign_partitions(
                table, table_df.withColumn("_former", F.col(BUCKET)), changing
            )
            affected_buckets = F.explode(F.array("_former", BUCKET)).alias(BUCKET)
            moved_rows = rebucketed.filter(F.col("_former") != F.col(BUCKET))
            folders.update(
                table.folders_of(
                    moved_rows.select(table.partition_column, affected_buckets)
                )
            )
            rewrite_df = _reassign_partitions(
                table, table.read_folders(folders), changing
            )
        else:
            rewrite_df = table.read_folders(folders)
        sharded_table.replace_folders(rewrite_df, folders)


def _reassign_partitions(table: Table, df: DataFrame, changing: DataFrame) -> DataFrame:
    flagged = mark_candidates(df.drop(BUCKET), changing, "_changing")
    return table.locate(flagged, F.col("_changing")).drop("_changing")
