"""Streaming jobs that incrementally update the Bronze, Silver and Gold tables.

The streams write through `Table`, so existing rows are preserved, and batch jobs can compact or
merge into a table while the streams are paused.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lauter.functions.digest import row_digest
from lauter.operators.cleaning import (
    add_partition_column,
    clean_values,
    drop_duplicate_keys,
    select_rename,
)
from lauter.operators.counting import to_gold
from lauter.plans.changes import get_latest_changes, get_latest_per_id
from lauter.plans.declared import coerce_records, unreadable_files
from lauter.plans.gold import gold_table
from lauter.plans.silver import silver_table
from lauter.presets import LISTING_ID, LISTINGS, RAW_LISTING_SCHEMA
from lauter.sources.tables import Table
from lauter.spec import TableSpec
from lauter.streaming.running import for_each_update, stream_id
from lauter.workspace import ScratchDir


def append_to_bronze(
    files: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    schema: StructType = RAW_LISTING_SCHEMA,
) -> DataStreamWriter:
    """Append records from new Landing files to Bronze, and quarantine unreadable files.

    Both tables track the stream's last committed batch, so every file is loaded exactly once.
    """
    spark = files.sparkSession
    bronze = Table(spark, bronze_path)
    quarantine = Table(spark, quarantine_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(unreadable_files(batch_df), stream_id(batch_df), batch_id)
        bronze.append(coerce_records(batch_df, schema), stream_id(batch_df), batch_id)

    return files.writeStream.foreachBatch(process_batch)


def append_to_silver(
    bronze: DataFrame,
    silver_path: str,
    spec: TableSpec = LISTINGS,
    files_per_folder: int = 32,
) -> DataStreamWriter:
    """Deduplicate raw rows, clean them as in the batch job, and append them to Silver.

    Spark's state store holds a digest of each row, and Silver tracks the stream's last committed
    batch. Each micro-batch adds at most `files_per_folder` files to a partition directory.
    """
    spark = bronze.sparkSession
    mapped_df = select_rename(bronze, spec.columns)
    deduped_df = drop_duplicate_keys(
        mapped_df.withColumn("_digest", row_digest(mapped_df.schema)), "_digest"
    )
    cleaned_df = add_partition_column(
        clean_values(deduped_df.drop("_digest"), spec), spec
    )
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > files_per_folder:
        file_bucket = F.pmod(F.hash(*cleaned_df.columns), files_per_folder)
        cleaned_df = cleaned_df.repartition(spec.partition_column, file_bucket)
    silver = replace(silver_table(spark, silver_path, spec), layout=lambda df: df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not silver.append(batch_df, stream_id(batch_df), batch_id):
            # Force evaluation: the state store is updated only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return cleaned_df.writeStream.foreachBatch(process_batch)


def maintain_gold(
    silver: DataFrame, gold_path: str, spec: TableSpec = LISTINGS
) -> DataStreamWriter:
    """Maintain running counts of all Silver rows in Gold.

    Each micro-batch upserts the new totals of the affected groups rather than increments, so
    replaying it is idempotent.
    """
    gold = gold_table(silver.sparkSession, gold_path, spec)
    return for_each_update(
        to_gold(silver, spec),
        lambda totals_df: gold.merge(totals_df.drop(spec.count_name), totals_df),
    )


def maintain_current_rows(
    updates: DataFrame,
    path: str,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
    batches_per_sweep: int = 100,
) -> DataStreamWriter:
    """Maintain the latest cleaned row per id from late, duplicate and out-of-order changes.

    Each micro-batch only appends its latest changes, so write cost scales with the batch size, and
    `read_current_rows` merges them on read. Every `batches_per_sweep` batches, compaction drops
    superseded versions. Tombstones are retained, so an older change can never restore a deleted row.
    """
    spark = updates.sparkSession
    changes_table = silver_table(spark, path, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark, "batch") as scratch:
            latest_df = scratch.keep(get_latest_changes(batch_df, spec, key))
            changes_table.append(latest_df, stream_id(batch_df), batch_id)
        if (batch_id + 1) % batches_per_sweep == 0:
            stored_df = changes_table.read()
            changes_table.replace_partitions(
                get_latest_per_id(stored_df, key),
                changes_table.partition_values(stored_df),
            )

    return updates.writeStream.foreachBatch(process_batch)


def read_current_rows(
    spark: SparkSession, path: str, spec: TableSpec = LISTINGS, key: str = LISTING_ID
) -> DataFrame:
    """Return the latest row per id from a `maintain_current_rows` table, excluding deleted ids."""
    latest_df = get_latest_per_id(silver_table(spark, path, spec).read(), key)
    return latest_df.filter(~F.col("is_deleted")).drop("is_deleted")
