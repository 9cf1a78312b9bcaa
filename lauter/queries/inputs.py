"""Helpers for input tables, each stored as `NAME.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.operators.cleaning import add_partition_column
from lauter.plans.silver import silver_table
from lauter.presets import LISTINGS
from lauter.sources import filesystem
from lauter.sources.tables import Buckets, Table
from lauter.streaming.running import parquet_stream


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning it if it has fewer partitions than cores.

    JSON compresses so well that a single input split can take minutes to parse. Large tables
    already have enough splits and are not shuffled.
    """
    documents = read_input(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if documents.rdd.getNumPartitions() < cores
        else documents
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    if not filesystem.exists(spark, input_path(data_dir, name)):
        raise FileNotFoundError(input_path(data_dir, name))
    # File streams require a directory or a glob. A glob matches either a file or a directory.
    return parquet_stream(spark, input_path(data_dir, f"{{{name}}}"), schema)


def write_silver_listings(
    spark: SparkSession, data_dir: str, path: str, buckets: Buckets | None = None
) -> Table:
    """Write `silver_listings` partitioned by country, matching the Silver job's output layout."""
    silver = silver_table(spark, path, buckets=buckets)
    silver.overwrite(
        add_partition_column(read_input(spark, data_dir, "silver_listings"), LISTINGS)
    )
    return silver
