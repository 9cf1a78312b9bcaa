"""Silver: cleaned records, partitioned by a single column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.cleaning import align_fields, to_silver
from lauter.presets import LISTINGS
from lauter.sources.filesystem import require_disjoint_paths
from lauter.sources.tables import Buckets, Table
from lauter.spec import TableSpec


def silver_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec = LISTINGS,
    buckets: Buckets | None = None,
) -> Table:
    """Return the Silver table. For a merge target, set `buckets` on its ID at the first write."""
    return Table(spark, path, spec.partition_column, buckets=buckets)


def build_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, spec: TableSpec = LISTINGS
) -> Table:
    """Overwrite Silver with the cleaned Bronze table.

    Fails before writing if a mapped column is missing, unless `spec` marks it as optional.
    """
    require_disjoint_paths(spark, bronze_path, silver_path)
    raw_df = align_fields(Table(spark, bronze_path).read(), spec, spec.optional_fields)
    return publish_silver(raw_df, silver_path, spec)


def publish_silver(
    raw_df: DataFrame,
    silver_path: str,
    spec: TableSpec = LISTINGS,
    keep: Iterable[str] = (),
) -> Table:
    """Overwrite Silver with a cleaned snapshot, removing stale rows and partitions."""
    silver = silver_table(raw_df.sparkSession, silver_path, spec)
    silver.overwrite(to_silver(raw_df, spec, keep))
    return silver


def reload_partitions(
    raw_df: DataFrame,
    silver_path: str,
    partition_values: Iterable[str],
    spec: TableSpec = LISTINGS,
    keep: Iterable[str] = (),
) -> Table:
    """Overwrite the selected Silver partitions with their rows from a newer snapshot.

    `partition_values` are cleaned values, with '' for the blank partition. A selected partition
    with no rows in the snapshot is emptied. Files in all other partitions are left untouched.
    """
    silver = silver_table(raw_df.sparkSession, silver_path, spec)
    silver.recover()
    silver.replace_partitions(to_silver(raw_df, spec, keep), partition_values)
    return silver
