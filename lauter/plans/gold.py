"""Gold layer: sorted row counts aggregated from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.counting import count_by, to_gold
from lauter.operators.ordering import with_row_numbers
from lauter.plans.silver import silver_table
from lauter.presets import LISTINGS
from lauter.sources.filesystem import require_disjoint_paths
from lauter.sources.tables import Table
from lauter.spec import TableSpec


def gold_table(spark: SparkSession, path: str, spec: TableSpec = LISTINGS) -> Table:
    return Table(spark, path, spec.partition_column, sort_keys=spec.group_keys)


def build_gold(
    spark: SparkSession, silver_path: str, gold_path: str, spec: TableSpec = LISTINGS
) -> Table:
    """Overwrite Gold with counts aggregated from Silver, reading only the group key columns."""
    require_disjoint_paths(spark, silver_path, gold_path)
    gold = gold_table(spark, gold_path, spec)
    gold.overwrite(to_gold(silver_table(spark, silver_path, spec).read(), spec))
    return gold


def export_numbered_counts(
    silver: DataFrame, path: str, spec: TableSpec = LISTINGS
) -> Table:
    """Write the counts with a sequential `line_no`, to files whose names sort in the same order."""
    counts = count_by(silver, spec.group_keys, spec.count_name)
    numbered = with_row_numbers(counts, spec.group_keys, "line_no")
    export_table = Table(silver.sparkSession, path)
    export_table.overwrite(numbered.select("line_no", *counts.columns))
    return export_table
