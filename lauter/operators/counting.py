"""Grouped counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.text import field
from lauter.operators.cleaning import add_partition_column
from lauter.spec import TableSpec


def count_by(df: DataFrame, keys: Iterable[str], count_column: str) -> DataFrame:
    """Count rows per group. Only partial counts are shuffled, so skewed keys are safe."""
    return df.groupBy(*map(field, keys)).agg(F.count("*").alias(count_column))


def to_gold(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Count Silver rows by the group keys, including duplicates."""
    return add_partition_column(
        count_by(silver, spec.group_keys, spec.count_name), spec
    )


def value_with_max_weight(value: str, weight: str) -> Column:
    """Aggregate to the `value` with the highest `weight`, breaking ties by the smallest value."""
    return F.min(F.struct((-F.col(weight)).alias("rank"), F.col(value).alias("value")))[
        "value"
    ]
