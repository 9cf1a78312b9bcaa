"""Distributed sorting and operators that need a global order, without a single-partition shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.workspace import checkpoint

# `monotonically_increasing_id` stores a row counter in these low bits and the partition ID above.
_ROW_COUNTER_BITS = 33


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort ascending by `keys`, with nulls first and strings in code point order.

    Ties are broken by source partition ID, which spreads a hot key across many tasks.
    """
    return df.orderBy(*keys, F.spark_partition_id())


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Return up to `n` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    This holds for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort `df` and add consecutive row numbers starting at 1. The result stays sorted.

    Each range partition numbers its own rows, offset by the row counts of the preceding
    partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        sort_rows(df, order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_COUNTER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_COUNTER_BITS - 1)
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count (`group_rows`) and exact lower median of each of `columns` per group.

    Spark's built-in exact percentiles buffer all values of a group in one task. This instead uses
    one range sort to spread a large group across tasks and selects the median by row number. The
    columns must have the same type and contain no nulls.
    """
    values = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    # Sort by a hash first to avoid most string comparisons.
    hashed = values.withColumn("_hash", F.xxhash64(*keys, "_column"))
    numbered = with_row_numbers(hashed, ["_hash", *keys, "_column", "_value"], "_place")
    group_size = F.count("*")
    median_positions = numbered.groupBy(*keys, "_column").agg(
        (F.min("_place") + F.shiftright(group_size - 1, 1)).alias("_place"),
        group_size.alias("group_rows"),
    )
    medians = numbered.join(median_positions.select("_place", "group_rows"), "_place")
    return medians.groupBy(*keys, "group_rows").agg(
        *(
            F.max(F.when(F.col("_column") == index, F.col("_value"))).alias(name)
            for index, name in enumerate(columns)
        )
    )
