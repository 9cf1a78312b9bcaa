"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the `mark_candidates` bitmap (16 MB in total).
_BITMAP_WORDS = 2**21


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per key, using null-safe equality.

    No broadcast is forced: Spark broadcasts `lookup` if it is small enough, and otherwise splits
    skewed partitions. Skew handling only applies when the join has its own shuffles, which is not
    the case for a plain join next to an aggregation on the same keys. Null-safe keys are hashed
    differently from plain ones, so this join never shares a shuffle with an aggregation.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def mark_candidates(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Flag every row that matches one of `keys` as strings, allowing some false positives.

    The keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so `df` is never
    shuffled. The false positive rate is under 1% per million keys.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys.columns))
    word = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    return joined.withColumn(flag_column, F.getbit("_bits", bit).eqNullSafe(1)).drop(
        "_word", "_bits"
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`. For string keys, most non-matches are pruned before the shuffle."""
    if {dtype for _, dtype in keys.dtypes + df.select(keys.columns).dtypes} == {
        "string"
    }:
        df = (
            mark_candidates(df, keys, "_candidate")
            .filter("_candidate")
            .drop("_candidate")
        )
    return join_lookup(df, keys, keys.columns, "left_semi")
