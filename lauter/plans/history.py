"""History that the daily overwrite discards: SCD Type 2 listings and per-snapshot counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.cleaning import to_silver
from lauter.operators.counting import count_by
from lauter.operators.versions import (
    SNAPSHOT_DATE_COLUMN,
    build_calendar,
    clean_keyed_rows,
    collect_snapshot_dates,
    compute_version_intervals,
)
from lauter.presets import LISTING_ID, LISTINGS
from lauter.sources.tables import Table
from lauter.spec import TableSpec


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table, partitioned by `valid_to` so merges skip older closed versions."""
    return Table(spark, path, "valid_to")


def build_history(
    snapshots: DataFrame,
    history_path: str,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
) -> Table:
    """Overwrite the history table with one row per version and contiguous validity interval.

    `valid_from` is the interval's first snapshot date. `valid_to` is the first snapshot date after
    the interval, or null if the version is still current.
    """
    versions = compute_version_intervals(
        clean_keyed_rows(snapshots, spec, key), build_calendar(snapshots)
    )
    intervals = F.inline(F.arrays_zip("starts", "ends")).alias("valid_from", "valid_to")
    history = history_table(snapshots.sparkSession, history_path)
    history.overwrite(
        _with_is_current(versions.select(*spec.silver_columns, intervals))
    )
    return history


def merge_snapshot(
    snapshot: DataFrame,
    day: dt.date,
    history_path: str,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
) -> Table:
    """Merge one day's raw snapshot into the history table, which must have no later changes.

    Any previous merge for the same day is reverted first, so reruns are idempotent and a corrected
    snapshot replaces a faulty one.
    """
    history = history_table(snapshot.sparkSession, history_path)
    history.recover()
    dated_snapshot = snapshot.withColumn(SNAPSHOT_DATE_COLUMN, F.lit(day))
    if not history.exists():
        return build_history(dated_snapshot, history_path, spec, key)
    is_later_change = (F.col("valid_to") > day) | (
        F.col("valid_to").isNull() & (F.col("valid_from") > day)
    )
    if not history.read().filter(is_later_change).isEmpty():
        raise ValueError(f"{history_path} already holds changes after {day}")

    columns = spec.silver_columns
    open_versions = history.read_partitions([None, day]).filter(
        F.col("valid_from") < day
    )
    combined = open_versions.select(
        *columns, "valid_from", F.lit(False).alias("today")
    ).union(
        clean_keyed_rows(dated_snapshot, spec, key).select(
            *columns, SNAPSHOT_DATE_COLUMN, F.lit(True)
        )
    )
    intervals = combined.groupBy(*columns).agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~F.bool_or("today"), F.lit(day)).alias("valid_to"),
    )
    history.replace_partitions(_with_is_current(intervals), [None, day])
    return history


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Return the versions valid on `day`, pruning partitions of versions closed by then."""
    return history.filter(_is_valid_after(day) & (F.col("valid_from") <= day))


def as_of_days(history: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Return one row per version and `as_of_date` in `days` on which the version was valid.

    Scans the history once, pruning partitions of versions closed by the earliest date.
    """
    days = sorted(set(days))
    valid_dates = F.filter(
        F.lit(days).cast("array<date>"),
        lambda day: _is_valid_after(day) & (F.col("valid_from") <= day),
    )
    candidates = history.filter(_is_valid_after(min(days, default=dt.date.max)))
    return candidates.select(F.explode(valid_dates).alias("as_of_date"), "*")


def backfill_gold(
    snapshots: DataFrame,
    path: str,
    spec: TableSpec = LISTINGS,
    days: Iterable[dt.date] | None = None,
) -> Table:
    """Backfill the Gold counts in a single pass, partitioned by snapshot date.

    Only the partitions for `days` are overwritten. The default is the dates missing from the
    table, so a rerun resumes an interrupted backfill.
    """
    daily_gold = Table(
        snapshots.sparkSession, path, SNAPSHOT_DATE_COLUMN, sort_keys=spec.group_keys
    )
    daily_gold.recover()
    silver = to_silver(snapshots, spec, keep=[SNAPSHOT_DATE_COLUMN])
    counts = count_by(silver, [SNAPSHOT_DATE_COLUMN, *spec.group_keys], spec.count_name)
    if days is not None:
        daily_gold.replace_partitions(counts, days)
    else:
        existing_dates = (
            collect_snapshot_dates(daily_gold.read()) if daily_gold.exists() else []
        )
        daily_gold.overwrite_partitions(
            counts.filter(~F.col(SNAPSHOT_DATE_COLUMN).isin(existing_dates))
        )
    return daily_gold


def _is_valid_after(day: dt.date | Column) -> Column:
    return F.col("valid_to").isNull() | (F.col("valid_to") > day)


def _with_is_current(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("is_current", F.col("valid_to").isNull())
