"""Row versioning across daily snapshots.

The calendar is the set of dates that have a snapshot, so a missing snapshot does not interrupt a
version's interval. Every collected list or set has at most one entry per calendar date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.operators.cleaning import clean_values, select_rename
from lauter.spec import TableSpec

SNAPSHOT_DATE_COLUMN = "snapshot_date"


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[dt.date]:
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def collect_snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Return the distinct snapshot dates in ascending order."""
    return collect_distinct_dates(snapshots, SNAPSHOT_DATE_COLUMN)


def build_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its `previous_date` and `next_date`, with a broadcast hint.

    The result is only about a megabyte for a century of daily snapshots.
    """
    dates = (
        snapshots.select(SNAPSHOT_DATE_COLUMN)
        .distinct()
        .agg(F.sort_array(F.collect_list(SNAPSHOT_DATE_COLUMN)).alias("days"))
    )
    calendar = dates.select(
        "days", F.posexplode("days").alias("index", SNAPSHOT_DATE_COLUMN)
    ).select(
        SNAPSHOT_DATE_COLUMN,
        F.get("days", F.col("index") - 1).alias("previous_date"),
        F.get("days", F.col("index") + 1).alias("next_date"),
    )
    return F.broadcast(calendar)


def clean_keyed_rows(snapshots: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Drop rows with a null or empty key and clean the rest, keeping the snapshot date."""
    renamed = select_rename(
        snapshots, {**spec.columns, SNAPSHOT_DATE_COLUMN: SNAPSHOT_DATE_COLUMN}
    )
    return clean_values(renamed.filter(F.col(key).cast("string") != ""), spec)


def compute_version_intervals(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each distinct row with its snapshot dates (`seen`) and their successors (`seen_before`).

    `starts` and `ends` list, in order, the first date and exclusive end of each contiguous interval.
    """
    versions = (
        df.join(calendar, SNAPSHOT_DATE_COLUMN)
        .groupBy(*df.drop(SNAPSHOT_DATE_COLUMN).columns)
        .agg(
            F.collect_set(SNAPSHOT_DATE_COLUMN).alias("seen"),
            F.collect_set("next_date").alias("seen_before"),
        )
    )
    return versions.withColumns(
        {
            "starts": F.sort_array(F.array_except("seen", "seen_before")),
            "ends": F.sort_array(F.array_except("seen_before", "seen")),
        }
    )
