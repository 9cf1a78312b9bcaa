"""Change tracking and history queries over listing snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.versions import SNAPSHOT_DATE_COLUMN, collect_snapshot_dates
from lauter.plans.history import (
    as_of_days,
    backfill_gold,
    build_history,
    merge_snapshot,
)
from lauter.presets import LISTING_FIELDS, LISTING_ID, LISTINGS
from lauter.queries import sql
from lauter.queries.inputs import read_input
from lauter.reports.snapshots import country_volumes, daily_changes, type_changes
from lauter.workspace import new_folder

_DAILY_VERSIONS = f"""
    {sql.CALENDAR},
    versions AS (
        SELECT * FROM (
            SELECT DISTINCT snapshot_date, {sql.CLEANED_COLUMNS}
            FROM listing_snapshots WHERE id <> ''
        ) JOIN calendar USING (snapshot_date))"""

_NON_KEY_FIELDS = LISTING_FIELDS[1:]
_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}" for name in _NON_KEY_FIELDS
)
_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN now.{name} <> old.{name} THEN '{name}' END" for name in _NON_KEY_FIELDS
)
DAILY_CHANGES_SQL = f"""
    WITH {_DAILY_VERSIONS},
    sets AS (
        SELECT snapshot_date, next_date, id_brewery AS id,
               list_sort(list(({sql.SILVER_COLUMNS}))) AS whole, {_VALUE_SETS}
        FROM versions GROUP BY 1, 2, 3)
    SELECT calendar.snapshot_date, coalesce(now.id, old.id) AS id, previous_date,
           CASE WHEN old.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
    FROM sets now FULL JOIN sets old ON now.id = old.id AND now.snapshot_date = old.next_date
    JOIN calendar ON calendar.snapshot_date = coalesce(now.snapshot_date, old.next_date)
    WHERE previous_date IS NOT NULL AND now.whole IS DISTINCT FROM old.whole"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed between consecutive snapshots."""
    changes = daily_changes(read_input(spark, data_dir, "listing_snapshots"))
    return changes.withColumnRenamed(LISTING_ID, "id")


LISTING_HISTORY_SQL = f"""
    WITH {_DAILY_VERSIONS}
    SELECT {sql.SILVER_COLUMNS}, min(snapshot_date) AS valid_from,
           arg_max_null(next_date, day_no) AS valid_to, valid_to IS NULL AS is_current
    FROM (SELECT *, day_no - row_number() OVER (
                        PARTITION BY {sql.SILVER_COLUMNS} ORDER BY day_no) AS run FROM versions)
    GROUP BY {sql.SILVER_COLUMNS}, run"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 listing history from earlier snapshots, then merge in the latest."""
    snapshots = read_input(spark, data_dir, "listing_snapshots")
    path = new_folder(spark, "history")
    latest = max(collect_snapshot_dates(snapshots), default=dt.date.max)
    build_history(snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN) < latest), path)
    history = merge_snapshot(
        snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN) == latest), latest, path
    )
    return history.read().select(
        *LISTINGS.silver_columns, "valid_from", "valid_to", "is_current"
    )


REPORTED_DAYS = ("2025-02-23", "2025-02-27", "2025-03-02", "2025-03-31")
VALID_LISTINGS_SQL = f"""
    SELECT * EXCLUDE (is_current)
    FROM (SELECT CAST(unnest({list(REPORTED_DAYS)}) AS DATE) AS as_of_date)
    JOIN ({LISTING_HISTORY_SQL})
      ON valid_from <= as_of_date AND (valid_to IS NULL OR valid_to > as_of_date)"""


def listings_as_of(
    spark: SparkSession, data_dir: str, days: tuple[str, ...] = REPORTED_DAYS
) -> DataFrame:
    """Query the history table for the listing versions valid on each date in `days`."""
    snapshots = read_input(spark, data_dir, "listing_snapshots")
    path = new_folder(spark, "history")
    history = build_history(snapshots, path).read()
    versions = history.select(*LISTINGS.silver_columns, "valid_from", "valid_to")
    return as_of_days(versions, map(dt.date.fromisoformat, days))


DATED_COUNTS_SQL = f"""
    SELECT snapshot_date, {sql.GOLD_KEYS}, count(*) AS total_breweries
    FROM ({sql.silver_query("listing_snapshots", "snapshot_date,")}) GROUP BY ALL"""


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold counts for every retained snapshot, partitioned by date."""
    snapshots = read_input(spark, data_dir, "listing_snapshots")
    daily_counts = backfill_gold(snapshots, new_folder(spark, "dated-gold")).read()
    return daily_counts.select(
        SNAPSHOT_DATE_COLUMN, *LISTINGS.group_keys, LISTINGS.count_name
    )


COUNTRY_VOLUMES_SQL = f"""
    WITH {sql.CALENDAR}
    SELECT c.snapshot_date, {sql.tidied("s.country")} AS country,
           count(DISTINCT id) FILTER (id <> '' AND s.snapshot_date = c.snapshot_date) AS listings,
           count(DISTINCT id) FILTER (id <> '' AND s.snapshot_date = c.previous_date)
               AS previous_listings,
           previous_listings >= 5 AND 2 * listings < previous_listings AS alert
    FROM calendar c JOIN listing_snapshots s
      ON s.snapshot_date BETWEEN c.previous_date AND c.snapshot_date
    GROUP BY 1, 2"""


def snapshot_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing counts by country across consecutive snapshots and flag drops over 50%."""
    return country_volumes(read_input(spark, data_dir, "listing_snapshots"))


TYPE_CHANGES_SQL = """
    WITH daily AS (
        SELECT id, snapshot_date, min(lower(trim(brewery_type, ' '))) AS to_type
        FROM listing_snapshots WHERE id <> '' AND trim(brewery_type, ' ') <> '' GROUP BY 1, 2)
    SELECT snapshot_date, from_type, to_type, count(*) AS breweries
    FROM (SELECT *, lag(to_type) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
          FROM daily)
    WHERE from_type <> to_type GROUP BY ALL"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from one brewery type to another by snapshot date."""
    return type_changes(read_input(spark, data_dir, "listing_snapshots"))
