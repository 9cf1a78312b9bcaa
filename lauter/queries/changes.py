"""Incremental updates to the Silver and Gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.time import is_on_utc_date, utc_date
from lauter.operators.counting import count_by, to_gold
from lauter.operators.versions import (
    SNAPSHOT_DATE_COLUMN,
    collect_distinct_dates,
    collect_snapshot_dates,
)
from lauter.plans.changes import apply_changes, update_gold, upsert_silver
from lauter.plans.compaction import compact
from lauter.plans.gold import build_gold, gold_table
from lauter.plans.silver import publish_silver, reload_partitions
from lauter.presets import LISTING_ID, LISTINGS, RAW_LISTING_SCHEMA
from lauter.queries import sql
from lauter.queries.inputs import (
    input_path,
    read_input,
    write_silver_listings,
    stream_input,
)
from lauter.reports.updates import update_lateness
from lauter.sources.tables import Buckets, Table
from lauter.streaming.layers import append_to_silver
from lauter.streaming.running import run_available_now
from lauter.workspace import checkpoint, new_folder

_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS, _MAX_BUCKETS = 4, 1024
_SIZES_SCHEMA = "batch_date date, country string, brewery_type string, silver_rows bigint, gold_rows bigint"

_MERGED_SILVER = f"""
    {sql.LATEST_CHANGES},
    merged AS (
        SELECT * FROM silver_listings ANTI JOIN winners USING (id_brewery)
        UNION ALL SELECT {sql.SILVER_COLUMNS} FROM winners WHERE NOT is_deleted)"""

MERGED_SILVER_SQL = f"WITH {_MERGED_SILVER} SELECT *, {sql.COUNTRY_VALUE} FROM merged"


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then merge listing inserts, updates and deletes into it."""
    silver = _write_bucketed_silver(spark, data_dir, new_folder(spark, "upsert"))
    return upsert_silver(
        read_input(spark, data_dir, "listing_updates"), silver.path
    ).read()


UPDATED_COUNTS_SQL = f"""
    WITH {_MERGED_SILVER}
    SELECT {sql.GOLD_KEYS}, count(*) FILTER (NOT is_after) AS previous_total,
           count(*) FILTER (is_after) AS total_breweries
    FROM (SELECT *, false AS is_after FROM silver_listings UNION ALL SELECT *, true FROM merged)
    GROUP BY {sql.GOLD_KEYS}"""


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, apply the listing changes and return each group's count before and after."""
    silver = read_input(spark, data_dir, "silver_listings")
    gold = gold_table(spark, new_folder(spark, "gold"))
    gold.overwrite(to_gold(silver, LISTINGS))
    keys = list(LISTINGS.group_keys)
    count_column = LISTINGS.count_name
    counts_before = checkpoint(
        gold.read().select(*keys, F.col(count_column).alias("previous_total"))
    )
    updates = read_input(spark, data_dir, "listing_updates")
    update_gold(
        updates, input_path(data_dir, "silver_listings"), gold.path, "listing_updates"
    )
    return counts_before.join(
        gold.read().select(*keys, count_column), keys, "full"
    ).fillna(0)


_BATCH_DATE = "CAST(make_timestamp(epoch_us(logged_at)) AS DATE)"
DAILY_TABLE_SIZES_SQL = f"""
    WITH batches AS (SELECT DISTINCT {_BATCH_DATE} AS batch_date FROM listing_updates),
    loaded AS (SELECT * FROM silver_listings UNION ALL {sql.silver_query("bronze_listings")}),
    winners AS (
        SELECT batch_date, {sql.CLEANED_COLUMNS}, is_deleted
        FROM listing_updates JOIN batches ON {_BATCH_DATE} <= batch_date WHERE id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY batch_date, id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1),
    stored AS (
        SELECT * FROM (FROM batches, loaded) ANTI JOIN winners USING (batch_date, id_brewery)
        UNION ALL BY NAME SELECT * EXCLUDE (is_deleted) FROM winners WHERE NOT is_deleted)
    SELECT batch_date, country, brewery_type, count(*) AS silver_rows,
           count(DISTINCT (state_province, city)) AS gold_rows
    FROM stored GROUP BY ALL"""


def silver_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, stream into, compact and merge into Silver; return daily Silver and Gold row counts."""
    root = new_folder(spark, "upkeep")
    silver = _write_bucketed_silver(spark, data_dir, f"{root}/silver")
    bronze_stream = stream_input(spark, data_dir, "bronze_listings", RAW_LISTING_SCHEMA)
    run_available_now(
        append_to_silver(bronze_stream, silver.path), f"{root}/checkpoint"
    )
    updates = read_input(spark, data_dir, "listing_updates")
    keys = ["country", "brewery_type"]
    pending_ids = updates.filter(F.col("id") != "").select(
        F.col("id").alias(LISTING_ID)
    )
    compact(silver, _ROWS_PER_BUCKET, changing=pending_ids)
    gold = build_gold(spark, silver.path, f"{root}/gold")
    metrics = Table(spark, f"{root}/figures")

    for day in collect_distinct_dates(updates, utc_date("logged_at")):
        batch = updates.filter(is_on_utc_date("logged_at", day))
        apply_changes(batch, silver.path, gold.path, str(day))
        row_counts = count_by(silver.read(), keys, "silver_rows").join(
            count_by(gold.read(), keys, "gold_rows"), keys, "full"
        )
        metrics.append(row_counts.select(F.lit(day).alias("batch_date"), "*"))
    return (
        metrics.read() if metrics.exists() else spark.createDataFrame([], _SIZES_SCHEMA)
    )


UPDATE_LATENESS_SQL = """
    SELECT CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS logged_date,
           count(DISTINCT update_id) AS changes, count(*) - changes AS extra_deliveries,
           count(DISTINCT update_id) FILTER (delay IS NULL) AS undated,
           count(DISTINCT update_id) FILTER (delay > 300) AS over_5_minutes,
           count(DISTINCT update_id) FILTER (delay > 3600) AS over_an_hour,
           count(DISTINCT update_id) FILTER (delay > 86400) AS over_a_day,
           max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(logged_at) - epoch_us(changed_at)) / 1e6 AS delay
          FROM listing_updates)
    GROUP BY 1"""


def update_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and duplicate listing updates per day."""
    return update_lateness(read_input(spark, data_dir, "listing_updates"))


_DATED_SILVER = sql.silver_query("listing_snapshots", "snapshot_date,")
OVERWRITE_COUNTS_SQL = f"""
    WITH {sql.CALENDAR}
    SELECT country, count(next_date) AS rows_before, count(*) - count(next_date) AS rows_after
    FROM ({_DATED_SILVER}) JOIN calendar USING (snapshot_date)
    WHERE day_no >= (SELECT max(day_no) - 1 FROM calendar) GROUP BY country"""


def silver_snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the last two snapshots in order and return row counts per country after each."""
    snapshots = read_input(spark, data_dir, "listing_snapshots")
    path = new_folder(spark, "silver")
    days = collect_snapshot_dates(snapshots)
    previous_silver = publish_silver(_filter_by_dates(snapshots, days[-2:-1]), path)
    counts_before = checkpoint(
        count_by(previous_silver.read(), ["country"], "rows_before")
    )
    latest_silver = publish_silver(_filter_by_dates(snapshots, days[-1:]), path)
    counts_after = count_by(latest_silver.read(), ["country"], "rows_after")
    return counts_before.join(counts_after, "country", "full").fillna(0)


RELOADED_COUNTRIES = ("Teshmark", "North Quillary", "")
RELOADED_SILVER_SQL = f"""
    WITH {sql.CALENDAR}
    SELECT {sql.SILVER_COLUMNS}, {sql.COUNTRY_VALUE}, snapshot_date
    FROM ({_DATED_SILVER}) JOIN calendar USING (snapshot_date)
    WHERE CASE WHEN country IN {RELOADED_COUNTRIES} THEN next_date ELSE previous_date END IS NULL"""


def silver_country_reload(
    spark: SparkSession, data_dir: str, countries: tuple[str, ...] = RELOADED_COUNTRIES
) -> DataFrame:
    """Write Silver from the first snapshot, then reload `countries` from the latest one."""
    snapshots = read_input(spark, data_dir, "listing_snapshots")
    path = new_folder(spark, "silver")
    days = collect_snapshot_dates(snapshots)
    publish_silver(
        _filter_by_dates(snapshots, days[:1]), path, keep=[SNAPSHOT_DATE_COLUMN]
    )
    silver = reload_partitions(
        _filter_by_dates(snapshots, days[-1:]),
        path,
        countries,
        keep=[SNAPSHOT_DATE_COLUMN],
    )
    return silver.read().select(
        *LISTINGS.silver_columns, LISTINGS.partition_column, SNAPSHOT_DATE_COLUMN
    )


def _write_bucketed_silver(spark: SparkSession, data_dir: str, path: str) -> Table:
    """Write Silver bucketed by ID, so a change rewrites only part of its country partition."""
    target_buckets = (
        read_input(spark, data_dir, "silver_listings").count() // _ROWS_PER_BUCKET
    )
    buckets = Buckets(LISTING_ID, min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS))
    return write_silver_listings(spark, data_dir, path, buckets)


def _filter_by_dates(snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    return snapshots.filter(F.col(SNAPSHOT_DATE_COLUMN).isin(days))
