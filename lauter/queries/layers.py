"""Jobs for the individual layers and the end-to-end refresh."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import FailedFeedsError, NoRecordsError
from lauter.operators.cleaning import align_fields, to_silver
from lauter.operators.counting import count_by, to_gold
from lauter.operators.ordering import preview
from lauter.operators.versions import collect_distinct_dates
from lauter.plans.feed_lake import FeedLake
from lauter.plans.gold import build_gold, export_numbered_counts
from lauter.plans.landing import land_feeds, read_landing
from lauter.plans.refresh import Lake, LoggedPages, Records, Source
from lauter.plans.silver import build_silver
from lauter.presets import EVENTS, LISTING_FIELDS, LISTINGS
from lauter.queries import sql
from lauter.queries.inputs import (
    input_path,
    read_documents,
    read_input,
    write_silver_listings,
)
from lauter.sources.json_files import read_json_lines, write_json_lines
from lauter.sources.object_store import ObjectStore
from lauter.sources.tables import Table
from lauter.workspace import new_folder

log = logging.getLogger(__name__)

BREWERIES_BY_LOCATION_SQL = sql.gold_query(f"({sql.silver_query('bronze_listings')})")


def breweries_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by location and type directly from Bronze, without writing any tables."""
    silver = to_silver(read_input(spark, data_dir, "bronze_listings"), LISTINGS)
    return to_gold(silver, LISTINGS).orderBy(*LISTINGS.group_keys)


LANDED_RECORDS_SQL = f"""
    WITH {sql.CRAWLS}
    SELECT feed_id, run_date, page, record_no, record ->> 'id' AS id,
           CAST(record AS VARCHAR) AS record
    FROM landed_records"""


def landing_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's latest complete crawl to Landing and return the landed records."""
    landing_path = new_folder(spark, "landing")
    land_feeds(read_documents(spark, data_dir, "api_pages"), landing_path)
    record_id = F.from_json("record", "id string")["id"].alias("id")
    return read_landing(spark, landing_path).select(
        "feed_id", "run_date", "page", "record_no", record_id, "record"
    )


SILVER_ROWS_SQL = (
    f"SELECT *, {sql.COUNTRY_VALUE} FROM ({sql.silver_query('bronze_listings')})"
)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze and write it to Silver, partitioned by country."""
    bronze_path = input_path(data_dir, "bronze_listings")
    return build_silver(spark, bronze_path, new_folder(spark, "silver")).read()


GOLD_COUNTS_SQL = sql.gold_query("silver_listings")


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver into Gold counts by location and type, sorted and partitioned by country."""
    root = new_folder(spark, "gold")
    silver = write_silver_listings(spark, data_dir, f"{root}/silver")
    return build_gold(spark, silver.path, f"{root}/gold").read()


GOLD_FROM_PAGES_SQL = f"""
    WITH {sql.CRAWLS}, bronze AS (SELECT {sql.RECORD_COLUMNS} FROM landed_records)
    {sql.gold_query(f"({sql.silver_query('bronze')})")}"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four layers, from the API pages to the Gold counts."""
    lake = Lake(spark, new_folder(spark, "refresh"))
    return refresh_and_read_gold(
        lake, LoggedPages(read_documents(spark, data_dir, "api_pages"))
    )


def refresh_and_read_gold(
    lake: Lake, source: Source, run_id: str | None = None
) -> DataFrame:
    """Refresh a new lake and return Gold, or an empty DataFrame if the feed has no records."""
    try:
        lake.refresh(source, run_id)
    except NoRecordsError as exc:
        log.warning("%s", exc)
        empty_df = align_fields(
            lake.spark.range(0).drop("id"), lake.spec, lake.spec.raw_fields
        )
        return to_gold(to_silver(empty_df, lake.spec), lake.spec)
    return lake.read("gold")


_HAS_ALL_FIELDS = " AND ".join(
    f"bool_or(json_exists(record, '{name}'))" for name in LISTING_FIELDS
)
GUARDED_RUNS_SQL = f"""
    WITH {sql.CRAWLS},
    runs AS (
        SELECT feed_id, run_date,
               min(attempt) FILTER (outcome = 'complete' AND attempt BETWEEN 1 AND 6) AS attempt
        FROM crawls GROUP BY feed_id, run_date),
    records AS (
        SELECT feed_id, run_date, unnest(objects) AS record
        FROM leading_pages JOIN runs USING (feed_id, run_date, attempt)),
    days AS (
        SELECT feed_id, run_date, count(*) AS records, {_HAS_ALL_FIELDS} AS sound,
               count(DISTINCT ({sql.RAW_COLUMNS})) AS listings
        FROM (SELECT *, {sql.RECORD_COLUMNS} FROM records) GROUP BY feed_id, run_date)
    SELECT feed_id, run_date,
           CASE WHEN records IS NULL THEN 'landing'
                WHEN NOT sound THEN 'silver' END AS failed_layer,
           coalesce(last(records IGNORE NULLS) OVER so_far, 0) AS bronze_rows,
           coalesce(last(if(sound, listings, NULL) IGNORE NULLS) OVER so_far, 0) AS gold_total
    FROM runs LEFT JOIN days USING (feed_id, run_date)
    WINDOW so_far AS (PARTITION BY feed_id ORDER BY run_date)"""


def guarded_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each feed for every run date and report its Bronze and Gold totals after each run."""
    responses = read_documents(spark, data_dir, "api_pages")
    lake = FeedLake(spark, new_folder(spark, "feeds"))
    metrics = Table(spark, f"{lake.root}/reports/figures")
    for run_date in collect_distinct_dates(responses, "run_date") or [dt.date.max]:
        try:
            lake.refresh(
                LoggedPages(responses.filter(F.col("run_date") == run_date)), run_date
            )
        except FailedFeedsError as exc:
            log.warning("%s", exc)
        bronze = count_by(lake.table("bronze").read(), ["feed_id"], "bronze_rows")
        gold = lake.table("gold").read().groupBy("feed_id")
        gold = gold.agg(F.sum(LISTINGS.count_name).alias("gold_total"))
        runs = lake.runs(run_date).read().select("feed_id", "run_date", "failed_layer")
        metrics.append(
            runs.join(bronze, "feed_id", "left").join(gold, "feed_id", "left").fillna(0)
        )
    return metrics.read()


EVENT_COUNTS_SQL = f"""
    SELECT kind, user_id, count(*) AS total_events, nullif(kind, '') AS kind_value
    FROM (SELECT {sql.tidied("event_type")} AS kind, user_id
          FROM (SELECT DISTINCT event_id, user_id, event_type, value FROM events))
    GROUP BY kind, user_id"""


def events_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same four layers for an event feed. Only the table specification differs."""
    lake = Lake(spark, new_folder(spark, "events"), EVENTS)
    return refresh_and_read_gold(lake, Records(read_input(spark, data_dir, "events")))


def object_store_layers(
    spark: SparkSession, data_dir: str, store: ObjectStore | None = None
) -> DataFrame:
    """Write Bronze, Silver and Gold to an S3-compatible store and read Gold back.

    If `store` is omitted, use the session's shared directory, which may be on any file system.
    """
    if store:
        store.attach(spark)
    root = (
        store.uri(f"lauter-{uuid.uuid4().hex}") if store else new_folder(spark, "store")
    )
    Table(spark, f"{root}/bronze").overwrite(
        read_input(spark, data_dir, "bronze_listings")
    )
    build_silver(spark, f"{root}/bronze", f"{root}/silver")
    return build_gold(spark, f"{root}/silver", f"{root}/gold").read()


BRONZE_ROWS_SQL = "SELECT * FROM bronze_listings"


def json_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip Bronze through raw JSON, preserving nulls, nested fields and non-ASCII text."""
    bronze = read_input(spark, data_dir, "bronze_listings")
    path = new_folder(spark, "json")
    write_json_lines(bronze, path)
    return read_json_lines(spark, path, bronze.schema)


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary Bronze listings with their values unchanged."""
    return preview(
        read_input(spark, data_dir, "bronze_listings").select(*LISTING_FIELDS)
    )


SCANNED_COUNTRIES = ("Ölvenreich", "Halvor/tennet", "007", "")
SELECTED_COUNTRY_ROWS_SQL = f"""
    SELECT *, {sql.COUNTRY_VALUE} FROM silver_listings WHERE country IN {SCANNED_COUNTRIES}"""


def silver_country_scan(
    spark: SparkSession, data_dir: str, countries: tuple[str, ...] = SCANNED_COUNTRIES
) -> DataFrame:
    """Write Silver partitioned by country, then read only the partitions for `countries`."""
    silver = write_silver_listings(spark, data_dir, new_folder(spark, "silver"))
    return silver.read_partitions(countries)


NUMBERED_COUNTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY {sql.GOLD_KEYS}) AS line_no, * EXCLUDE (country_value)
    FROM ({GOLD_COUNTS_SQL})"""


def gold_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Gold counts globally sorted, with row numbers for pagination."""
    silver = read_input(spark, data_dir, "silver_listings")
    return export_numbered_counts(silver, new_folder(spark, "export")).read()
