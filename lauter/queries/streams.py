"""Streaming jobs. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter import presets
from lauter.plans.gold import gold_table
from lauter.plans.silver import silver_table
from lauter.queries import sql
from lauter.queries.inputs import stream_input
from lauter.sources.pages import CRAWL_KEYS, RESPONSE_SCHEMA
from lauter.sources.tables import Table
from lauter.streaming import feeds, layers
from lauter.streaming.running import run_available_now
from lauter.workspace import new_folder

COMPLETE_CRAWLS_SQL = f"""
    WITH {sql.CRAWLS}
    SELECT feed_id, run_date, attempt, stop_page - 1 AS page_count, records, completed_at
    FROM crawls WHERE outcome = 'complete'"""


def stream_crawl_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track crawls as their responses arrive and return the completed ones."""
    root = new_folder(spark, "stream")
    responses = stream_input(spark, data_dir, "api_pages", RESPONSE_SCHEMA)
    job = feeds.maintain_complete_crawls(
        responses, f"{root}/crawls", f"{root}/verdicts"
    )
    run_available_now(job, f"{root}/checkpoint")
    crawls = feeds.complete_crawls_table(spark, f"{root}/crawls").read()
    return crawls.select(*CRAWL_KEYS, "page_count", "records", "completed_at")


FETCH_HEALTH_SQL = """
    SELECT to_timestamp(floor(epoch(requested_at) / 300) * 300) AS window_start,
           count(*) AS requests, count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
           count(*) FILTER (status = 429) AS throttled, avg(elapsed_ms) AS mean_elapsed_ms,
           max(elapsed_ms) AS max_elapsed_ms
    FROM (SELECT DISTINCT request_id, requested_at, status, elapsed_ms FROM api_pages) GROUP BY 1"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures, throttling and latency over five-minute tumbling windows."""
    root = new_folder(spark, "stream")
    responses = stream_input(spark, data_dir, "api_pages", RESPONSE_SCHEMA)
    run_available_now(
        feeds.maintain_fetch_health(responses, f"{root}/health"), f"{root}/checkpoint"
    )
    return feeds.health_table(spark, f"{root}/health").read().drop("window_date")


FILE_RECORDS_SQL = f"""
    WITH {sql.FILE_RECORDS} SELECT file_id, record_no, {sql.RECORD_COLUMNS} FROM file_records"""


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming Landing file to Bronze exactly once."""
    root = new_folder(spark, "stream")
    files = stream_input(spark, data_dir, "landing_files", presets.LANDING_FILE_SCHEMA)
    job = layers.append_to_bronze(files, f"{root}/bronze", f"{root}/quarantine")
    run_available_now(job, f"{root}/checkpoint")
    return Table(spark, f"{root}/bronze").read()


SILVER_ROWS_SQL = (
    f"SELECT *, {sql.COUNTRY_VALUE} FROM ({sql.silver_query('bronze_listings')})"
)


def stream_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming Bronze rows and append them to Silver, deduplicating across micro-batches."""
    root = new_folder(spark, "stream")
    bronze = stream_input(
        spark, data_dir, "bronze_listings", presets.RAW_LISTING_SCHEMA
    )
    run_available_now(
        layers.append_to_silver(bronze, f"{root}/silver"), f"{root}/checkpoint"
    )
    return silver_table(spark, f"{root}/silver").read()


GOLD_COUNTS_SQL = sql.gold_query("silver_listings")


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Gold counts as Silver rows arrive."""
    root = new_folder(spark, "stream")
    silver = stream_input(
        spark, data_dir, "silver_listings", presets.SILVER_LISTING_SCHEMA
    )
    run_available_now(
        layers.maintain_gold(silver, f"{root}/gold"), f"{root}/checkpoint"
    )
    return gold_table(spark, f"{root}/gold").read()


CURRENT_LISTINGS_SQL = f"""
    WITH {sql.LATEST_CHANGES} SELECT * EXCLUDE (is_deleted) FROM winners WHERE NOT is_deleted"""


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a CDC stream to maintain the latest cleaned row for each listing."""
    root = new_folder(spark, "stream")
    updates = stream_input(
        spark, data_dir, "listing_updates", presets.LISTING_UPDATE_SCHEMA
    )
    run_available_now(
        layers.maintain_current_rows(updates, f"{root}/current"), f"{root}/checkpoint"
    )
    return layers.read_current_rows(spark, f"{root}/current").drop(
        presets.LISTINGS.partition_column
    )
