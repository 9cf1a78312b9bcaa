"""Landing: the raw JSON snapshot of each feed.

Landing is stored as JSON Lines. Each line contains one unmodified `record` with its `feed_id`,
`run_date`, `page` and `record_no`. Feeds are partitioned into a fixed number of buckets to avoid
the small files problem: with a million small feeds, the overhead of one directory per feed would
far outweigh the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import FailedFeedsError
from lauter.operators.joins import join_lookup
from lauter.sources import filesystem, pages
from lauter.sources.json_files import read_json_lines
from lauter.sources.tables import Table
from lauter.workspace import ScratchDir, new_folder

log = logging.getLogger(__name__)

RECORD_KEY = "record"
FEED_BUCKET = "feed_bucket"
_LINEAGE_COLUMNS = ("feed_id", "run_date", "page", "record_no")
_LINE_SCHEMA = (
    f"feed_id bigint, run_date date, page int, record_no int, {RECORD_KEY} string"
)


def land_feeds(
    responses: DataFrame,
    landing_path: str,
    *,
    report_path: str | None = None,
    strict: bool = False,
    buckets: int = 16,
    max_attempts: int | None = None,
    extend_report: bool = False,
) -> DataFrame:
    """Replace each feed's snapshot with its latest complete crawl in the `responses` log.

    All pages are validated before anything is written. A feed without a complete crawl keeps its
    existing snapshot, byte for byte. With `strict`, the job raises `FailedFeedsError` instead if
    any feed's latest crawl failed.

    `buckets` is fixed when Landing is first written. It does not limit parallelism, but buckets are
    rewritten in full, so use more if a typical run updates only a few of many feeds.

    Returns the `feed_report`, with the `error_text` of the page at which a crawl failed. The report
    is also written to `report_path`; `extend_report` preserves its existing rows for other feeds.
    """
    spark = responses.sparkSession
    report_table = Table(spark, report_path or new_folder(spark, "feed-report"))
    with ScratchDir(spark, "landing") as scratch:
        outcomes = pages.crawl_outcomes(pages.classify_responses(responses))
        report = scratch.keep(feed_report(outcomes, max_attempts))
        failures = report.filter(F.col("outcome") != "complete")
        any_failed = not failures.isEmpty()
        if strict and any_failed:
            null_crawl = F.lit(None).cast(report.schema["landed"].dataType)
            report = report.withColumns({"landed": null_crawl, "fresh": F.lit(False)})
        else:
            crawls = report.filter(F.col("landed").isNotNull()).select(
                "feed_id", "landed.*"
            )
            records = pages.flatten_pages(pages.crawl_pages(responses, crawls))
            _replace_snapshots(crawls.select("feed_id"), records, landing_path, buckets)

        errors = pages.stop_pages(responses.filter(F.lit(any_failed)), failures)
        report = report.join(
            errors.selectExpr("feed_id", "body AS error_text"), "feed_id", "left"
        )
        if extend_report:
            retained_rows = report_table.read().join(report, "feed_id", "left_anti")
            report = scratch.keep(report.union(retained_rows))
        report_table.overwrite(report)
    if any_failed:
        message = f"the latest crawl of some feeds failed; see {report_table.path}"
        if strict:
            raise FailedFeedsError(message)
        log.warning(message)
    return report_table.read()


def feed_report(outcomes: DataFrame, max_attempts: int | None = None) -> DataFrame:
    """Return each feed's latest crawl outcome and the crawl selected for Landing.

    `landed` is the latest complete crawl, or null if there is none. `fresh` is true if that crawl
    is from the feed's latest run date. With `max_attempts`, crawls on the same date are treated as
    retries, and the first complete attempt within the limit is selected.
    """
    is_eligible = F.col("outcome") == "complete"
    attempt = F.col("attempt")
    if max_attempts:
        is_eligible = is_eligible & attempt.between(1, max_attempts)
        attempt = -attempt
    outcome = F.struct("run_date", "attempt", "outcome", "stop_page", "stop_status")
    crawl = F.struct("run_date", "attempt", "stop_page", "records")
    landed_crawl = F.max_by(crawl, F.when(is_eligible, F.struct("run_date", attempt)))
    return (
        outcomes.groupBy("feed_id")
        .agg(F.max(outcome).alias("latest"), landed_crawl.alias("landed"))
        .select("feed_id", "latest.*", "landed")
        .withColumn("fresh", F.col("landed.run_date").eqNullSafe(F.col("run_date")))
    )


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all Landing records as JSON strings, along with their lineage columns."""
    Table(spark, landing_path).require_finished()
    return read_json_lines(spark, landing_path, _LINE_SCHEMA).select(
        *_LINEAGE_COLUMNS, RECORD_KEY
    )


def feed_bucket(spark: SparkSession, landing_path: str) -> Column:
    """Return the bucket expression for `feed_id`, using the bucket count stored in Landing."""
    num_buckets = int(filesystem.read_marker(spark, f"{landing_path}/_buckets"))
    return F.pmod("feed_id", num_buckets).alias(FEED_BUCKET)


def _replace_snapshots(
    feeds: DataFrame, records: DataFrame, path: str, num_buckets: int
) -> None:
    spark = feeds.sparkSession
    marker_path = f"{path}/_buckets"
    if not filesystem.read_marker(spark, marker_path):
        filesystem.write_marker(spark, marker_path, str(num_buckets))
    bucket = feed_bucket(spark, path)

    json_prefix = F.substring_index(F.to_json(F.struct(*_LINEAGE_COLUMNS)), "}", 1)
    line = F.concat(json_prefix, F.lit(f',"{RECORD_KEY}":'), "record", F.lit("}"))
    new_lines = records.select(line.alias("value"), bucket)
    landing = Table(spark, path, FEED_BUCKET, file_format="text")
    landing.recover()
    if not landing.exists():
        landing.overwrite_partitions(new_lines)
        return
    affected_buckets = landing.partition_values(feeds.select(bucket))
    feed_id = F.regexp_extract("value", r'\A\{"feed_id":(-?\d+)', 1).cast("bigint")
    existing_lines = landing.read_partitions(affected_buckets).withColumn(
        "feed_id", feed_id
    )
    retained_lines = join_lookup(existing_lines, feeds, ["feed_id"], "left_anti").drop(
        "feed_id"
    )
    landing.replace_partitions(retained_lines.unionByName(new_lines), affected_buckets)
