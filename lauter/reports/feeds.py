"""Reports on the feed response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lauter.functions.json import is_well_formed, untag_string, extract_tagged_fields
from lauter.operators.cleaning import drop_duplicate_keys
from lauter.operators.joins import join_lookup
from lauter.sources.pages import (
    CRAWL_KEYS,
    classify_responses,
    crawl_outcomes,
    latest_per_page,
)
from lauter.workspace import ScratchDir

_PAGE_KEYS = ["feed_id", "run_date", "page"]

# Each page's requests are split into blocks of at most 2**20 to bound window partition size.
_BLOCK_BITS = 20


def daily_runs(responses: DataFrame, max_attempts: int = 6) -> DataFrame:
    """Report the attempt count, first successful attempt and served snapshot per feed and day.

    If no attempt succeeds, an earlier snapshot is still served; `stale_days` is its age.
    """
    crawls = crawl_outcomes(classify_responses(responses))
    is_successful = (F.col("outcome") == "complete") & F.col("attempt").between(
        1, max_attempts
    )
    runs = crawls.groupBy("feed_id", "run_date").agg(
        F.count("*").cast("int").alias("attempts"),
        F.min(F.when(is_successful, F.struct("attempt", "run_date", "records"))).alias(
            "good"
        ),
    )
    # Window partitions stay small: one row per feed and day, regardless of request volume.
    feed_window = Window.partitionBy("feed_id").orderBy("run_date")
    served = runs.withColumn(
        "served", F.last("good", ignorenulls=True).over(feed_window)
    )
    return served.select(
        "feed_id",
        "run_date",
        "attempts",
        F.col("good.attempt").alias("good_attempt"),
        F.col("served.run_date").alias("served_date"),
        F.col("served.records").alias("served_records"),
        F.datediff("run_date", "served.run_date").alias("stale_days"),
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """List requests that returned neither records nor an end-of-feed response, with their `cause`.

    The cause is 'no_response', 'bad_status', 'not_json' or 'not_records', and `error_text` is the
    raw body. `recovered_at` is the time of the next successful request for the same page and day.
    """
    classified = ScratchDir(responses.sparkSession, "verdicts").keep(
        classify_responses(responses)
        .select(*_PAGE_KEYS, "request_id", "requested_at", "stop")
        .distinct()
    )
    requests = classified.withColumn("block", F.shiftright("request_id", _BLOCK_BITS))
    first_success_at = F.min(
        F.when(F.coalesce("stop", F.lit("end")) == "end", F.col("requested_at"))
    )

    def lookahead_window(order_col: str, *partition_cols: str) -> WindowSpec:
        descending_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col)
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    blocks = requests.groupBy(*_PAGE_KEYS, "block").agg(
        first_success_at.alias("beyond")
    )
    blocks = blocks.withColumn(
        "beyond", F.min("beyond").over(lookahead_window("block", *_PAGE_KEYS))
    )
    failed = requests.withColumn(
        "within",
        first_success_at.over(lookahead_window("request_id", *_PAGE_KEYS, "block")),
    )
    failed = join_lookup(
        failed.filter(F.col("stop") != "end"), blocks, [*_PAGE_KEYS, "block"]
    )
    recoveries = failed.select(
        "request_id", F.least("within", "beyond").alias("recovered_at")
    )
    cause = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "bad_status")
        .when(is_well_formed("body"), "not_records")
        .otherwise("not_json")
    )
    failures = join_lookup(responses, recoveries, ["request_id"]).distinct()
    return failures.withColumns({"cause": cause, "error_text": F.col("body")}).select(
        "request_id",
        *CRAWL_KEYS,
        "page",
        "status",
        "cause",
        "error_text",
        "recovered_at",
    )


def page_shifts(responses: DataFrame, id_field: str = "id") -> DataFrame:
    """Find ids on multiple pages of one crawl, which indicate that the feed changed mid-crawl."""
    ids = F.transform(
        extract_tagged_fields("body", [id_field]),
        lambda record: untag_string(record[id_field]),
    )
    responses_with_ids = responses.withColumn(
        "ids", F.when(F.col("status") == 200, F.sort_array(ids))
    )
    occurrences = latest_per_page(responses_with_ids, "ids").select(
        *CRAWL_KEYS, "page", "ids", F.posexplode("ids").alias("index", id_field)
    )
    # Ids are sorted within a page, so only an id's first occurrence differs from its predecessor.
    is_first_on_page = ~F.col(id_field).eqNullSafe(F.get("ids", F.col("index") - 1))
    return (
        occurrences.filter(F.col(id_field) != "")
        .groupBy(*CRAWL_KEYS, id_field)
        .agg(
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            F.count_if(is_first_on_page).cast("int").alias("page_count"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("page_count") > 1)
    )


def fetch_health(responses: DataFrame, window_duration: str = "5 minutes") -> DataFrame:
    """Aggregate requests, failures, throttling and latency per time window. Supports streaming."""
    requests = responses.select("request_id", "requested_at", "status", "elapsed_ms")
    metrics = (
        drop_duplicate_keys(requests, "request_id")
        .groupBy(F.window("requested_at", window_duration))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("status").eqNullSafe(200)).alias("failed"),
            F.count_if(F.col("status") == 429).alias("throttled"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return metrics.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )
