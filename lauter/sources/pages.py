"""Read paginated feeds from a response log.

A crawl is one attempt to read one feed on one day, from page 1 to the first page without records.
The log may contain duplicate rows, multiple responses per page and responses past the last page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.json import count_objects, is_empty_document, split_json_array
from lauter.operators.joins import join_lookup

RESPONSE_SCHEMA = (
    "request_id bigint, feed_id bigint, run_date date, attempt int, page int, "
    "requested_at timestamp, status int, elapsed_ms int, body string"
)
CRAWL_KEYS = ("feed_id", "run_date", "attempt")

# Page numbers have 31 bits, so no aggregation group exceeds 2**14 pages or 2**17 blocks.
_BLOCK_BITS = 14


def latest_per_page(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest response for each page, by `request_id`."""
    latest = F.max_by(F.struct(*columns), "request_id").alias("latest")
    return (
        responses.groupBy(*CRAWL_KEYS, "page")
        .agg(latest)
        .select(*CRAWL_KEYS, "page", "latest.*")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response and drop its body to avoid shuffling it.

    `stop` is null for a page with records, and otherwise 'bad_status', 'end' or 'bad_body'.
    """
    is_success = F.col("status").eqNullSafe(200)
    counted_df = responses.withColumn(
        "records", F.when(is_success, count_objects("body"))
    )
    stop_reason = (
        F.when(~is_success, "bad_status")
        .when(F.col("records") > 0, None)
        .when(is_empty_document("body"), "end")
        .otherwise("bad_body")
    )
    return counted_df.select(
        *CRAWL_KEYS,
        "page",
        "request_id",
        "requested_at",
        "status",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        stop_reason.alias("stop"),
    )


def crawl_outcomes(classified_df: DataFrame) -> DataFrame:
    """Determine where and why each crawl stopped, given the output of `classify_responses`.

    Returns `stop_page`, its `stop_status`, the number of `records` before it, `completed_at` (the
    latest request time up to that page) and an `outcome`: 'complete', 'empty_feed', 'missing_page',
    'bad_status' or 'bad_body'.

    Page ranges are merged in two stages, per block and then per crawl, so a very long crawl is
    distributed across tasks and the log is scanned only once.
    """
    pages = latest_per_page(classified_df, "stop", "status", "records", "requested_at")
    page = F.col("page").cast("bigint")
    is_stop_page = F.col("stop").isNotNull()
    page_range = F.struct(
        page.alias("first_page"),
        F.when(is_stop_page, page).otherwise(page + 1).alias("stop_page"),
        "stop",
        F.when(is_stop_page, F.col("status")).alias("stop_status"),
        "records",
        F.col("requested_at").alias("completed_at"),
    )
    crawls = (
        pages.groupBy(*CRAWL_KEYS, F.shiftright("page", _BLOCK_BITS))
        .agg(_merge_page_ranges(F.when(page >= 1, page_range)).alias("stretch"))
        .groupBy(*CRAWL_KEYS)
        .agg(_merge_page_ranges(F.col("stretch")).alias("stretch"))
    )
    crawled_range = F.when(F.col("stretch.first_page") == 1, F.col("stretch"))
    outcome = (
        F.when(crawled_range["stop"].isNull(), "missing_page")
        .when(crawled_range["stop"] != "end", crawled_range["stop"])
        .when(crawled_range["stop_page"] == 1, "empty_feed")
        .otherwise("complete")
    )
    return crawls.select(
        *CRAWL_KEYS,
        F.coalesce(crawled_range["stop_page"], F.lit(1)).cast("int").alias("stop_page"),
        outcome.alias("outcome"),
        crawled_range["stop_status"].alias("stop_status"),
        F.coalesce(crawled_range["records"], F.lit(0)).alias("records"),
        crawled_range["completed_at"].alias("completed_at"),
    )


def crawl_pages(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the `body` of every page before each crawl's `stop_page`."""
    joined = join_lookup(responses, crawls.select(*CRAWL_KEYS, "stop_page"), CRAWL_KEYS)
    return latest_per_page(
        joined.filter(F.col("page").between(1, F.col("stop_page") - 1)), "body"
    )


def stop_pages(responses: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the `body` of each crawl's `stop_page`, if that page was requested."""
    keys_df = crawls.select(*CRAWL_KEYS, F.col("stop_page").alias("page"))
    return latest_per_page(
        join_lookup(responses, keys_df, keys_df.columns, "left_semi"), "body"
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode each validated `body` into a 1-based `record_no` and a JSON string `record`."""
    records = pages.select(
        "*", F.posexplode(split_json_array("body")).alias("record_no", "record")
    )
    return records.drop("body").withColumn("record_no", F.col("record_no") + 1)


def _merge_page_ranges(page_range: Column) -> Column:
    """Merge contiguous page ranges, starting from the lowest and ending at a gap or stop page."""
    sorted_ranges = F.sort_array(F.collect_list(page_range))

    def extend_range(acc: Column, next_range: Column) -> Column:
        merged = F.struct(
            acc["first_page"].alias("first_page"),
            next_range["stop_page"].alias("stop_page"),
            next_range["stop"].alias("stop"),
            next_range["stop_status"].alias("stop_status"),
            (acc["records"] + next_range["records"]).alias("records"),
            F.greatest(acc["completed_at"], next_range["completed_at"]).alias(
                "completed_at"
            ),
        )
        can_extend = acc["stop"].isNull() & (
            next_range["first_page"] == acc["stop_page"]
        )
        return F.when(can_extend, merged).otherwise(acc)

    return F.aggregate(sorted_ranges, F.get(sorted_ranges, 0), extend_range)
