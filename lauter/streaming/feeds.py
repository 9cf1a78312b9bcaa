"""Streaming jobs that maintain monitoring tables from the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lauter.functions.time import utc_date
from lauter.operators.joins import join_lookup
from lauter.reports.feeds import fetch_health
from lauter.sources.pages import CRAWL_KEYS, classify_responses, crawl_outcomes
from lauter.sources.tables import Buckets, Table
from lauter.streaming.running import for_each_update, stream_id
from lauter.workspace import ScratchDir


def complete_crawls_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "run_date")


def health_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "window_date")


def maintain_complete_crawls(
    responses: DataFrame, crawls_path: str, verdicts_path: str, buckets: int = 16
) -> DataStreamWriter:
    """Maintain a table of the crawls that are complete and ready for the Landing layer.

    Each response body is parsed once, and its compact classification is appended to `verdicts_path`,
    partitioned by date and split into `buckets` buckets by feed. Crawls affected by a micro-batch are
    recomputed from their own partitions, so a late response can insert, update or delete a row.
    """
    spark = responses.sparkSession
    crawls_table = complete_crawls_table(spark, crawls_path)
    verdicts_table = Table(
        spark, verdicts_path, "run_date", buckets=Buckets("feed_id", buckets)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark, "crawls") as scratch:
            classified_df = scratch.keep(classify_responses(batch_df))
            verdicts_table.append(classified_df, stream_id(batch_df), batch_id)
            candidates_df = verdicts_table.read_folders(
                verdicts_table.folders_of(classified_df)
            )
            affected_df = join_lookup(
                candidates_df,
                classified_df.select(*CRAWL_KEYS).distinct(),
                CRAWL_KEYS,
                "left_semi",
            )
            outcomes_df = scratch.keep(crawl_outcomes(affected_df))
            complete_df = outcomes_df.filter(F.col("outcome") == "complete").select(
                *CRAWL_KEYS,
                (F.col("stop_page") - 1).alias("page_count"),
                "records",
                "completed_at",
            )
            crawls_table.merge(outcomes_df.select(*CRAWL_KEYS), complete_df)

    return responses.writeStream.foreachBatch(process_batch)


def maintain_fetch_health(
    responses: DataFrame, path: str, window: str = "5 minutes"
) -> DataStreamWriter:
    """Maintain a table of request metrics per window. Each request is counted once, even if late."""
    table = health_table(responses.sparkSession, path)
    metrics_df = fetch_health(responses, window).withColumn(
        "window_date", utc_date("window_start")
    )
    merge_keys = ["window_date", "window_start"]
    return for_each_update(
        metrics_df,
        lambda updates_df: table.merge(updates_df.select(merge_keys), updates_df),
    )
