"""Crawl monitoring reports for paginated feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.queries import sql
from lauter.queries.inputs import read_documents
from lauter.reports.feeds import daily_runs, failed_requests, page_shifts
from lauter.sources.pages import classify_responses, crawl_outcomes

CRAWL_OUTCOMES_SQL = f"WITH {sql.CRAWLS} SELECT * EXCLUDE (completed_at) FROM crawls"


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's stop page, outcome and number of records read."""
    responses = read_documents(spark, data_dir, "api_pages")
    return crawl_outcomes(classify_responses(responses)).drop("completed_at")


DAILY_RUNS_SQL = f"""
    WITH {sql.CRAWLS},
    runs AS (
        SELECT feed_id, run_date, CAST(count(*) AS INT) AS attempts,
               min(attempt) FILTER (outcome = 'complete' AND attempt BETWEEN 1 AND 6) AS good
        FROM crawls GROUP BY feed_id, run_date),
    served AS (
        SELECT feed_id, run_date, records
        FROM runs JOIN crawls USING (feed_id, run_date) WHERE attempt = good)
    SELECT r.feed_id, r.run_date, r.attempts, r.good AS good_attempt, s.run_date AS served_date,
           s.records AS served_records, CAST(r.run_date - s.run_date AS INT) AS stale_days
    FROM runs r ASOF LEFT JOIN served s ON r.feed_id = s.feed_id AND r.run_date >= s.run_date"""


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily runs, their retries and the snapshot served after each run."""
    return daily_runs(read_documents(spark, data_dir, "api_pages"))


FAILED_REQUESTS_SQL = rf"""
    WITH judged AS (
        SELECT DISTINCT *, coalesce(status = 200 AND (
            ({sql.parse_object_array("body")}) IS NOT NULL
            OR regexp_full_match(body, '\s*(\{{\s*\}}|null)\s*')), false) AS good
        FROM api_pages)
    SELECT request_id, feed_id, run_date, attempt, page, status,
           CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status'
                WHEN json_valid(body) THEN 'not_records' ELSE 'not_json' END AS cause,
           body AS error_text,
           (SELECT min(requested_at) FROM judged later
            WHERE later.good AND later.request_id > bad.request_id AND later.page = bad.page
              AND later.feed_id = bad.feed_id AND later.run_date = bad.run_date) AS recovered_at
    FROM judged bad WHERE NOT good"""


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failed request's cause, response body and time of the first successful retry."""
    return failed_requests(read_documents(spark, data_dir, "api_pages"))


PAGE_SHIFTS_SQL = f"""
    WITH {sql.CRAWLS}
    SELECT feed_id, run_date, attempt, record ->> 'id' AS id, min(page) AS first_page,
           max(page) AS last_page, CAST(count(DISTINCT page) AS INT) AS page_count,
           count(*) AS occurrences
    FROM (SELECT feed_id, run_date, attempt, page, unnest(objects) AS record FROM counted_pages)
    WHERE json_type(record, '$.id') = 'VARCHAR' AND (record ->> 'id') <> ''
    GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT page) > 1"""


def page_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings duplicated across pages within a single crawl."""
    return page_shifts(read_documents(spark, data_dir, "api_pages"))
