"""Fetch paginated HTTP feeds on the executors.

A feed's length is unknown in advance, so pages are fetched in batches called waves. Each wave is
persisted before it is inspected: losing an executor repeats at most its share of one wave, and no
downstream step can trigger a refetch. All feeds of a host go to the same task, which enforces the
host's rate limit.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import threading
import time
import urllib.error
import urllib.request
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count, islice

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.errors import FailedFeedsError
from lauter.sources import pages
from lauter.workspace import checkpoint

# Pickle by value so that executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]

_RECORD_ARRAY_START = re.compile(r"\s*\[\s*\{")
_HOST_PATTERN = r"\A\w+://(?:[^/?#@]*@)?([^/?#]*)"


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request and return the status and body, including for HTTP error responses.

    If there is no response or it cannot be decoded, the error message is returned as the body.
    """
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            content = response.read()
    except (OSError, HTTPException) as exc:
        return None, f"{type(exc).__name__}: {exc}"
    # A file: URL, such as a mirror of a feed, has no status.
    status = response.status or 200
    try:
        content = _decompress(
            content, response.headers.get("Content-Encoding", "").lower()
        )
        return status, content.decode(
            "utf-8-sig", "strict" if status == 200 else "replace"
        )
    except (OSError, UnicodeDecodeError, zlib.error) as exc:
        return status, f"the body cannot be decoded: {exc}"


@dataclass(frozen=True)
class CrawlSettings:
    """Pagination, rate limit, retry and concurrency settings for crawling feeds.

    Attributes:
        headers: HTTP headers sent with every request.
        page_size: Number of records requested per page.
        pause_seconds: Minimum interval between requests per host, or per feed if it has no host.
        timeout_seconds: Request timeout.
        attempts: Maximum crawl attempts before a feed is considered failed. Each starts at page 1.
        retry_seconds: Delay between attempts.
        lanes: Concurrent readers per feed, with pages assigned round-robin. More lanes hide latency
            on long feeds; they do not raise the rate limit.
        pages_per_lane: Pages each lane fetches in a feed's first wave. The wave size then doubles.
        max_pages_per_lane: Maximum number of pages each lane fetches per wave.
        tasks_per_host: Tasks that share a host's rate limit, for rates one task cannot sustain.
        threads: Lanes that each task runs concurrently, since they are I/O-bound.
        max_pages: A feed that continues past this page is assumed to be infinite and fails the job.
        fetch: Function that sends one request. Override it to sign requests or use another client.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_size: int = 200
    pause_seconds: float = 0.3
    timeout_seconds: float = 30.0
    attempts: int = 6
    retry_seconds: float = 60.0
    lanes: int = 1
    pages_per_lane: int = 50
    max_pages_per_lane: int = 6400
    tasks_per_host: int = 1
    threads: int = 32
    max_pages: int = 10_000_000
    fetch: Fetch = http_get


def crawl_feeds(
    feeds: DataFrame,
    log_path: str,
    run_date: dt.date,
    settings: CrawlSettings | None = None,
) -> DataFrame:
    """Fetch all pages of every feed, persist the responses under `log_path` and return them.

    `feeds` has one row per `feed_id`, with a `url_template` containing `{page}` and `{per_page}`,
    or two `{}` placeholders in that order. Failures are logged like any other response;
    `land_feeds` decides which crawls are valid for landing.
    """
    settings = settings or CrawlSettings()
    spark = feeds.sparkSession
    schema = StructType.fromDDL(f"{pages.RESPONSE_SCHEMA}, first_page int")
    initial_state = {
        "attempt": F.lit(1),
        "first_page": F.lit(1),
        "not_before": F.lit(0.0),
    }
    pending = feeds.select("feed_id", "url_template").withColumns(initial_state)
    paths = []
    while not paths or not pending.isEmpty():
        paths.append(f"{log_path}/wave-{len(paths) + 1}")
        _fetch_wave(pending, run_date, settings, schema).write.parquet(
            paths[-1], mode="overwrite"
        )
        responses = spark.read.schema(schema).parquet(paths[-1])
        pending = checkpoint(_get_pending_feeds(pending, responses, settings))
        max_fetched = (
            len(paths) * settings.lanes * _wave_page_count(settings.max_pages, settings)
        )
        over_limit_feeds = pending.where(F.col("first_page") > settings.max_pages + 1)
        if max_fetched > settings.max_pages and not over_limit_feeds.isEmpty():
            raise FailedFeedsError(
                f"a feed has not ended after {settings.max_pages} pages"
            )
    return spark.read.schema(pages.RESPONSE_SCHEMA).parquet(*paths)


def _decompress(content: bytes, encoding: str) -> bytes:
    if encoding in ("gzip", "deflate"):
        return zlib.decompress(content, wbits=zlib.MAX_WBITS | 32)
    if codec := {"br": "brotli", "zstd": "zstd"}.get(encoding):
        return pa.CompressedInputStream(pa.BufferReader(content), codec).read()
    return content


def _get_pending_feeds(
    pending: DataFrame, responses: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Return the feeds for the next wave: those with more pages and failed ones to retry."""
    wave_responses = responses.withColumn(
        "page", F.col("page") - F.col("first_page") + 1
    )
    outcomes = pages.crawl_outcomes(pages.classify_responses(wave_responses))
    has_more = F.col("outcome") == "missing_page"
    has_failed = F.col("outcome").isin("bad_status", "bad_body")
    retry_time = F.col("completed_at").cast("double") + settings.retry_seconds
    next_page = F.col("first_page") + F.col("stop_page") - 1
    return (
        pending.join(outcomes, ["feed_id", "attempt"])
        .where(has_more | (has_failed & (F.col("attempt") < settings.attempts)))
        .select(
            "feed_id",
            "url_template",
            F.when(has_more, F.col("attempt"))
            .otherwise(F.col("attempt") + 1)
            .alias("attempt"),
            F.when(has_more, next_page).otherwise(1).alias("first_page"),
            F.when(has_more, 0.0).otherwise(retry_time).alias("not_before"),
        )
    )


def _fetch_wave(
    pending: DataFrame, run_date: dt.date, settings: CrawlSettings, schema: StructType
) -> DataFrame:
    num_tasks = pending.sparkSession.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(schema)
    # IDs stay unique across runs because a wave makes less than one request per nanosecond.
    first_id = time.time_ns()

    def fetch_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_ids = count(first_id + TaskContext.get().partitionId(), num_tasks)
        limiters = defaultdict(
            lambda: _RateLimiter(settings.pause_seconds * settings.tasks_per_host)
        )
        lanes = (lane for batch in batches for lane in batch.to_pylist())
        iterators = (
            _fetch_lane_pages(lane, limiters[lane["gate"]], settings) for lane in lanes
        )
        for responses in _iterate_concurrently(iterators, settings.threads):
            rows = [
                {**response, "request_id": next(request_ids)} for response in responses
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    host = F.nullif(
        F.lower(F.regexp_extract("url_template", _HOST_PATTERN, 1)), F.lit("")
    )
    salt = F.pmod(F.col("feed_id") + F.col("lane"), settings.tasks_per_host)
    lane = F.explode(F.sequence(F.lit(0), F.lit(settings.lanes - 1))).alias("lane")
    lanes = pending.select("*", lane, F.lit(run_date).alias("run_date")).withColumn(
        "gate",
        F.concat_ws(" ", F.coalesce(host, F.col("feed_id").cast("string")), salt),
    )
    # Interleave hosts within a task so that a host with many feeds cannot occupy every thread.
    rank = F.row_number().over(
        Window.partitionBy("gate").orderBy("not_before", "feed_id", "lane")
    )
    ordered = (
        lanes.repartition(num_tasks, "gate")
        .withColumn("turn", rank)
        .sortWithinPartitions("turn")
    )
    return ordered.mapInArrow(fetch_lanes, schema)


class _RateLimiter:
    """Thread-safe rate limiter that spaces requests `interval` seconds apart.

    The first request also waits, so the limit holds across consecutive waves.
    """

    def __init__(self, interval: float) -> None:
        self._interval = interval
        self._lock = threading.Lock()
        self._passed = time.time()

    def await_turn(self) -> dt.datetime:
        with self._lock:
            _sleep_until(self._passed + self._interval)
            self._passed = time.time()
            return dt.datetime.fromtimestamp(self._passed, dt.timezone.utc)


def _sleep_until(timestamp: float) -> None:
    time.sleep(max(timestamp - time.time(), 0))


def _iterate_concurrently(
    iterators: Iterator[Iterator[dict]], threads: int
) -> Iterator[list[dict]]:
    """Consume up to `threads` iterators concurrently, yielding response batches as they arrive."""
    with ThreadPoolExecutor(threads) as pool:
        running = {
            pool.submit(next, iterator, None): iterator
            for iterator in islice(iterators, threads)
        }
        while running:
            completed = wait(running, return_when=FIRST_COMPLETED).done
            for future in completed:
                iterator = running.pop(future)
                if iterator := iterator if future.result() else next(iterators, None):
                    running[pool.submit(next, iterator, None)] = iterator
            yield [future.result() for future in completed if future.result()]


def _wave_page_count(first_page: int, settings: CrawlSettings) -> int:
    fetched_per_lane = (first_page - 1) // settings.lanes
    return max(
        min(fetched_per_lane, settings.max_pages_per_lane), settings.pages_per_lane
    )


def _fetch_lane_pages(
    lane: dict, limiter: _RateLimiter, settings: CrawlSettings
) -> Iterator[dict]:
    """Fetch a lane's pages for one wave, stopping after the first that cannot contain records."""
    _sleep_until(lane["not_before"])
    for index in range(_wave_page_count(lane["first_page"], settings)):
        page = lane["first_page"] + lane["lane"] + index * settings.lanes
        size = settings.page_size
        url = lane["url_template"].format(page, size, page=page, per_page=size)
        requested_at = limiter.await_turn()
        start_time = time.monotonic()
        status, body = settings.fetch(url, settings.headers, settings.timeout_seconds)
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        response = {"status": status, "elapsed_ms": elapsed_ms, "body": body}
        yield {**lane, "page": page, "requested_at": requested_at, **response}
        if status != 200 or not _RECORD_ARRAY_START.match(body or ""):
            return
