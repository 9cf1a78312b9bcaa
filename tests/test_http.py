"""Tests for the HTTP crawler against a mocked service. The URLs and tokens are fake."""

import gzip
import io
import json
import urllib.error
import urllib.request
import urllib.response
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest

from lauter.errors import FailedFeedsError
from lauter.plans.landing import land_feeds, read_landing
from lauter.reports.feeds import failed_requests
from lauter.sources.http import CrawlSettings, crawl_feeds, http_get
from lauter.sources.pages import classify_responses, crawl_outcomes
from tests.helpers import day, make_df, collect_rows

NO_WAIT_SETTINGS = CrawlSettings(pause_seconds=0, retry_seconds=0, attempts=1)


def feeds(spark, *page_counts, query="page={page}&size={per_page}"):
    url_prefix = f"https://feed.invalid/?{query}&pages="
    rows = [
        {"feed_id": page_count, "url_template": f"{url_prefix}{page_count}"}
        for page_count in page_counts
    ]
    return make_df(spark, rows, "feed_id bigint, url_template string")


def make_fake_fetch(failing_page=None, fail_once_marker=None):
    """Return a fetch stub that takes its page count from the URL and echoes the request in each record."""

    def fetch(url, headers, timeout):
        params = {
            k: int(v)
            for k, v in (pair.split("=") for pair in url.split("?")[1].split("&"))
        }
        if params["page"] == failing_page and not (
            fail_once_marker and fail_once_marker.exists()
        ):
            if fail_once_marker:
                fail_once_marker.touch()
            return 500, "out of order"
        if params["page"] > params["pages"]:
            return (200, "[]") if params["page"] == params["pages"] + 1 else (404, None)
        return 200, json.dumps(
            [{"page": params["page"], "size": params["size"], **headers}]
        )

    return fetch


@pytest.mark.parametrize("lanes, pages_per_lane", [(1, 50), (1, 4), (3, 2)])
def test_result_is_independent_of_parallelism_and_batch_size(
    spark, tmp_path, lanes, pages_per_lane
):
    settings = replace(
        NO_WAIT_SETTINGS,
        fetch=make_fake_fetch(),
        lanes=lanes,
        pages_per_lane=pages_per_lane,
    )
    log_df = crawl_feeds(feeds(spark, 0, 1, 8), str(tmp_path / "log"), day(1), settings)
    assert set(collect_rows(log_df, "request_id").values()) == {1}
    land_feeds(log_df, str(tmp_path / "landing"))
    landed_pages = collect_rows(
        read_landing(spark, str(tmp_path / "landing")), "feed_id", "page"
    )
    assert landed_pages == {(1, 1): 1, **{(8, page): 1 for page in range(1, 9)}}


def test_requests_include_headers_and_page_size(spark, tmp_path):
    settings = replace(
        NO_WAIT_SETTINGS, fetch=make_fake_fetch(), headers={"X-Token": "made-up"}
    )
    log_df = crawl_feeds(
        feeds(spark, 1, query="page={}&size={}"), str(tmp_path), day(1), settings
    )
    bodies = [json.loads(row.body) for row in log_df.orderBy("request_id").collect()]
    assert bodies == [[{"page": 1, "size": 200, "X-Token": "made-up"}], []]


def test_requests_to_one_feed_are_rate_limited(spark, tmp_path):
    log_df = crawl_feeds(
        feeds(spark, 3), str(tmp_path), day(1), CrawlSettings(fetch=make_fake_fetch())
    )
    request_times = sorted(row.requested_at for row in log_df.collect())
    assert len(request_times) == 4
    assert (
        min(
            (later - earlier).total_seconds()
            for earlier, later in pairwise(request_times)
        )
        >= 0.3
    )


@pytest.mark.parametrize(
    "heals, last_outcome", [(True, "complete"), (False, "bad_status")]
)
def test_failed_crawl_restarts_up_to_max_attempts(spark, tmp_path, heals, last_outcome):
    fetch = make_fake_fetch(
        failing_page=2, fail_once_marker=tmp_path / "failed" if heals else None
    )
    settings = replace(NO_WAIT_SETTINGS, fetch=fetch, attempts=2)
    log_df = crawl_feeds(feeds(spark, 3), str(tmp_path / "log"), day(1), settings)
    outcomes_df = crawl_outcomes(classify_responses(log_df)).select(
        "attempt", "outcome"
    )
    assert dict(outcomes_df.collect()) == {1: "bad_status", 2: last_outcome}
    first_failure = failed_requests(log_df).orderBy("request_id").first()
    assert (first_failure.error_text, first_failure.recovered_at is not None) == (
        "out of order",
        heals,
    )


def test_rate_limit_applies_per_host(spark, tmp_path):
    hosts = {n: "busy" if n < 20 else f"quiet-{n}" for n in range(40)}
    query = "page={page}&size=1&pages=0"
    rows = [
        {"feed_id": n, "url_template": f"https://{hosts[n]}.invalid/?{query}"}
        for n in hosts
    ]
    feeds_df = make_df(spark, rows, "feed_id bigint, url_template string")
    settings = replace(
        NO_WAIT_SETTINGS, fetch=make_fake_fetch(), pause_seconds=0.1, threads=4
    )
    log_rows = crawl_feeds(feeds_df, str(tmp_path), day(1), settings).collect()
    shared_host_times = sorted(
        row.requested_at.timestamp() for row in log_rows if row.feed_id < 20
    )
    other_host_times = sorted(
        row.requested_at.timestamp() for row in log_rows if row.feed_id >= 20
    )
    assert len(shared_host_times) == len(other_host_times) == 20
    assert (
        min(b - a for a, b in pairwise(shared_host_times))
        >= 0.0999
        > min(b - a for a, b in pairwise(other_host_times))
    )


def test_failed_feeds_share_one_retry_delay(spark, tmp_path):
    settings = replace(
        NO_WAIT_SETTINGS,
        fetch=make_fake_fetch(failing_page=1),
        attempts=2,
        retry_seconds=3,
        threads=2,
    )
    log_rows = crawl_feeds(
        feeds(spark, *range(1000)), str(tmp_path), day(1), settings
    ).collect()
    request_times = {
        (row.feed_id, row.attempt): row.requested_at.timestamp() for row in log_rows
    }
    retry_delays = [
        request_times[feed_id, 2] - request_times[feed_id, 1] for feed_id in range(1000)
    ]
    assert 2.999 <= min(retry_delays) and max(retry_delays) < 30


def test_request_batch_size_grows_with_feed_length(spark, tmp_path):
    log_df = crawl_feeds(
        feeds(spark, 790),
        str(tmp_path),
        day(1),
        replace(NO_WAIT_SETTINGS, fetch=make_fake_fetch()),
    )
    assert (log_df.count(), len(list(tmp_path.glob("wave-*")))) == (791, 5)


def test_feed_exceeding_max_pages_raises_instead_of_truncating(spark, tmp_path):
    settings = replace(NO_WAIT_SETTINGS, fetch=make_fake_fetch(), max_pages=20)
    with pytest.raises(FailedFeedsError, match="not ended"):
        crawl_feeds(feeds(spark, 10**9), str(tmp_path), day(1), settings)


def make_http_response(body, **headers):
    return urllib.response.addinfourl(
        io.BytesIO(body), headers, "https://feed.invalid", 200
    )


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (make_http_response("[é]".encode()), (200, "[é]")),
        (
            make_http_response(gzip.compress(b"[]"), **{"Content-Encoding": "gzip"}),
            (200, "[]"),
        ),
        (
            make_http_response(
                pa.compress(b"[]", "brotli"), **{"Content-Encoding": "br"}
            ),
            (200, "[]"),
        ),
        (
            make_http_response(
                pa.compress(b"[]", "zstd"), **{"Content-Encoding": "zstd"}
            ),
            (200, "[]"),
        ),
        (make_http_response(b"\xff"), (200, "the body cannot be decoded")),
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError("timed out"), (None, "TimeoutError")),
        (urllib.error.URLError("unknown host"), (None, "URLError")),
    ],
)
def test_http_get_decodes_responses_and_handles_errors(monkeypatch, outcome, expected):
    def fake_urlopen(request, timeout):
        assert (request.get_header("X-token"), timeout) == ("made-up", 5)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    status, body = http_get("https://feed.invalid", {"X-Token": "made-up"}, 5)
    assert (status, body.split(":")[0]) == expected
