"""Tests for per-feed failure isolation. The responses and error messages are synthetic."""

import pytest

from lauter.errors import FailedFeedsError
from lauter.plans.feed_lake import FeedLake
from lauter.plans.refresh import LoggedPages
from lauter.presets import LISTING_FIELDS
from tests.helpers import (
    make_crawl,
    day,
    make_response_df,
    make_page_body,
    collect_rows,
)

NULL_FIELDS = dict.fromkeys(LISTING_FIELDS[1:])


def whole(country):
    return make_page_body("a", "a", "b", **NULL_FIELDS | {"country": country})


def page_without_country():
    return make_page_body(
        "a", nation="x", **{name: None for name in NULL_FIELDS if name != "country"}
    )


def refresh(lake, day_number, *first_pages):
    crawls = (
        make_crawl(page, "[]", feed_id=n, run_date=day(day_number))
        for n, page in enumerate(first_pages)
    )
    return lake.refresh(
        LoggedPages(make_response_df(lake.spark, sum(crawls, []))), day(day_number)
    )


def served(lake):
    return dict(lake.table("gold").read().select("feed_id", "country").collect())


def test_failed_feed_retains_previous_data_and_reports_cause(spark, tmp_path):
    lake = FeedLake(spark, str(tmp_path))
    refresh(lake, 1, whole("old"), whole("old"), whole("old"))
    runs_df = refresh(lake, 2, whole("new"), ("try later", 503), page_without_country())
    assert set(
        collect_rows(runs_df, "failed_layer", "status", "error_text", "missing_fields")
    ) == {
        (None, None, None, None),
        ("landing", 503, "try later", None),
        ("silver", None, None, "country"),
    }
    assert served(lake) == {0: "New", 1: "Old", 2: "Old"}
    bronze_rows = collect_rows(
        lake.table("bronze").read(), "feed_id", "country", "_others.nation"
    )
    assert bronze_rows == {(0, "new", None): 3, (1, "old", None): 3, (2, None, "x"): 1}


def test_refresh_raises_when_all_feeds_fail_and_rerun_skips_landed_feeds(
    spark, tmp_path
):
    lake = FeedLake(spark, str(tmp_path))
    with pytest.raises(FailedFeedsError, match="2 of 2"):
        refresh(lake, 1, (None, None), page_without_country())
    runs_df = refresh(lake, 1, whole("healed"), whole("unasked"))
    assert dict(runs_df.select("feed_id", "failed_layer").collect()) == {
        0: None,
        1: "silver",
    }
    assert served(lake) == {0: "Healed"}
