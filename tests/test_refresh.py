from dataclasses import replace

import pytest

from lauter.errors import (
    FailedFeedsError,
    NoRecordsError,
    TruncatedSnapshotError,
    SpecError,
    IncompleteTableError,
)
from lauter.plans import refresh
from lauter.plans.gates import validate_bronze_volume
from lauter.plans.refresh import LAYERS, DeliveredFiles, Lake, LoggedPages, Records
from lauter.plans.silver import publish_silver
from lauter.presets import EVENTS
from tests.helpers import (
    make_crawl,
    data_files,
    day,
    folders,
    make_df,
    make_response_df,
    make_page_body,
    make_raw_df,
    collect_rows,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def pages(spark, country):
    return LoggedPages(
        make_response_df(
            spark, make_crawl(make_page_body("a", "a", "b", country=country), "[]")
        )
    )


def counts(lake):
    return dict(lake.read("gold").select("country", "total_breweries").collect())


def fail_refresh_in_silver(lake, monkeypatch, source, run_id, leftovers):
    def failing_build_silver(spark, _bronze_path, silver_path, spec):
        if leftovers:
            publish_silver(
                make_raw_df(spark, {"country": "leftover"}), silver_path, spec
            )
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "build_silver", failing_build_silver)
        lake.refresh(source, run_id)


def test_each_run_overwrites_all_layers(spark, lake):
    lake.refresh(pages(spark, "old"))
    assert lake.refresh(pages(spark, " new")) == list(LAYERS)
    assert counts(lake) == {"New": 2}
    assert collect_rows(lake.read("bronze"), "country") == {(" new",): 3}
    assert (
        folders(lake.path("silver"))
        == folders(lake.path("gold"))
        == {"country_value=New"}
    )


def test_restart_skips_completed_layers_and_discards_partial_output(
    lake, monkeypatch, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "part-1.json").write_text(
        make_page_body("a", "b", country="x")
    )
    fail_refresh_in_silver(
        lake, monkeypatch, DeliveredFiles(), "monday", leftovers=True
    )
    assert not (tmp_path / "gold").exists()
    with pytest.raises(IncompleteTableError):
        lake.read("silver")

    files_before = [data_files(lake.path(layer)) for layer in ("landing", "bronze")]
    assert lake.refresh(DeliveredFiles(), "monday") == ["silver", "gold"]
    assert files_before == [
        data_files(lake.path(layer)) for layer in ("landing", "bronze")
    ]
    assert counts(lake) == {"X": 2}
    assert lake.refresh(DeliveredFiles(), "monday") == []


def test_restart_rebuilds_stale_layers_from_previous_run(spark, lake, monkeypatch):
    lake.refresh(pages(spark, "old"), "monday")
    fail_refresh_in_silver(
        lake, monkeypatch, pages(spark, "new"), "tuesday", leftovers=False
    )
    assert counts(lake) == {"Old": 2}
    assert lake.refresh(pages(spark, "new"), "tuesday") == ["silver", "gold"]
    assert counts(lake) == {"New": 2}


def test_failed_layer_aborts_run(spark, lake, tmp_path):
    with pytest.raises(NoRecordsError):
        lake.refresh(LoggedPages(make_response_df(spark, make_crawl(("", 500)))))
    assert not any((tmp_path / layer).exists() for layer in LAYERS[1:])


def test_feed_outage_fails_run_and_retry_refetches(spark, lake):
    monday_crawl = make_crawl(make_page_body("a", country="old"), "[]")
    lake.refresh(LoggedPages(make_response_df(spark, monday_crawl)), "monday")
    with pytest.raises(FailedFeedsError):
        responses = monday_crawl + make_crawl(("down", 500), run_date=day(2))
        lake.refresh(LoggedPages(make_response_df(spark, responses)), "tuesday")
    assert counts(lake) == {"Old": 1}
    assert lake.refresh(pages(spark, "new"), "tuesday") == list(LAYERS)
    assert counts(lake) == {"New": 2}


def test_rerun_ingests_only_previously_failed_feeds(spark, lake):
    def make_source(*first_pages):
        responses = [
            row
            for n, page in enumerate(first_pages)
            for row in make_crawl(page, "[]", feed_id=n)
        ]
        return LoggedPages(make_response_df(spark, responses))

    lake.refresh(make_source(make_page_body("a", country="x"), ("down", 503)), "monday")
    assert (
        lake.refresh(
            make_source(make_page_body("a", country="unasked"), ("down", 503)), "monday"
        )
        == []
    )
    recovered_source = make_source(
        make_page_body("a", country="unasked"), make_page_body("b", country="y")
    )
    assert lake.refresh(recovered_source, "monday", refetch=False) == []
    assert lake.refresh(recovered_source, "monday") == list(LAYERS)
    assert counts(lake) == {"X": 1, "Y": 1}


def test_missing_field_blocks_silver_and_gold_unless_optional(spark, lake):
    lake.refresh(pages(spark, "old"))
    files_before = [data_files(lake.path(layer)) for layer in ("silver", "gold")]
    drifted_source = LoggedPages(
        make_response_df(spark, make_crawl(make_page_body("a", nation="new"), "[]"))
    )
    for _ in range(2):
        with pytest.raises(SpecError, match="country"):
            lake.refresh(drifted_source)
    assert files_before == [
        data_files(lake.path(layer)) for layer in ("silver", "gold")
    ]
    assert counts(lake) == {"Old": 2}
    replace(lake, spec=replace(lake.spec, optional_fields=["country"])).refresh(
        drifted_source
    )
    assert counts(lake) == {"": 1}


def test_numbers_deduplicate_by_value_in_mixed_type_columns(spark, lake, capsys):
    body = """[
        {"country": "a", "longitude": 10}, {"country": "a", "longitude": 10.0},
        {"country": "b", "longitude": "3.5"}, {"country": "b", "longitude": "3.50"},
        {"country": "c", "phone": 12}, {"country": "c", "phone": 12.0},
        {"country": "c", "phone": 1.2e1}, {"country": "d", "phone": "x", "latitude": 1},
        {"country": "e", "latitude": null}, {"country": "e", "latitude": ""}]"""
    lake.refresh(
        LoggedPages(make_response_df(spark, make_crawl(body, "[]"))), show_bronze=True
    )
    assert counts(lake) == {"A": 1, "B": 2, "C": 1, "D": 1, "E": 2}
    assert "3.50" in capsys.readouterr().out


def test_string_field_inferred_as_numeric_in_bronze_is_string_in_gold(spark, lake):
    lake.refresh(
        LoggedPages(
            make_response_df(spark, make_crawl('[{"city": 7}, {"city": null}]', "[]"))
        )
    )
    assert lake.read("bronze").dtypes == [("city", "bigint")]
    assert collect_rows(lake.read("gold"), "city") == {("7",): 1, ("",): 1}


def test_empty_feed_does_not_overwrite_landing(spark, lake):
    lake.refresh(Records(make_raw_df(spark, {"id": "a"})), until="landing")
    files_before = data_files(lake.path("landing"))
    with pytest.raises(NoRecordsError):
        lake.refresh(Records(make_raw_df(spark)))
    assert data_files(lake.path("landing")) == files_before


def test_truncated_snapshot_is_rejected_between_bronze_and_silver(spark, lake):
    def refresh_with_volume_check(ids):
        source = Records(
            make_raw_df(spark, *({"id": id, "country": " x"} for id in ids))
        )
        lake.refresh(source, run_id=ids, until="bronze")
        validate_bronze_volume(spark, lake.path("bronze"), lake.path("silver"))
        lake.refresh(source, run_id=ids)

    refresh_with_volume_check("abcdef")
    with pytest.raises(TruncatedSnapshotError, match="'X' has 2 listings, down from 6"):
        refresh_with_volume_check("ab")
    assert counts(lake) == {"X": 6}
    refresh_with_volume_check("abc")
    assert counts(lake) == {"X": 3}


def test_mismatched_spec_is_rejected_before_writing(spark, lake, tmp_path):
    events = make_df(
        spark, [{"event_id": 1}], "event_id bigint, user_id bigint, value double"
    )
    with pytest.raises(SpecError, match="event_type"):
        replace(lake, spec=EVENTS).refresh(Records(events))
    assert list(tmp_path.iterdir()) == []


def test_lake_supports_any_hadoop_file_system(spark, configure, tmp_path):
    configure({"fs.viewfs.mounttable.test-lake.link./data": tmp_path.as_uri()})
    lake = Lake(spark, "viewfs://test-lake/data")
    lake.refresh(pages(spark, "x"))
    assert counts(lake) == {"X": 2}
    assert folders(tmp_path / "gold") == {"country_value=X"}
