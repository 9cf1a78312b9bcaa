import pytest
from pyspark.sql import functions as F

from lauter.operators.versions import SNAPSHOT_DATE_COLUMN, collect_snapshot_dates
from lauter.plans.history import as_of, backfill_gold, build_history, merge_snapshot
from lauter.queries.inputs import read_input
from lauter.reports.snapshots import daily_changes
from tests.helpers import (
    SNAPSHOT_SCHEMA,
    data_files,
    day,
    make_df,
    make_raw_df,
    collect_rows,
)


def make_snapshots_df(spark, rows_by_day):
    rows = [
        {**row, SNAPSHOT_DATE_COLUMN: day(day_number)}
        for day_number, rows in rows_by_day.items()
        for row in rows
    ]
    return make_df(spark, rows, SNAPSHOT_SCHEMA)


def spans(history):
    return collect_rows(history.read(), "id_brewery", "valid_from", "valid_to")


def test_incremental_merge_matches_full_history_build(spark, odd_dir, tmp_path):
    snapshots_df = read_input(spark, odd_dir, "listing_snapshots")
    snapshot_dates = collect_snapshot_dates(snapshots_df)
    for snapshot_date in [*snapshot_dates, snapshot_dates[-1]]:
        daily_df = snapshots_df.filter(F.col(SNAPSHOT_DATE_COLUMN) == snapshot_date)
        merged = merge_snapshot(daily_df, snapshot_date, str(tmp_path / "daily"))
    assert collect_rows(merged.read()) == collect_rows(
        build_history(snapshots_df, str(tmp_path / "all")).read()
    )


def test_as_of_returns_point_in_time_rows(spark, tmp_path):
    a, b = {"id": "a"}, {"id": "b"}
    history_df = build_history(
        make_snapshots_df(spark, {2: [a], 4: [b], 5: [a, b]}), str(tmp_path)
    ).read()
    ids_per_day = [
        sorted(row[0] for row in as_of(history_df, day(n)).collect())
        for n in range(1, 7)
    ]
    assert ids_per_day == [[], ["a"], ["a"], ["b"], ["a", "b"], ["a", "b"]]


def test_corrected_snapshot_replaces_previous_merge_for_same_date(spark, tmp_path):
    initial_df = make_snapshots_df(
        spark, {1: [{"id": "a"}, {"id": "old"}], 2: [{"id": "a"}]}
    )
    build_history(initial_df, str(tmp_path))
    closed_version_files = data_files(tmp_path / "valid_to=2025-03-02")
    merge_snapshot(make_raw_df(spark, {"id": "wrong"}), day(5), str(tmp_path))
    history = merge_snapshot(make_raw_df(spark, {"id": "a"}), day(5), str(tmp_path))
    assert spans(history) == {("a", day(1), None): 1, ("old", day(1), day(2)): 1}
    assert (
        closed_version_files
        and data_files(tmp_path / "valid_to=2025-03-02") == closed_version_files
    )


def test_rejects_snapshot_older_than_latest_change(spark, tmp_path):
    build_history(
        make_snapshots_df(spark, {1: [{"id": "a"}], 3: [{"id": "b"}]}), str(tmp_path)
    )
    with pytest.raises(ValueError, match="after 2025-03-02"):
        merge_snapshot(make_raw_df(spark, {"id": "a"}), day(2), str(tmp_path))


def test_values_swapped_between_rows_report_change_with_no_changed_fields(spark):
    before = [
        {"id": "a", "name": "x", "city": "1"},
        {"id": "a", "name": "y", "city": "2"},
    ]
    after = [
        {"id": "a", "name": "x", "city": "2"},
        {"id": "a", "name": "y", "city": "1"},
    ]
    changes_df = daily_changes(make_snapshots_df(spark, {1: before, 4: after}))
    assert collect_rows(changes_df) == {(day(4), "a", day(1), "changed", ""): 1}


def test_detects_changed_removed_and_added_for_multi_row_id(spark):
    x = {"id": "a", "name": "x"}
    y = {"id": "a", "name": "y"}
    other = {"id": "b"}
    rows_by_day = {
        1: [x, y, y, other],
        2: [x, other],
        3: [other],
        5: [x, y, other],
        6: [other],
    }
    assert collect_rows(daily_changes(make_snapshots_df(spark, rows_by_day))) == {
        (day(2), "a", day(1), "changed", "name"): 1,
        (day(3), "a", day(2), "removed", ""): 1,
        (day(5), "a", day(3), "added", ""): 1,
        (day(6), "a", day(5), "removed", ""): 1,
    }


def test_backfill_adds_missing_dates_and_overwrites_requested_dates(spark, tmp_path):
    one_row = [{"id": "a"}]
    two_rows = [{"id": "a"}, {"id": "b"}]
    backfill_gold(make_snapshots_df(spark, {1: one_row, 2: one_row}), str(tmp_path))
    first_day_files = data_files(tmp_path / "snapshot_date=2025-03-01")
    updated_df = make_snapshots_df(spark, {1: two_rows, 2: two_rows, 4: two_rows})
    gold = backfill_gold(updated_df, str(tmp_path))
    assert collect_rows(
        gold.read(), F.day(SNAPSHOT_DATE_COLUMN), "total_breweries"
    ) == {(1, 1): 1, (2, 1): 1, (4, 2): 1}
    backfill_gold(updated_df, str(tmp_path), days=[day(2)])
    assert collect_rows(
        gold.read(), F.day(SNAPSHOT_DATE_COLUMN), "total_breweries"
    ) == {(1, 1): 1, (2, 2): 1, (4, 2): 1}
    assert data_files(tmp_path / "snapshot_date=2025-03-01") == first_day_files
