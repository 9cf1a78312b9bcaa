import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from lauter.operators.cleaning import to_silver
from lauter.operators.counting import to_gold
from lauter.plans.changes import (
    apply_changes,
    get_latest_changes,
    update_gold,
    upsert_silver,
)
from lauter.plans.compaction import compact
from lauter.plans.gold import build_gold
from lauter.plans.silver import publish_silver, silver_table
from lauter.presets import LISTING_UPDATE_SCHEMA, LISTINGS
from lauter.queries.changes import DAILY_TABLE_SIZES_SQL, silver_table_upkeep
from lauter.sources.tables import Buckets
from tests.helpers import (
    NOON,
    assert_matches_sql,
    change,
    data_files,
    folders,
    make_df,
    make_listing,
    make_raw_df,
    collect_rows,
    make_silver_df,
    stage_metrics,
)

EXPECTED_MERGED_ROWS = {
    ("mover", "New"): 1,
    ("stays", "Shared"): 1,
    ("", "Quiet"): 1,
    ("added", "Shared"): 1,
}


@pytest.fixture
def silver(spark, tmp_path):
    ids = {
        "lone": ["mover"],
        "shared": ["gone", "stays"],
        None: ["gone"],
        "quiet": [""],
    }
    raw_df = make_raw_df(
        spark,
        *({"id": id, "country": country} for country in ids for id in ids[country]),
    )
    return publish_silver(raw_df, str(tmp_path / "silver"))


@pytest.fixture
def gold(spark, silver, tmp_path):
    return build_gold(spark, silver.path, str(tmp_path / "gold"))


@pytest.fixture
def updates(spark):
    rows = [
        change(1, "mover", country=" new"),
        change(2, "gone", is_deleted=True),
        change(3, "unknown", is_deleted=True, country="quiet"),
        change(4, "added", country="shared", city="Lornby"),
        change(5, "", country="quiet"),
    ]
    return make_df(spark, rows * 2, LISTING_UPDATE_SCHEMA)


def test_selects_latest_change_and_breaks_ties_by_highest_update_id(spark):
    rows = [
        change(1, "a", 5),
        change(2, "a", 5),
        change(3, "a", 4),
        change(4, "a", None),
    ]
    latest_df = get_latest_changes(
        make_df(spark, [*rows, change(5, "b", None)], LISTING_UPDATE_SCHEMA)
    )
    assert dict(latest_df.select("id_brewery", "update_id").collect()) == {
        "a": 2,
        "b": 5,
    }


def test_upsert_rewrites_affected_partitions_only(silver, updates):
    unaffected_files = data_files(f"{silver.path}/country_value=Quiet")
    for _ in range(2):
        upsert_silver(updates, silver.path)
        assert (
            collect_rows(silver.read(), "id_brewery", "country") == EXPECTED_MERGED_ROWS
        )
    assert folders(silver.path) == {
        f"country_value={country}" for country in ("New", "Shared", "Quiet")
    }
    assert data_files(f"{silver.path}/country_value=Quiet") == unaffected_files


def test_upsert_can_be_retried_after_interrupted_rewrite(
    silver, updates, stop_mid_rewrite
):
    with stop_mid_rewrite():
        upsert_silver(updates, silver.path)
    assert (
        collect_rows(
            upsert_silver(updates, silver.path).read(), "id_brewery", "country"
        )
        == EXPECTED_MERGED_ROWS
    )


def test_gold_update_is_idempotent_on_retry(silver, gold, updates, stop_mid_rewrite):
    with stop_mid_rewrite():
        update_gold(updates, silver.path, gold.path, "2025/03/01")
    for _ in range(2):
        update_gold(updates, silver.path, gold.path, "2025/03/01")
    recomputed_df = to_gold(upsert_silver(updates, silver.path).read(), LISTINGS)
    assert collect_rows(gold.read()) == collect_rows(recomputed_df)
    assert folders(gold.path) == folders(silver.path)


def test_incremental_gold_matches_full_recompute(spark, silver, gold, updates):
    later_df = make_df(
        spark, [change(9, "stays", country="new")], LISTING_UPDATE_SCHEMA
    )
    for batch_id, batch_df in [
        ("first", updates),
        ("second", later_df),
        ("second", later_df),
    ]:
        apply_changes(batch_df, silver.path, gold.path, batch_id)
    assert collect_rows(gold.read()) == collect_rows(to_gold(silver.read(), LISTINGS))
    assert ("New", 2) in collect_rows(gold.read(), "country", "total_breweries")


def test_replayed_batch_does_not_revert_newer_changes(spark, silver, gold, updates):
    later_df = make_df(
        spark, [change(9, "mover", 1, country="newer")], LISTING_UPDATE_SCHEMA
    )
    for batch_id, batch_df in [
        ("first", updates),
        ("second", later_df),
        ("first", updates),
    ]:
        apply_changes(batch_df, silver.path, gold.path, batch_id)
    assert ("mover", "Newer") in collect_rows(silver.read(), "id_brewery", "country")
    assert collect_rows(gold.read()) == collect_rows(to_gold(silver.read(), LISTINGS))


def test_late_arriving_change_does_not_restore_deleted_listing(spark, silver):
    for update in (
        change(2, "stays", 9, is_deleted=True),
        change(3, "stays", 5, country="shared"),
    ):
        upsert_silver(make_df(spark, [update], LISTING_UPDATE_SCHEMA), silver.path)
    assert ("stays",) not in collect_rows(silver.read(), "id_brewery")


def test_shuffled_batches_match_single_batch_result(spark, tmp_path):
    rng = random.Random(8)
    raw_df = make_raw_df(
        spark, *({"id": str(n % 12), "country": "xyz"[n % 3]} for n in range(20))
    )
    changes = [
        change(
            n,
            str(n % 15),
            rng.choice([None, 1, 2]),
            n % 4 == 0,
            country="wxy"[n // 2 % 3],
        )
        for n in range(50)
    ]
    expected_silver = publish_silver(raw_df, str(tmp_path / "whole"))
    upsert_silver(make_df(spark, changes, LISTING_UPDATE_SCHEMA), expected_silver.path)

    silver = silver_table(
        spark, str(tmp_path / "silver"), buckets=Buckets("id_brewery", 2)
    )
    silver.overwrite(to_silver(raw_df, LISTINGS))
    gold = build_gold(spark, silver.path, str(tmp_path / "gold"))
    shuffled = rng.sample(changes + changes[:10], 60)
    for batch_id in range(3):
        batch_df = make_df(spark, shuffled[batch_id::3], LISTING_UPDATE_SCHEMA)
        apply_changes(batch_df, silver.path, gold.path, str(batch_id))
    assert collect_rows(silver.read()) == collect_rows(expected_silver.read())
    assert collect_rows(gold.read()) == collect_rows(
        to_gold(expected_silver.read(), LISTINGS)
    )


def test_single_change_rewrites_one_bucket_of_large_partition(spark, tmp_path):
    raw_df = make_raw_df(
        spark, *({"id": str(n), "country": "large"} for n in range(500))
    )
    silver = silver_table(spark, str(tmp_path), buckets=Buckets("id_brewery", 16))
    silver.overwrite(to_silver(raw_df, LISTINGS))
    files_before = data_files(tmp_path / "country_value=Large")
    update_df = make_df(
        spark, [change(1, "7", country="large", name="New")], LISTING_UPDATE_SCHEMA
    )
    assert collect_rows(upsert_silver(update_df, silver.path).read(), "name") == {
        ("",): 499,
        ("New",): 1,
    }
    assert (
        len(files_before.items() & data_files(tmp_path / "country_value=Large").items())
        == 15
    )


def test_sparse_daily_changes_avoid_full_table_rewrites(spark, tmp_path):
    updates = [
        {
            **change(n, str(n * 50), country="y"),
            "logged_at": NOON + dt.timedelta(days=n % 3),
        }
        for n in range(60)
    ]
    bronze_records = ({"id": str(n), "country": "x"} for n in range(1500, 3000))
    tables = {
        "silver_listings": make_silver_df(
            spark, [make_listing(str(n), country="X") for n in range(1500)]
        ),
        "bronze_listings": make_raw_df(spark, *bronze_records),
        "listing_updates": make_df(spark, updates, LISTING_UPDATE_SCHEMA),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")

    def run_maintenance():
        sizes_df = silver_table_upkeep(spark, str(tmp_path))
        assert_matches_sql(sizes_df, str(tmp_path), DAILY_TABLE_SIZES_SQL)

    # Each row is written once on ingestion and twice by compaction. All merges combined write
    # fewer rows than one full table rewrite.
    assert (
        3000
        <= sum(stage.outputRecords() for stage in stage_metrics(spark, run_maintenance))
        < 4 * 3000
    )


def test_table_stays_plain_parquet_after_expected_and_unexpected_changes(
    spark, tmp_path
):
    raw_df = make_raw_df(
        spark, *({"id": str(n), "country": "large"} for n in range(100))
    )
    silver = silver_table(spark, str(tmp_path), buckets=Buckets("id_brewery", 1))
    silver.overwrite(to_silver(raw_df, LISTINGS))
    rows_before = collect_rows(silver.read())
    changing_ids_df = spark.range(10).selectExpr("string(id) AS id_brewery")
    compact(silver, 1000, changing=changing_ids_df)
    assert collect_rows(silver.read()) == rows_before

    cold_bucket_dir = tmp_path / "country_value=Large" / "key_bucket=0"
    files_before = data_files(cold_bucket_dir)
    for id, is_expected in [("7", True), ("new", True), ("70", False)]:
        update_df = make_df(
            spark, [change(1, id, country="large", name="New")], LISTING_UPDATE_SCHEMA
        )
        upsert_silver(update_df, silver.path)
        assert (data_files(cold_bucket_dir) == files_before) == is_expected
    deletes_df = to_silver(raw_df.filter("id IN ('8', '80')"), LISTINGS)
    silver.merge(deletes_df.select("id_brewery", "country_value"), deletes_df.limit(0))
    assert collect_rows(spark.read.parquet(silver.path), "name") == {
        ("",): 96,
        ("New",): 3,
    }

    compact(silver, 1000, changing=changing_ids_df.limit(0))
    assert collect_rows(silver.read_with_buckets(), "name", "key_bucket") == {
        ("", 0): 96,
        ("New", 0): 3,
    }
