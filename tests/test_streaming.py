"""Test streaming jobs with out-of-order micro-batches and replay of the last batch on restart."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from lauter import presets
from lauter.plans.changes import upsert_silver
from lauter.plans.compaction import compact
from lauter.plans.gold import gold_table
from lauter.plans.silver import publish_silver, silver_table
from lauter.queries import streams
from lauter.sources.pages import CRAWL_KEYS, RESPONSE_SCHEMA
from lauter.streaming import feeds, layers
from lauter.streaming.running import run_available_now, parquet_stream
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    change,
    data_files,
    make_df,
    make_page_body,
    make_raw_df,
    make_response,
    collect_rows,
)


class StreamInputDir:
    """An input directory that feeds Parquet files to a streaming job under test."""

    def __init__(self, spark, root, schema, job_factory):
        self.folder = root / "inbox"
        self.checkpoint = root / "checkpoint"
        self.schema = schema
        self.folder.mkdir()
        self.job = job_factory(parquet_stream(spark, str(self.folder), schema))

    def deliver(self, rows):
        table = arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        self.restart()

    def restart(self):
        run_available_now(self.job, str(self.checkpoint))

    def deliver_shuffled(self, data_dir, table_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(table.num_rows), table.num_rows
        )
        self.deliver(table.take(shuffled_indices[0::3]))
        self.deliver(table.take(shuffled_indices[1::3]))
        self.forget_commit(1)
        self.deliver(table.take(shuffled_indices[2::3]))

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a failure between write and commit."""
        for commit_file in (self.checkpoint / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def inbox(spark, tmp_path, out):
    def make_source(schema, job, *extra_paths):
        return StreamInputDir(
            spark, tmp_path, schema, lambda df: job(df, out, *extra_paths)
        )

    return make_source


def test_bronze_ingests_each_file_exactly_once(spark, inbox, out, odd_dir):
    source = inbox(
        presets.LANDING_FILE_SCHEMA, layers.append_to_bronze, f"{out}-quarantine"
    )
    source.deliver_shuffled(odd_dir, "landing_files")
    assert_matches_sql(spark.read.parquet(out), odd_dir, streams.FILE_RECORDS_SQL)
    quarantined = collect_rows(spark.read.parquet(f"{out}-quarantine"), "file_id")
    assert quarantined == {(file_id,): 1 for file_id in range(7, 19)}


def test_silver_deduplicates_across_batches(spark, inbox, out, odd_dir):
    source = inbox(presets.RAW_LISTING_SCHEMA, layers.append_to_silver)
    source.deliver_shuffled(odd_dir, "bronze_listings")
    assert_matches_sql(
        silver_table(spark, out).read(), odd_dir, streams.SILVER_ROWS_SQL
    )


def test_silver_batch_limits_files_per_partition(inbox, out):
    source = inbox(
        presets.RAW_LISTING_SCHEMA, partial(layers.append_to_silver, files_per_folder=2)
    )
    source.deliver([{"id": str(i), "country": "x"} for i in range(100)])
    assert 1 <= len(data_files(out)) <= 2


def test_silver_supports_interleaved_streaming_and_batch_writes(spark, inbox, out):
    silver = publish_silver(make_raw_df(spark, {"id": "built", "country": "x"}), out)
    source = inbox(presets.RAW_LISTING_SCHEMA, layers.append_to_silver)
    source.deliver([{"id": "kept", "country": "x"}, {"id": "gone", "country": "x"}])
    compact(silver, max_file_rows=100)
    delete_df = make_df(
        spark, [change(1, "gone", is_deleted=True)], presets.LISTING_UPDATE_SCHEMA
    )
    upsert_silver(delete_df, out)
    source.forget_commit(0)
    source.deliver([{"id": "gone", "country": "x"}, {"id": "later", "country": "y"}])
    assert collect_rows(silver.read(), "id_brewery") == {
        ("built",): 1,
        ("kept",): 1,
        ("later",): 1,
    }


def test_new_checkpoint_preserves_existing_bronze_rows(spark, tmp_path_factory, out):
    job = partial(
        layers.append_to_bronze, bronze_path=out, quarantine_path=f"{out}-quarantine"
    )
    for name in ("old", "new"):
        source = StreamInputDir(
            spark, tmp_path_factory.mktemp(name), presets.LANDING_FILE_SCHEMA, job
        )
        source.deliver([{"file_id": 1, "content": make_page_body(name)}])
    assert collect_rows(spark.read.parquet(out), "id") == {("old",): 1, ("new",): 1}


def test_gold_counts_each_row_exactly_once(spark, inbox, out, odd_dir):
    source = inbox(presets.SILVER_LISTING_SCHEMA, layers.maintain_gold)
    source.deliver_shuffled(odd_dir, "silver_listings")
    assert_matches_sql(gold_table(spark, out).read(), odd_dir, streams.GOLD_COUNTS_SQL)


def test_current_rows_are_independent_of_arrival_order(spark, inbox, out, odd_dir):
    source = inbox(presets.LISTING_UPDATE_SCHEMA, layers.maintain_current_rows)
    source.deliver_shuffled(odd_dir, "listing_updates")
    current_df = layers.read_current_rows(spark, out).drop("country_value")
    assert_matches_sql(current_df, odd_dir, streams.CURRENT_LISTINGS_SQL)


def test_complete_crawls_are_independent_of_arrival_order(spark, inbox, out, odd_dir):
    source = inbox(RESPONSE_SCHEMA, feeds.maintain_complete_crawls, f"{out}-verdicts")
    source.deliver_shuffled(odd_dir, "api_pages")
    crawls_df = feeds.complete_crawls_table(spark, out).read()
    crawls_df = crawls_df.select(*CRAWL_KEYS, "page_count", "records", "completed_at")
    assert_matches_sql(crawls_df, odd_dir, streams.COMPLETE_CRAWLS_SQL)


def test_fetch_health_counts_each_request_exactly_once(spark, inbox, out, odd_dir):
    inbox(RESPONSE_SCHEMA, feeds.maintain_fetch_health).deliver_shuffled(
        odd_dir, "api_pages"
    )
    health_df = feeds.health_table(spark, out).read().drop("window_date")
    assert_matches_sql(health_df, odd_dir, streams.FETCH_HEALTH_SQL)


def test_late_responses_complete_update_and_retract_crawl(spark, inbox, out):
    source = inbox(RESPONSE_SCHEMA, feeds.maintain_complete_crawls, f"{out}-verdicts")
    steps = [
        (make_response(2, "[]"), []),
        (make_response(1, make_page_body("a")), [1]),
        (make_response(1, make_page_body("a", "b")), [2]),
        (make_response(2, "", 500), []),
    ]
    for response, expected_counts in steps:
        source.deliver([response])
        crawls = feeds.complete_crawls_table(spark, out).read().collect()
        assert [row.records for row in crawls] == expected_counts


def test_tombstone_survives_interrupted_rewrite_and_stale_update(
    spark, inbox, out, stop_mid_rewrite
):
    job = partial(layers.maintain_current_rows, batches_per_sweep=2)
    source = inbox(presets.LISTING_UPDATE_SCHEMA, job)
    source.deliver([change(1, "a", 1), change(2, "b", 1), change(3, "c", 1)])
    with stop_mid_rewrite():
        source.deliver([change(4, "a", 9, is_deleted=True)])
    source.deliver([change(5, "a", 5)])
    assert collect_rows(layers.read_current_rows(spark, out), "id_brewery") == {
        ("b",): 1,
        ("c",): 1,
    }
    assert set(collect_rows(silver_table(spark, out).read(), "update_id")) == {
        (2,),
        (3,),
        (4,),
        (5,),
    }


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bronze_listings"):
        streams.stream_silver_layer(spark, str(tmp_path))
