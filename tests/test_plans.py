"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lauter.operators.joins import join_lookup
from lauter.operators.ordering import sort_rows
from lauter.plans.history import backfill_gold
from lauter.queries import counts, estimates, feeds, landing_files, layers, steps
from lauter.queries.inputs import read_input
from lauter.reports.landing_files import validate_files
from lauter.sources.pages import classify_responses, crawl_outcomes
from lauter.sources.tables import Table
from lauter.workspace import ScratchDir
from tests.helpers import data_files, day, executed_plan

# Lower the thresholds so that Spark plans a small table like a large one.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(LARGE_DATA_CONF)
    df = make_skewed_df(spark).toDF("key", "value")
    lookup_df = (
        df.groupBy("key").agg(F.max("value").alias("top")).filter("top % 7 != 3")
    )
    aggregated_df = join_lookup(df, lookup_df, ["key"], how).groupBy("key").min()
    assert "skew=true" in executed_plan(aggregated_df)


def test_hot_key_is_sorted_by_multiple_tasks(spark, configure):
    configure(LARGE_DATA_CONF)
    sorted_df = sort_rows(make_skewed_df(spark), ["key"]).select(
        "*", F.spark_partition_id()
    )
    assert len({row[-1] for row in sorted_df.collect() if row.key == 0}) >= 4


def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure(LARGE_DATA_CONF)
    df = make_skewed_df(spark).toDF("key", "value").filter("key < 3")
    Table(spark, str(tmp_path), "key").overwrite(df)
    assert len(data_files(tmp_path / "key=0")) >= 4
    # Key 1 shares the hot key's shuffle partition and is split along with it; key 2 does not.
    assert len(data_files(tmp_path / "key=1")) <= len(data_files(tmp_path / "key=0"))
    assert len(data_files(tmp_path / "key=2")) == 1


def test_group_count_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = executed_plan(steps.group_count(spark, sample_dir))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == ["brewery_type", "city", "state_province", "country"]
    assert plan.count("Exchange") == plan.count("partial_count") == 1


def test_deduplicates_before_and_after_shuffle(spark, sample_dir):
    plan = executed_plan(steps.dedup_rows(spark, sample_dir))
    assert re.findall("Aggregate|Exchange", plan) == [
        "Aggregate",
        "Exchange",
        "Aggregate",
    ]


def test_country_scan_prunes_partitions(spark, sample_dir):
    plan = executed_plan(layers.silver_country_scan(spark, sample_dir))
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]*country_value", plan
    )


def test_single_day_backfill_pushes_down_date_filter(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans, original_store = [], ScratchDir.store

    def capture_plan(scratch, df):
        plans.append(executed_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchDir, "store", capture_plan)
    backfill_gold(
        read_input(spark, sample_dir, "listing_snapshots"), str(tmp_path), days=[day(2)]
    )
    [plan] = plans
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(snapshot_date,2025-03-02", plan)


@pytest.mark.parametrize(
    "query", [counts.top_cities_per_country, estimates.country_review_sample]
)
def test_group_limits_apply_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.paged_source,
        feeds.daily_run_outcomes,
        feeds.page_shift_audit,
        landing_files.landing_file_validation,
        landing_files.bronze_schema_inference,
    ],
)
def test_json_is_parsed_once_in_jvm(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_page_and_file_validation_does_not_shuffle_payloads(spark, sample_dir):
    responses = read_input(spark, sample_dir, "api_pages")
    plan = executed_plan(crawl_outcomes(classify_responses(responses)))
    assert "body#" not in plan[: plan.rindex("partial_max_by")]
    files = read_input(spark, sample_dir, "landing_files")
    assert "Exchange" not in executed_plan(validate_files(files))
