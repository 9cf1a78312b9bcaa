"""Compare query results with their reference SQL on DuckDB, where a SQL equivalent exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lauter.queries import (
    changes,
    counts,
    estimates,
    feeds,
    landing_files,
    layers,
    matching,
    models,
    places,
    quality,
    snapshots,
    steps,
    streams,
)
from tests.helpers import assert_matches_sql

STATEMENTS = {
    layers.breweries_by_location: layers.BREWERIES_BY_LOCATION_SQL,
    layers.landing_layer: layers.LANDED_RECORDS_SQL,
    layers.silver_layer: layers.SILVER_ROWS_SQL,
    layers.gold_layer: layers.GOLD_COUNTS_SQL,
    layers.full_refresh: layers.GOLD_FROM_PAGES_SQL,
    layers.guarded_daily_refresh: layers.GUARDED_RUNS_SQL,
    layers.events_feed_refresh: layers.EVENT_COUNTS_SQL,
    layers.object_store_layers: layers.BREWERIES_BY_LOCATION_SQL,
    layers.json_snapshot_export: layers.BRONZE_ROWS_SQL,
    layers.silver_country_scan: layers.SELECTED_COUNTRY_ROWS_SQL,
    layers.gold_sorted_export: layers.NUMBERED_COUNTS_SQL,
    steps.page_flatten: steps.CRAWLED_RECORDS_SQL,
    steps.json_sink: steps.SILVER_LISTINGS_SQL,
    steps.parquet_sink: steps.RAW_LISTINGS_SQL,
    steps.parquet_scan: steps.RAW_LISTINGS_SQL,
    steps.partitioned_sink: steps.PARTITIONED_COUNTS_SQL,
    steps.partitioned_scan: steps.PARTITIONED_SILVER_SQL,
    steps.select_rename: steps.RENAMED_LISTINGS_SQL,
    steps.fill_strings: steps.FILLED_TEXT_SQL,
    steps.fill_numeric: steps.FILLED_COORDINATES_SQL,
    steps.partition_key: steps.PARTITIONED_SILVER_SQL,
    steps.dedup_rows: steps.DISTINCT_LISTINGS_SQL,
    steps.group_count: steps.GROUP_COUNTS_SQL,
    steps.sort_keys: steps.SORTED_LISTINGS_SQL,
    steps.trim_text: steps.TRIMMED_COUNTRY_SQL,
    steps.title_case: steps.TITLE_CASE_COUNTRY_SQL,
    feeds.paged_source: feeds.CRAWL_OUTCOMES_SQL,
    feeds.daily_run_outcomes: feeds.DAILY_RUNS_SQL,
    feeds.fetch_failure_report: feeds.FAILED_REQUESTS_SQL,
    feeds.page_shift_audit: feeds.PAGE_SHIFTS_SQL,
    landing_files.landing_file_validation: landing_files.FILE_VALIDATION_SQL,
    landing_files.bronze_schema_inference: landing_files.INFERRED_SCHEMA_SQL,
    landing_files.schema_drift_report: landing_files.SCHEMA_DRIFT_SQL,
    landing_files.bronze_declared_schema: landing_files.DECLARED_RECORDS_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.layer_reconciliation: quality.ROW_RECONCILIATION_SQL,
    quality.silver_quality_gate: quality.QUALITY_GATE_SQL,
    quality.country_spelling_report: quality.COUNTRY_SPELLINGS_SQL,
    quality.city_spelling_report: quality.CITY_SPELLINGS_SQL,
    quality.id_conflict_report: quality.ID_CONFLICTS_SQL,
    quality.silver_one_row_per_id: quality.BEST_ROWS_SQL,
    changes.silver_upsert: changes.MERGED_SILVER_SQL,
    changes.gold_incremental_update: changes.UPDATED_COUNTS_SQL,
    changes.silver_table_upkeep: changes.DAILY_TABLE_SIZES_SQL,
    changes.update_lateness_report: changes.UPDATE_LATENESS_SQL,
    changes.silver_snapshot_overwrite: changes.OVERWRITE_COUNTS_SQL,
    changes.silver_country_reload: changes.RELOADED_SILVER_SQL,
    snapshots.snapshot_diff: snapshots.DAILY_CHANGES_SQL,
    snapshots.listing_history: snapshots.LISTING_HISTORY_SQL,
    snapshots.listings_as_of: snapshots.VALID_LISTINGS_SQL,
    snapshots.gold_daily_backfill: snapshots.DATED_COUNTS_SQL,
    snapshots.snapshot_volume_gate: snapshots.COUNTRY_VOLUMES_SQL,
    snapshots.type_transitions: snapshots.TYPE_CHANGES_SQL,
    counts.gold_distinct_breweries: counts.DISTINCT_COUNTS_SQL,
    counts.gold_tidy_locations: counts.NORMALIZED_COUNTS_SQL,
    counts.gold_location_rollup: counts.LOCATION_ROLLUP_SQL,
    counts.gold_type_mix: counts.TYPE_MIX_SQL,
    counts.top_cities_per_country: counts.TOP_CITIES_SQL,
    places.gold_map_grid: places.MAP_GRID_SQL,
    places.coordinate_repair: places.REPAIRED_COORDINATES_SQL,
    places.brewery_districts: places.DISTRICTS_SQL,
    matching.similar_name_pairs: matching.SIMILAR_NAMES_SQL,
    matching.linked_listing_groups: matching.LINKED_GROUPS_SQL,
    streams.stream_crawl_completion: streams.COMPLETE_CRAWLS_SQL,
    streams.stream_fetch_health: streams.FETCH_HEALTH_SQL,
    streams.stream_landing_to_bronze: streams.FILE_RECORDS_SQL,
    streams.stream_silver_layer: streams.SILVER_ROWS_SQL,
    streams.stream_gold_counts: streams.GOLD_COUNTS_SQL,
    streams.stream_current_listings: streams.CURRENT_LISTINGS_SQL,
}
QUERIES_WITHOUT_REFERENCE_SQL = [
    layers.bronze_preview,
    places.nearest_brewery,
    estimates.approx_distinct_breweries,
    estimates.approx_heavy_locations,
    estimates.approx_coordinate_bounds,
    estimates.country_review_sample,
    models.service_regions,
    models.brewery_type_model,
    models.missing_country_model,
    models.duplicate_match_model,
    models.resolved_breweries,
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")

    def compare(session, query, data_dir):
        assert_matches_sql(query(session, data_dir), data_dir, STATEMENTS[query])

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.function is test_against_sql:
            query, tables = (
                item.callspec.params["query"],
                item.callspec.params["tables"],
            )
            session = non_utc_session if tables == "odd_dir" else spark
            data_dir = request.getfixturevalue(tables)
            futures[query, tables] = pool.submit(compare, session, query, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_against_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_REFERENCE_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
