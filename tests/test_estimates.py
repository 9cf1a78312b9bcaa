"""Tests that validate approximate aggregates, samples and previews against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lauter.queries import estimates, layers, sql, steps
from lauter.queries.inputs import read_input
from lauter.reports.estimates import heavy_hitter_locations, sample_per_country
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, statement):
    """Run the SQL statement and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_ids = query_exact_values(
        data_dir,
        f"""SELECT snapshot_date, {sql.tidied("country")}, list(DISTINCT id)
            FROM listing_snapshots WHERE id <> '' GROUP BY 1, 2""",
    )
    actual = estimates.approx_distinct_breweries(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact_ids)
    for snapshot_date, country, daily_count, cumulative_count in actual:
        cumulative_ids = {
            id
            for (d, c), ids in exact_ids.items()
            if c == country and d <= snapshot_date
            for id in ids
        }
        assert daily_count == pytest.approx(
            len(exact_ids[snapshot_date, country]), rel=0.05
        )
        assert cumulative_count == pytest.approx(len(cumulative_ids), rel=0.05)


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    actual = {row[:3]: row.estimated_rows for row in result_df.collect()}
    assert {
        location for location, count in exact_counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for location, estimate in actual.items():
        assert exact_counts[location] >= 0.004 * total
        assert abs(estimate - exact_counts[location]) <= 0.001 * total


def test_heavy_hitter_locations_are_within_error_bounds(spark, data_dir):
    listings_sql = f"(SELECT {sql.CLEANED_COLUMNS} FROM bronze_listings)"
    statement = f"SELECT country, state_province, city, count(*) FROM {listings_sql} GROUP BY ALL"
    assert_heavy_hitters(
        estimates.approx_heavy_locations(spark, data_dir),
        query_exact_values(data_dir, statement),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    slot = F.col("id") % 10_000
    city = (
        F.when(slot < 3300, "hot").when(slot < 3350, "just").when(slot < 3389, "under")
    )
    locations_df = spark.range(0, 200_000, numPartitions=6).select(
        F.lit("X").alias("country"),
        F.lit("").alias("state_province"),
        F.coalesce(city, F.col("id").cast("string")).alias("city"),
    )
    exact_counts = Counter(
        ("X", "", city) for city in locations_df.toArrow()["city"].to_pylist()
    )
    assert_heavy_hitters(heavy_hitter_locations(locations_df), exact_counts)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    values = query_exact_values(
        data_dir,
        f"""SELECT country, axis, list(value ORDER BY value)
            FROM (FROM silver_listings WHERE {sql.HAS_VALID_COORDINATES})
            UNPIVOT (value FOR axis IN (longitude, latitude)) GROUP BY 1, 2""",
    )
    actual = estimates.approx_coordinate_bounds(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, p) for k in values for p in (1, 50, 99)
    )
    for country, axis, percentile, count, estimate in actual:
        sorted_values = values[country, axis]
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert count == len(sorted_values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


COUNTRY_IDS_SQL = """
    SELECT country, list_sort(list(DISTINCT id_brewery))
    FROM silver_listings WHERE id_brewery <> '' GROUP BY 1"""


def test_stratified_sample_has_expected_sizes_and_weights(spark, data_dir):
    ids = query_exact_values(data_dir, COUNTRY_IDS_SQL)
    sample = estimates.country_review_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[:1] for row in sample) == {
        key: min(50, len(ids[key])) for key in ids
    }
    for country, id_brewery, population, weight in sample:
        assert id_brewery in ids[(country,)]
        assert population == len(ids[(country,)])
        assert weight == population / min(50, population)


def test_stratified_sample_is_uniform_and_deterministic(spark, sample_dir):
    ids = query_exact_values(sample_dir, COUNTRY_IDS_SQL)
    silver_df = read_input(spark, sample_dir, "silver_listings")
    sample = collect_rows(sample_per_country(silver_df))
    relative_ranks = [
        (ids[(c,)].index(id) + 1) / size for c, id, size, _ in sample if size > 50
    ]
    assert 0.4 < mean(relative_ranks) < 0.6
    assert (
        collect_rows(
            sample_per_country(silver_df.union(silver_df.limit(500)).repartition(5))
        )
        == sample
    )
    assert collect_rows(sample_per_country(silver_df, seed=1)) != sample


@pytest.mark.parametrize("query", [layers.bronze_preview, steps.preview])
def test_preview_returns_unmodified_rows(spark, data_dir, query):
    preview_df = query(spark, data_dir)
    source_df = read_input(spark, data_dir, "bronze_listings").select(
        *preview_df.columns
    )
    row_counts = Counter(map(repr, preview_df.collect()))
    assert row_counts.total() == 20
    assert row_counts <= Counter(map(repr, source_df.collect()))
