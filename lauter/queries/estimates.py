"""Approximate aggregations and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.queries.inputs import read_input
from lauter.reports import estimates


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct listing counts per country."""
    return estimates.distinct_ids_by_day(
        read_input(spark, data_dir, "listing_snapshots")
    )


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations that account for at least 0.5% of the raw rows."""
    return estimates.heavy_hitter_locations(
        read_input(spark, data_dir, "bronze_listings")
    )


def approx_coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th coordinate percentiles per country, for map extents."""
    return estimates.coordinate_percentiles(
        read_input(spark, data_dir, "silver_listings")
    )


def country_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 listings per country for manual review."""
    return estimates.sample_per_country(read_input(spark, data_dir, "silver_listings"))
