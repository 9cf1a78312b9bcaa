"""Machine learning jobs. Results flag the holdout examples so accuracy can be measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.models.duplicates import resolve_duplicates, score_pairs
from lauter.models.labels import predict_countries, predict_types
from lauter.models.regions import cluster_regions
from lauter.queries.inputs import read_input


def service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries into twelve compact regions by their coordinates."""
    return cluster_regions(read_input(spark, data_dir, "silver_listings"))


def brewery_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brewery type for every listing, including those with a blank type in Gold."""
    return predict_types(read_input(spark, data_dir, "silver_listings"))


def missing_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for every listing, including those in the blank partition."""
    return predict_countries(read_input(spark, data_dir, "silver_listings"))


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each candidate pair of listings is the same brewery."""
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    return score_pairs(pairs, read_input(spark, data_dir, "silver_listings")).drop(
        "id_a", "id_b"
    )


def resolved_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to the canonical id of its brewery."""
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    return resolve_duplicates(pairs, read_input(spark, data_dir, "silver_listings"))
