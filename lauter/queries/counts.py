"""Additional aggregations of brewery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.presets import LISTINGS
from lauter.queries import sql
from lauter.queries.inputs import read_input
from lauter.reports import counts

DISTINCT_COUNTS_SQL = f"""
    SELECT {sql.GOLD_KEYS}, count(*) AS total_breweries,
           count(DISTINCT ({sql.SILVER_COLUMNS})) AS distinct_rows,
           count(DISTINCT nullif(id_brewery, '')) AS distinct_ids
    FROM silver_listings GROUP BY ALL"""


def gold_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct rows and distinct IDs for each Gold group."""
    return counts.distinct_counts(read_input(spark, data_dir, "silver_listings"))


NORMALIZED_COUNTS_SQL = f"""
    SELECT {", ".join(f"{sql.tidied(f's.{key}')} AS {key}" for key in LISTINGS.group_keys)},
           count(*) AS total_breweries,
           count(DISTINCT (s.country, s.state_province, s.city, s.brewery_type)) AS spellings
    FROM silver_listings s GROUP BY 1, 2, 3, 4"""


def gold_tidy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries after trimming the grouping keys and normalizing their case."""
    return counts.normalized_counts(read_input(spark, data_dir, "silver_listings"))


LOCATION_ROLLUP_SQL = f"""
    SELECT CASE grouping(country, state_province, city)
               WHEN 7 THEN 'world' WHEN 3 THEN 'country' WHEN 1 THEN 'state' ELSE 'city'
           END AS geo_level, {sql.GOLD_KEYS}, count(*) AS total_breweries
    FROM silver_listings GROUP BY ROLLUP (country, state_province, city), ROLLUP (brewery_type)"""


def gold_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts to city, state, country and world level, by type and across all types."""
    return counts.location_rollup(read_input(spark, data_dir, "silver_listings"))


TYPE_MIX_SQL = """
    SELECT *, state_share / country_share AS concentration FROM (
        SELECT country, state_province, brewery_type, count(*) AS total_breweries,
               count(*) / sum(count(*)) OVER (PARTITION BY country, state_province) AS state_share,
               sum(count(*)) OVER (PARTITION BY country, brewery_type)
                   / sum(count(*)) OVER (PARTITION BY country) AS country_share
        FROM silver_listings GROUP BY country, state_province, brewery_type)"""


def gold_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's distribution of brewery types with its country's."""
    return counts.type_mix(read_input(spark, data_dir, "silver_listings"))


TOP_CITIES_SQL = f"""
    SELECT country, CAST(row_number() OVER (
               PARTITION BY country ORDER BY sum(n) DESC, state_province, city
           ) AS INT) AS city_rank,
           state_province, city, CAST(sum(n) AS BIGINT) AS total_breweries,
           first(brewery_type ORDER BY n DESC, brewery_type) AS top_type
    FROM (SELECT {sql.GOLD_KEYS}, count(*) AS n FROM silver_listings WHERE city <> '' GROUP BY ALL)
    GROUP BY country, state_province, city QUALIFY city_rank <= 10"""


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most breweries in each country."""
    return counts.top_cities(read_input(spark, data_dir, "silver_listings"))
