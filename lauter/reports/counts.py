"""Variants of the Gold counts. Each report first aggregates Silver to one row per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators.cleaning import trim_and_title_case
from lauter.operators.counting import count_by, value_with_max_weight
from lauter.operators.joins import join_lookup
from lauter.operators.ordering import top_n_per_group
from lauter.presets import LISTING_ID, LISTINGS, LOCATION

_KEYS = LISTINGS.group_keys
_COUNT_COLUMN = LISTINGS.count_name
_GEO_LEVELS = ("world", "country", "state", "city")


def distinct_counts(silver: DataFrame) -> DataFrame:
    """Count total rows, distinct rows and distinct ids to show where duplicates inflate Gold."""
    versions = count_by(silver, LISTINGS.silver_columns, "copies")
    return versions.groupBy(*_KEYS).agg(
        F.sum("copies").alias(_COUNT_COLUMN),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.nullif(F.col(LISTING_ID), F.lit(""))).alias("distinct_ids"),
    )


def normalized_counts(silver: DataFrame) -> DataFrame:
    """Count rows by the four normalized keys, with the number of `spellings` merged per group."""
    normalized = trim_and_title_case(count_by(silver, _KEYS, _COUNT_COLUMN), _KEYS)
    return normalized.groupBy(*_KEYS).agg(
        F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN), F.count("*").alias("spellings")
    )


def location_rollup(silver: DataFrame) -> DataFrame:
    """Roll up counts to city, state, country and world, per type and overall (null type)."""
    location_prefixes = [list(LOCATION[:depth]) for depth in range(len(_GEO_LEVELS))]
    grouping_sets = [
        *location_prefixes[1:],
        *([*prefix, "brewery_type"] for prefix in location_prefixes),
    ]
    depth = len(LOCATION) - sum(F.grouping(name) for name in LOCATION)
    subtotals = (
        count_by(silver, _KEYS, _COUNT_COLUMN)
        .groupingSets(grouping_sets, *_KEYS)
        .agg(
            F.lit(list(_GEO_LEVELS))[depth].alias("geo_level"),
            F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN),
        )
        .select("geo_level", *_KEYS, _COUNT_COLUMN)
    )
    # Count separately so that an empty table still gets a grand total. This reads no columns.
    grand_total = silver.agg(
        F.lit(_GEO_LEVELS[0]).alias("geo_level"), F.count("*").alias(_COUNT_COLUMN)
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def type_mix(silver: DataFrame) -> DataFrame:
    """Compute each brewery type's state and country share; `concentration` is their ratio."""
    keys = ["country", "state_province", "brewery_type"]
    counts = count_by(silver, keys, _COUNT_COLUMN)
    subtotal_keys = {
        "in_state": ["country", "state_province"],
        "of_type": ["country", "brewery_type"],
        "in_country": ["country"],
    }
    enriched = counts
    for name, group_keys in subtotal_keys.items():
        enriched = join_lookup(
            enriched,
            counts.groupBy(*group_keys).agg(F.sum(_COUNT_COLUMN).alias(name)),
            group_keys,
        )
    state_share = F.col(_COUNT_COLUMN) / F.col("in_state")
    country_share = F.col("of_type") / F.col("in_country")
    return enriched.select(
        *keys,
        _COUNT_COLUMN,
        state_share.alias("state_share"),
        country_share.alias("country_share"),
        (state_share / country_share).alias("concentration"),
    )


def top_cities(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's `top_n` cities by brewery count, with their most common type."""
    cities = (
        count_by(silver.filter(F.col("city") != ""), _KEYS, "of_type")
        .groupBy(*LOCATION)
        .agg(
            F.sum("of_type").alias(_COUNT_COLUMN),
            value_with_max_weight("brewery_type", "of_type").alias("top_type"),
        )
    )
    order_by = [F.desc(_COUNT_COLUMN), "state_province", "city"]
    ranked = top_n_per_group(cities, ["country"], order_by, top_n, "city_rank")
    return ranked.select(
        "country", "city_rank", "state_province", "city", _COUNT_COLUMN, "top_type"
    )
