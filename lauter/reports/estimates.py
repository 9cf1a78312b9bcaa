"""Approximate aggregates and samples. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.operators.cleaning import clean_values
from lauter.operators.counting import count_by
from lauter.operators.joins import join_lookup
from lauter.operators.ordering import top_n_per_group
from lauter.operators.versions import SNAPSHOT_DATE_COLUMN
from lauter.presets import COORDINATES, LISTING_ID, LISTINGS, LOCATION
from lauter.reports.places import filter_valid_coordinates

# Sketches are merged in this many groups first, so that no task has to merge all of them.
_MERGE_GROUPS = 256


def distinct_ids_by_day(snapshots: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct id counts per country.

    Uses HyperLogLog sketches, whose standard error is 0.8% at the default precision. The cumulative
    count comes from a union of the daily sketches, so the input is scanned only once.
    """
    cleaned = clean_values(
        snapshots.filter(F.col("id") != "").select(
            SNAPSHOT_DATE_COLUMN, "country", "id"
        ),
        LISTINGS,
    )
    daily = cleaned.groupBy(SNAPSHOT_DATE_COLUMN, "country").agg(
        F.hll_sketch_agg("id", precision_bits).alias("ids")
    )
    cumulative_sketch = F.hll_union_agg("ids").over(
        Window.partitionBy("country").orderBy(SNAPSHOT_DATE_COLUMN)
    )
    return daily.select(
        SNAPSHOT_DATE_COLUMN,
        "country",
        F.hll_sketch_estimate("ids").alias("ids_on_date"),
        F.hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )


def heavy_hitter_locations(
    bronze: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Find locations with at least `min_share` of all rows, using a frequent-items sketch.

    Estimates are off by at most `max_error` times the total row count. There are no false
    negatives, but locations up to twice `max_error` below the threshold may be included.
    """
    max_tracked = F.lit(math.ceil(4 / max_error))
    top_k = F.lit(math.ceil(1 / (min_share - 2 * max_error)))
    locations = clean_values(bronze.select(*LOCATION), LISTINGS)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.array(*LOCATION)), max_tracked
    )
    # Unlike a global aggregate, grouping by a constant produces no sketch for an empty table.
    merged = (
        locations.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    location = F.from_json("item", "array<string>")
    return (
        merged.select("rows", F.inline(top_items))
        .filter(F.col("count") >= F.col("rows") * (min_share - max_error))
        .select(
            *(location[index].alias(name) for index, name in enumerate(LOCATION)),
            F.col("count").alias("estimated_rows"),
        )
    )


def coordinate_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (1, 50, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of valid coordinates per country, with rank error up to 1/`accuracy`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    country_stats = (
        filter_valid_coordinates(silver)
        .groupBy("country")
        .agg(
            F.count("*").alias("usable_rows"),
            *(
                F.percentile_approx(axis, quantiles, accuracy).alias(axis)
                for axis in COORDINATES
            ),
        )
    )
    axis_stats = country_stats.unpivot(
        ["country", "usable_rows"], list(COORDINATES), "axis", "estimates"
    )
    estimates = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return axis_stats.select("*", estimates).select(
        "country", "axis", "pct", "usable_rows", "estimate"
    )


def sample_per_country(
    silver: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` ids per country; `weight` is the number of ids each represents.

    Selects the ids with the smallest seeded hash, so the sample is deterministic for a given seed
    regardless of row order. Duplicate rows do not increase an id's selection probability.
    """
    ids = (
        silver.filter(F.col(LISTING_ID) != "").select("country", LISTING_ID).distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "country", LISTING_ID)
    sampled = top_n_per_group(
        ids, ["country"], [sample_hash, LISTING_ID], sample_size, "draw"
    )
    population = F.col("country_ids")
    return join_lookup(
        sampled, count_by(ids, ["country"], "country_ids"), ["country"]
    ).select(
        "country",
        LISTING_ID,
        population,
        (population / F.least(population, F.lit(sample_size))).alias("weight"),
    )
