"""Reports on changes between consecutive daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.text import normalize_text, concat_matching_names
from lauter.operators.cleaning import clean_values
from lauter.operators.counting import count_by
from lauter.operators.joins import join_lookup
from lauter.operators.versions import (
    SNAPSHOT_DATE_COLUMN,
    build_calendar,
    clean_keyed_rows,
    compute_version_intervals,
)
from lauter.presets import LISTING_ID, LISTINGS
from lauter.spec import TableSpec


def daily_changes(
    snapshots: DataFrame, spec: TableSpec = LISTINGS, key: str = LISTING_ID
) -> DataFrame:
    """Return the ids 'added', 'removed' or 'changed' each day, with the fields that changed.

    An id may have several rows on one day, so sets of cleaned rows are compared. The sets are never
    collected: each distinct value is compared in its own group, and only for ids that changed.
    """
    calendar = build_calendar(snapshots)
    versions = compute_version_intervals(
        clean_keyed_rows(snapshots, spec, key), calendar
    )
    changes = _classify_changes(versions, calendar, key)
    is_changed = F.col("change_kind") == "changed"
    fields = [name for name in spec.silver_columns if name != key]
    added_or_removed = changes.filter(~is_changed).withColumn(
        "changed_fields", F.lit("")
    )
    changed = _changed_fields(versions, changes.filter(is_changed), fields, key)
    return added_or_removed.unionByName(
        changed.withColumn("change_kind", F.lit("changed"))
    )


def _classify_changes(versions: DataFrame, calendar: DataFrame, key: str) -> DataFrame:
    """Classify each date on which an id's versions start or end, using its active version count."""
    boundaries = versions.select(
        key,
        "starts",
        F.posexplode(F.concat("starts", "ends")).alias("n", SNAPSHOT_DATE_COLUMN),
    )
    delta = F.when(F.col("n") < F.size("starts"), 1).otherwise(-1)
    daily_deltas = boundaries.groupBy(key, SNAPSHOT_DATE_COLUMN).agg(
        F.sum(delta).alias("gained")
    )
    # Window partitions stay small: at most one row per id and day, regardless of version count.
    active_count = F.sum("gained").over(
        Window.partitionBy(key).orderBy(SNAPSHOT_DATE_COLUMN)
    )
    change_kind = (
        F.when(active_count == F.col("gained"), "added")
        .when(active_count == 0, "removed")
        .otherwise("changed")
    )
    return (
        daily_deltas.withColumn("change_kind", change_kind)
        .join(calendar.filter(F.col("previous_date").isNotNull()), SNAPSHOT_DATE_COLUMN)
        .select(SNAPSHOT_DATE_COLUMN, key, "previous_date", "change_kind")
    )


def _changed_fields(
    versions: DataFrame, changes: DataFrame, fields: list[str], key: str
) -> DataFrame:
    """List the `changed_fields` whose value sets differ from the previous snapshot, per change."""
    change_days = changes.groupBy(key).agg(
        F.collect_set(F.struct(SNAPSHOT_DATE_COLUMN, "previous_date")).alias("days")
    )
    change_keys = [SNAPSHOT_DATE_COLUMN, key, "previous_date"]
    # Rows are exploded after this join, so rebalance first to spread an id's versions across tasks.
    field_values = (
        join_lookup(versions, change_days, [key])
        .hint("rebalance")
        .select("*", F.inline("days"))
        .withColumn("now", F.array_contains("seen", F.col(SNAPSHOT_DATE_COLUMN)))
        .withColumn(
            "before", F.array_contains("seen_before", F.col(SNAPSHOT_DATE_COLUMN))
        )
        .filter(F.col("now") | F.col("before"))
        .select(
            *change_keys,
            "now",
            "before",
            F.posexplode(F.array(*(F.col(name).cast("string") for name in fields))),
        )
    )
    presence_aggs = [F.bool_or("now").alias("now"), F.bool_or("before").alias("before")]
    presence_changed = F.col("now") != F.col("before")
    changed_fields = concat_matching_names(
        {
            name: F.bool_or(presence_changed & (F.col("pos") == index))
            for index, name in enumerate(fields)
        }
    )
    value_presence = field_values.groupBy(*change_keys, "pos", "col").agg(
        *presence_aggs
    )
    return value_presence.groupBy(*change_keys).agg(
        changed_fields.alias("changed_fields")
    )


def country_volumes(
    snapshots: DataFrame, min_listings: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Compare each country's daily distinct id count with the previous snapshot.

    `alert` flags a possibly truncated snapshot: a country that had at least `min_listings` ids
    dropped below `min_share` of its previous count.
    """
    cleaned = clean_values(
        snapshots.select(SNAPSHOT_DATE_COLUMN, "country", "id"), LISTINGS
    )
    counts = cleaned.groupBy(SNAPSHOT_DATE_COLUMN, "country").agg(
        F.count_distinct(F.nullif(F.col("id"), F.lit(""))).alias("ids")
    )
    # Emit each count twice: for its own snapshot, and as the baseline for the next one.
    snapshot_date = F.when(
        F.col("previous_date").isNotNull(), F.col(SNAPSHOT_DATE_COLUMN)
    )
    zero = F.lit(0).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), snapshot_date, "ids", zero, "next_date", zero, "ids"
    )
    volumes = (
        counts.join(build_calendar(snapshots), SNAPSHOT_DATE_COLUMN)
        .select("country", stacked_counts.alias(SNAPSHOT_DATE_COLUMN, "now", "before"))
        .filter(F.col(SNAPSHOT_DATE_COLUMN).isNotNull())
        .groupBy(SNAPSHOT_DATE_COLUMN, "country")
        .agg(F.sum("now").alias("listings"), F.sum("before").alias("previous_listings"))
    )
    previous_count = F.col("previous_listings")
    alert = (previous_count >= min_listings) & (
        F.col("listings") < previous_count * min_share
    )
    return volumes.withColumn("alert", alert)


def type_changes(snapshots: DataFrame) -> DataFrame:
    """Count brewery type transitions per day, such as 'planning' to 'micro'."""
    normalized = snapshots.select(
        SNAPSHOT_DATE_COLUMN, "id", normalize_text("brewery_type").alias("type")
    )
    daily_types = (
        normalized.filter((F.col("id") != "") & (F.col("type") != ""))
        .groupBy("id", SNAPSHOT_DATE_COLUMN)
        .agg(F.min("type").alias("to_type"))
    )
    # Window partitions stay small: one row per id and day, regardless of duplicate listings.
    previous_type = F.lag("to_type").over(
        Window.partitionBy("id").orderBy(SNAPSHOT_DATE_COLUMN)
    )
    transitions = daily_types.withColumn("from_type", previous_type).filter(
        F.col("from_type") != F.col("to_type")
    )
    return count_by(
        transitions, [SNAPSHOT_DATE_COLUMN, "from_type", "to_type"], "breweries"
    )
