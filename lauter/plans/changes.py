"""Incremental updates to Silver and Gold from change data capture (CDC) records.

A change holds all raw fields of the new record, plus an `update_id`, a `changed_at` timestamp and
an `is_deleted` flag. Changes may be duplicated, late or out of order, even across batches. Silver
tracks the version of every applied change, including deletes, until it is overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.operators.cleaning import add_partition_column, clean_values, select_rename
from lauter.operators.joins import join_lookup, filter_by_keys
from lauter.plans.gold import gold_table
from lauter.plans.silver import silver_table
from lauter.presets import LISTING_ID, LISTINGS
from lauter.sources.tables import Table
from lauter.spec import TableSpec
from lauter.workspace import ScratchDir

_CHANGE_COLUMNS = ("update_id", "changed_at", "is_deleted")


def get_latest_changes(
    updates: DataFrame, spec: TableSpec = LISTINGS, key: str = LISTING_ID
) -> DataFrame:
    """Return the latest change for each key, with the Silver cleaning rules applied.

    Changes are ordered by `changed_at`, with null as earliest, and ties go to the highest
    `update_id`. Changes with a null or empty key are ignored.
    """
    changes = select_rename(
        updates, {**spec.columns, **{name: name for name in _CHANGE_COLUMNS}}
    )
    latest_changes = get_latest_per_id(
        changes.filter(F.col(key).cast("string") != ""), key
    )
    return add_partition_column(clean_values(latest_changes, spec), spec)


def get_latest_per_id(changes: DataFrame, key: str = LISTING_ID) -> DataFrame:
    payload = F.struct(*(name for name in changes.columns if name != key))
    latest_changes = changes.groupBy(key).agg(
        F.max_by(payload, _build_version_key()).alias("winner")
    )
    return latest_changes.select(key, "winner.*")


def upsert_silver(
    updates: DataFrame,
    silver_path: str,
    batch_id: str | None = None,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
) -> Table:
    """Merge changes into Silver: the latest change for a key replaces or deletes all of its rows.

    Only partitions (or buckets, if Silver is bucketed) that lose or gain a row are rewritten.
    Batches may be replayed or arrive in any order. An already applied `batch_id` is skipped.
    """
    silver = silver_table(updates.sparkSession, silver_path, spec)
    silver.recover()
    if batch_id is not None and silver.has_applied(batch_id):
        return silver
    with ScratchDir(updates.sparkSession, "upsert") as scratch:
        changes = scratch.keep(
            _drop_stale_changes(get_latest_changes(updates, spec, key), silver, key)
        )
        _get_versions_table(silver).append(
            changes.select(key, "changed_at", "update_id")
        )
        upserts = changes.filter(~F.col("is_deleted")).drop(*_CHANGE_COLUMNS)
        silver.merge(changes.select(key), upserts, batch_id)
    return silver


def update_gold(
    updates: DataFrame,
    silver_path: str,
    gold_path: str,
    batch_id: str,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
) -> Table:
    """Apply the net deltas from a batch of changes to the stored Gold counts.

    Run this before `upsert_silver`, since Silver must still hold the rows that Gold has counted.
    An already applied `batch_id` is skipped. Groups whose count reaches 0 are dropped.
    """
    gold = gold_table(updates.sparkSession, gold_path, spec)
    gold.recover()
    if gold.has_applied(batch_id):
        return gold
    silver = silver_table(updates.sparkSession, silver_path, spec)
    silver.recover()

    def compute_net_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*spec.group_keys).agg(
            F.sum(spec.count_name).alias(spec.count_name)
        )
        return add_partition_column(totals.filter(F.col(spec.count_name) != 0), spec)

    with ScratchDir(updates.sparkSession, "gold-update") as scratch:
        required_cols = dict.fromkeys([key, *spec.group_keys, "is_deleted"])
        changes = _drop_stale_changes(
            get_latest_changes(updates, spec, key), silver, key
        )
        changes = scratch.keep(changes.select(*required_cols))
        removed = filter_by_keys(silver.read(), changes.select(key))
        added = changes.filter(~F.col("is_deleted"))
        signed_counts = removed.select(
            *spec.group_keys, F.lit(-1).alias(spec.count_name)
        ).union(added.select(*spec.group_keys, F.lit(1)))
        deltas = scratch.keep(compute_net_counts(signed_counts))
        affected_partitions = gold.partition_values(deltas)
        counts = compute_net_counts(
            gold.read_partitions(affected_partitions).unionByName(deltas)
        )
        gold.replace_partitions(counts, affected_partitions, batch_id)
    return gold


def apply_changes(
    updates: DataFrame,
    silver_path: str,
    gold_path: str,
    batch_id: str,
    spec: TableSpec = LISTINGS,
    key: str = LISTING_ID,
) -> None:
    """Apply a batch to Gold and Silver. Idempotent: retry the same call after any interruption."""
    update_gold(updates, silver_path, gold_path, batch_id, spec, key)
    upsert_silver(updates, silver_path, batch_id, spec, key)


def _build_version_key() -> Column:
    return F.struct("changed_at", "update_id")


def _get_versions_table(silver: Table) -> Table:
    return Table(silver.spark, f"{silver.path}/_changes/versions")


def _drop_stale_changes(changes: DataFrame, silver: Table, key: str) -> DataFrame:
    """Drop changes older than Silver's version. Keep equal versions so a merge can be retried."""
    versions = _get_versions_table(silver)
    versions.recover()
    if not versions.exists():
        return changes
    stored_versions = join_lookup(
        versions.read(), changes.select(key), [key], "left_semi"
    )
    latest_versions = stored_versions.groupBy(key).agg(
        F.max(_build_version_key()).alias("_newest")
    )
    is_current = F.col("_newest").isNull() | (_build_version_key() >= F.col("_newest"))
    return changes.join(latest_versions, key, "left").filter(is_current).drop("_newest")
