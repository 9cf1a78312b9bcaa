"""Data quality gates between layers that prevent publishing invalid rows or incorrect totals."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import LayerMismatchError, TruncatedSnapshotError
from lauter.functions.geo import is_in_range
from lauter.functions.text import is_blank, concat_matching_names
from lauter.operators.cleaning import add_partition_column, align_fields
from lauter.operators.versions import SNAPSHOT_DATE_COLUMN
from lauter.plans.gold import gold_table
from lauter.plans.silver import silver_table
from lauter.presets import LISTING_ID, LISTINGS
from lauter.reports.quality import reconcile_row_counts
from lauter.reports.snapshots import country_volumes
from lauter.sources.tables import Table
from lauter.spec import TableSpec
from lauter.workspace import checkpoint


class QualityGateResult(NamedTuple):
    """Output tables of the quality gate. Every input row is in exactly one of them."""

    passed: Table
    quarantine: Table


def apply_quality_gate(
    silver: DataFrame, passed_path: str, quarantine_path: str
) -> QualityGateResult:
    """Write the listings that pass validation, and quarantine the rest with their `reasons`."""
    failure_conditions = {
        "no_id": is_blank(LISTING_ID),
        "no_type": is_blank("brewery_type"),
        "no_location": is_blank("country")
        | is_blank("state_province")
        | is_blank("city"),
        "bad_position": ~is_in_range(F.col("longitude"), F.col("latitude")),
    }
    validated = silver.select(
        *LISTINGS.silver_columns,
        concat_matching_names(failure_conditions).alias("reasons"),
    )
    spark = silver.sparkSession
    tables = QualityGateResult(
        silver_table(spark, passed_path), Table(spark, quarantine_path)
    )
    tables.quarantine.overwrite(validated.filter(F.col("reasons") != ""))
    valid_records = validated.filter(F.col("reasons") == "").drop("reasons")
    tables.passed.overwrite(add_partition_column(valid_records, LISTINGS))
    return tables


def validate_bronze_volume(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    min_listings: int = 5,
    min_ratio: float = 0.5,
) -> None:
    """Fail if the new Bronze data looks truncated compared with the Silver table it will replace."""
    silver = silver_table(spark, silver_path)
    if not silver.exists():
        return
    today = F.current_date().alias(SNAPSHOT_DATE_COLUMN)
    incoming = _read_bronze(spark, bronze_path, LISTINGS).select(today, "country", "id")
    existing = silver.read().select(today - 1, "country", LISTING_ID)
    alert = (
        country_volumes(incoming.union(existing), min_listings, min_ratio)
        .filter("alert")
        .first()
    )
    if alert:
        raise TruncatedSnapshotError(
            f"{alert.country!r} has {alert.listings} listings, down from {alert.previous_listings}"
        )


def reconcile_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    spec: TableSpec = LISTINGS,
) -> DataFrame:
    """Return the stored layers' `reconcile_row_counts` report, or fail if Gold and Silver differ."""
    row_counts = checkpoint(
        reconcile_row_counts(
            _read_bronze(spark, bronze_path, spec),
            silver_table(spark, silver_path, spec).read(),
            gold_table(spark, gold_path, spec).read(),
            spec,
        )
    )
    mismatch = row_counts.filter(F.col("gold_total") != F.col("silver_rows")).first()
    if mismatch:
        raise LayerMismatchError(
            f"Gold counts {mismatch.gold_total} rows for {mismatch[spec.partition_source]!r}, "
            f"but Silver holds {mismatch.silver_rows}"
        )
    return row_counts


def _read_bronze(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return align_fields(Table(spark, path).read(), spec, spec.raw_fields)
