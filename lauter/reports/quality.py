"""Data quality reports on missing, misspelt, duplicate and conflicting Bronze and Silver data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lauter.functions.text import (
    field,
    is_blank,
    normalize_alphanumeric,
    concat_matching_names,
    tidy,
)
from lauter.operators.cleaning import clean_values
from lauter.operators.counting import count_by, value_with_max_weight
from lauter.operators.joins import join_lookup
from lauter.presets import LISTING_FIELDS, LISTING_ID, LISTINGS, LOCATION
from lauter.spec import TableSpec


def column_profile(df: DataFrame, columns: Sequence[str] = LISTING_FIELDS) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and maximum string length per column.

    NaN counts as null, and 0 as blank. All columns share a single scan and value-count aggregation.
    """

    def build_value_struct(index: int, name: str) -> Column:
        text, number = F.lit(None), F.lit(None)
        if _is_numeric(df, name):
            number = F.nanvl(field(name).cast("double"), F.lit(None))
        else:
            text = field(name)
        return F.struct(
            F.lit(index).alias("index"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(
        F.inline(F.array(*(build_value_struct(*entry) for entry in enumerate(columns))))
    )
    value_counts = count_by(unpivoted, ["index", "text", "number"], "rows")
    # Zero-count placeholders keep every column in the profile even if the table is empty.
    placeholders = df.sparkSession.range(0, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("index"), F.lit(0).alias("rows")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_blank_or_zero = is_blank("text") | (F.col("number") == 0)
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.lit(list(columns))[F.col("index")].alias("column_name"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_blank_or_zero, F.col("rows")).otherwise(0)).alias(
                "blank_rows"
            ),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def country_spellings(bronze: DataFrame) -> DataFrame:
    """Map each raw country spelling to its actual and suggested partition values.

    Cleaned names with the same alphanumeric characters are treated as one country, and the most
    frequent of them is suggested for all.
    """
    raw_counts = count_by(bronze, ["country"], "bronze_rows").withColumnRenamed(
        "country", "raw_country"
    )
    cleaned = raw_counts.withColumn(
        "country", tidy(F.coalesce("raw_country", F.lit("")))
    )
    spellings = cleaned.withColumns(
        {"spelling": F.col("country"), "likeness": normalize_alphanumeric("country")}
    )
    return _with_most_common_spelling(spellings, "bronze_rows").select(
        "raw_country",
        "country",
        "bronze_rows",
        F.col("commonest").alias("suggested_country"),
    )


def city_spellings(silver: DataFrame) -> DataFrame:
    """Find state and city spellings that split a location in Gold, and suggest the most common.

    Within a country, names match if they differ only in case, leading or trailing spaces, or the
    Unicode encoding of their accents.
    """
    trimmed_cols = [F.trim(name).alias(name) for name in ("state_province", "city")]
    match_key = F.struct(
        "country", *(F.collate(column, "UNICODE_CI") for column in trimmed_cols)
    )
    spellings = count_by(silver, LOCATION, "silver_rows").withColumns(
        {"spelling": F.struct(*trimmed_cols), "likeness": match_key}
    )
    return (
        _with_most_common_spelling(spellings, "silver_rows")
        .filter(F.col("commonest") != F.struct("state_province", "city"))
        .select(
            *LOCATION,
            "silver_rows",
            F.col("commonest.state_province").alias("suggested_state"),
            F.col("commonest.city").alias("suggested_city"),
        )
    )


def id_conflicts(
    bronze: DataFrame, fields: Sequence[str] = LISTING_FIELDS, key: str = "id"
) -> DataFrame:
    """Find ids with multiple distinct raw rows and list the fields that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(field(name)).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(field(name)) != F.max(field(name)))

    # Most ids have a single row. Count by id first to exclude them from the wide aggregations.
    rows_with_id = bronze.filter(field(key) != "")
    duplicate_ids = count_by(rows_with_id, [key], "rows").filter(F.col("rows") > 1)
    versions = count_by(
        join_lookup(rows_with_id, duplicate_ids, [key], "left_semi"), fields, "copies"
    )
    differing_fields = concat_matching_names(
        {name: has_conflict(name) for name in fields if name != key}
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("copies").alias("bronze_rows"),
            F.count("*").alias("versions"),
            differing_fields.alias("differing_fields"),
        )
        .filter(F.col("versions") > 1)
    )


def best_row_per_id(
    silver: DataFrame, spec: TableSpec = LISTINGS, key: str = LISTING_ID
) -> DataFrame:
    """Deduplicate by id, keeping the most complete row and adding a `source_rows` count.

    Ties go to the row that sorts first, so the choice is independent of row order and duplicates.
    """

    def is_populated(name: str) -> Column:
        if _is_numeric(silver, name):
            return (field(name) != 0) & ~F.isnan(field(name))
        return field(name) != ""

    value_cols = [name for name in spec.silver_columns if name != key]
    missing_count = reduce(
        add, (F.when(is_populated(name), 0).otherwise(1) for name in value_cols)
    )
    best_rows = silver.groupBy(key).agg(
        F.min(F.struct(missing_count.alias("_gaps"), *value_cols)).alias("best"),
        F.count("*").alias("source_rows"),
    )
    return best_rows.select(key, "best.*", "source_rows").select(
        *spec.silver_columns, "source_rows"
    )


def reconcile_row_counts(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, spec: TableSpec = LISTINGS
) -> DataFrame:
    """Count the rows in each layer and the rows dropped by Silver, per partition value."""
    key = spec.partition_source
    raw_key = next(raw_name for raw_name, name in spec.columns.items() if name == key)
    raw_counts = count_by(bronze, [raw_key], "bronze_rows").withColumnRenamed(
        raw_key, key
    )
    layer_counts = [
        clean_values(raw_counts, spec),
        count_by(silver, spec.silver_columns, "silver_rows").select(key, "silver_rows"),
        gold.select(key, F.col(spec.count_name).alias("gold_total")),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_counts
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return all_counts.groupBy(key).agg(
        sum_or_zero("bronze_rows").alias("bronze_rows"),
        (sum_or_zero("bronze_rows") - sum_or_zero("silver_rows")).alias("removed_rows"),
        sum_or_zero("silver_rows").alias("silver_rows"),
        F.count("silver_rows").alias("distinct_silver_rows"),
        F.count("gold_total").alias("gold_rows"),
        sum_or_zero("gold_total").alias("gold_total"),
    )


def _with_most_common_spelling(spellings: DataFrame, weight_col: str) -> DataFrame:
    """Add a `commonest` column with the most frequent `spelling` for each `likeness` key."""
    most_common = (
        spellings.groupBy("likeness", "spelling")
        .agg(F.sum(weight_col).alias(weight_col))
        .groupBy("likeness")
        .agg(value_with_max_weight("spelling", weight_col).alias("commonest"))
    )
    return join_lookup(spellings, most_common, ["likeness"])


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)
