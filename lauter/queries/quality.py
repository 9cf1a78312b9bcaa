"""Data quality queries for Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.plans.gates import apply_quality_gate, reconcile_layers
from lauter.plans.gold import build_gold
from lauter.plans.silver import build_silver
from lauter.presets import COORDINATES, LISTING_FIELDS, LISTING_ID, LISTINGS
from lauter.queries import sql
from lauter.queries.inputs import input_path, read_input
from lauter.reports import quality
from lauter.workspace import new_folder


def _profile_sql(name: str) -> str:
    if name in COORDINATES:
        value = f"if(isnan({name}), NULL, {name})"
        is_blank = f"{name} = 0"
        max_length = "NULL"
    else:
        value = name
        is_blank = f"trim({name}, ' ') = ''"
        max_length = f"max(length({name}))"
    return f"""
        SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({value}) AS null_rows, count(*) FILTER ({is_blank}) AS blank_rows,
               count(DISTINCT {value}) AS distinct_values, CAST({max_length} AS INT) AS max_length
        FROM bronze_listings"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, LISTING_FIELDS))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank and distinct counts for each mapped column, before Silver fills nulls."""
    return quality.column_profile(read_input(spark, data_dir, "bronze_listings"))


ROW_RECONCILIATION_SQL = f"""
    WITH bronze AS (
        SELECT {sql.tidied("country")} AS country, count(*) AS bronze_rows
        FROM bronze_listings GROUP BY 1),
    silver AS (
        SELECT country, count(*) AS silver_rows,
               count(DISTINCT ({sql.SILVER_COLUMNS})) AS distinct_silver_rows,
               count(DISTINCT ({sql.GOLD_KEYS})) AS gold_rows
        FROM ({sql.silver_query("bronze_listings")}) GROUP BY country)
    SELECT country, bronze_rows, bronze_rows - silver_rows AS removed_rows, silver_rows,
           distinct_silver_rows, gold_rows, silver_rows AS gold_total
    FROM bronze JOIN silver USING (country)"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, then reconcile their row counts against Bronze by country."""
    root = new_folder(spark, "reconcile")
    bronze = input_path(data_dir, "bronze_listings")
    silver = f"{root}/silver"
    gold = f"{root}/gold"
    build_silver(spark, bronze, silver)
    build_gold(spark, silver, gold)
    return reconcile_layers(spark, bronze, silver, gold)


QUALITY_GATE_SQL = """
    SELECT *, concat_ws(',',
               CASE WHEN trim(id_brewery, ' ') = '' THEN 'no_id' END,
               CASE WHEN trim(brewery_type, ' ') = '' THEN 'no_type' END,
               CASE WHEN '' IN (trim(country, ' '), trim(state_province, ' '), trim(city, ' '))
                    THEN 'no_location' END,
               CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position' END
           ) AS reasons, reasons = '' AS passed
    FROM silver_listings"""


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver into valid and quarantined rows and return both, listing any failed checks."""
    root = new_folder(spark, "gate")
    silver = read_input(spark, data_dir, "silver_listings")
    result = apply_quality_gate(silver, f"{root}/passed", f"{root}/quarantine")
    valid = result.passed.read().select(
        *LISTINGS.silver_columns, F.lit("").alias("reasons")
    )
    return valid.unionByName(result.quarantine.read()).withColumn(
        "passed", F.col("reasons") == ""
    )


COUNTRY_SPELLINGS_SQL = rf"""
    WITH spellings AS (
        SELECT raw_country, {sql.tidied("raw_country")} AS country, count(*) AS bronze_rows
        FROM (SELECT country AS raw_country FROM bronze_listings) GROUP BY raw_country),
    weighed AS (SELECT *, sum(bronze_rows) OVER (PARTITION BY country) AS weight FROM spellings)
    SELECT raw_country, country, bronze_rows, first_value(country) OVER (
               PARTITION BY regexp_replace(lower(country), '[^\p{{L}}\p{{Nd}}]', '', 'g')
               ORDER BY weight DESC, country) AS suggested_country
    FROM weighed"""


def country_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw country spellings to partitions and report countries still split across several."""
    return quality.country_spellings(read_input(spark, data_dir, "bronze_listings"))


CITY_SPELLINGS_SQL = """
    WITH spellings AS (
        SELECT country, state_province, city, count(*) AS silver_rows,
               trim(state_province, ' ') AS s, trim(city, ' ') AS c
        FROM silver_listings GROUP BY 1, 2, 3),
    weighed AS (SELECT *, sum(silver_rows) OVER (PARTITION BY country, s, c) AS n FROM spellings)
    SELECT country, state_province, city, silver_rows,
           first_value(s) OVER alike AS suggested_state, first_value(c) OVER alike AS suggested_city
    FROM weighed
    WINDOW alike AS (PARTITION BY country, lower(nfc_normalize(s)), lower(nfc_normalize(c))
                     ORDER BY n DESC, s, c)
    QUALIFY suggested_state <> state_province OR suggested_city <> city"""


def city_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most common spelling for state and city variants that split a Gold location."""
    return quality.city_spellings(read_input(spark, data_dir, "silver_listings"))


_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in LISTING_FIELDS
)
ID_CONFLICTS_SQL = f"""
    SELECT id, count(*) AS bronze_rows, count(DISTINCT ({sql.RAW_COLUMNS})) AS versions,
           concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields
    FROM bronze_listings WHERE id <> '' GROUP BY id HAVING versions > 1"""


def id_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that still have multiple rows after deduplication, and the fields that differ."""
    return quality.id_conflicts(read_input(spark, data_dir, "bronze_listings"))


_POPULATED_FIELD_COUNT = " + ".join(
    (
        f"abs(sign({sql.clean_column(name)}))"
        if name in COORDINATES
        else f"sign(length({name}))"
    )
    for name in LISTINGS.silver_columns
)
BEST_ROWS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY id_brewery) AS source_rows
    FROM silver_listings WHERE id_brewery <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id_brewery ORDER BY {_POPULATED_FIELD_COUNT} DESC, {sql.SILVER_COLUMNS}) = 1"""


def silver_one_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete row for each non-empty listing id."""
    silver = read_input(spark, data_dir, "silver_listings")
    return quality.best_row_per_id(silver.filter(F.col(LISTING_ID) != ""))
