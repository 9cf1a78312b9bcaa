"""Validation, schema inference, drift detection and schema enforcement for Landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.plans.declared import load_with_schema
from lauter.presets import COORDINATES, LISTING_FIELDS
from lauter.queries import sql
from lauter.queries.inputs import read_documents
from lauter.reports.landing_files import inferred_schema, schema_drift, validate_files
from lauter.workspace import new_folder

FILE_VALIDATION_SQL = f"""
    WITH {sql.FILE_RECORDS},
    keyed AS (
        SELECT file_id, len(objects) AS records, {sorted(LISTING_FIELDS)} AS needed,
               list_sort(list_distinct(flatten(list_transform(objects, lambda o: json_keys(o)))))
                   AS fields
        FROM files),
    compared AS (
        SELECT *, list_filter(needed, lambda n: records > 0 AND n NOT IN fields) AS missing
        FROM keyed)
    SELECT file_id,
           CASE WHEN records IS NULL THEN 'malformed' WHEN records = 0 THEN 'empty'
                WHEN len(missing) > 0 THEN 'missing_fields' ELSE 'ok' END AS verdict,
           records,
           CASE WHEN records >= 0 THEN array_to_string(missing, ',') END AS missing_fields,
           array_to_string(list_filter(fields, lambda f: f NOT IN needed), ',') AS unmapped_fields
    FROM compared"""


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as malformed, empty, missing mapped fields or valid."""
    return validate_files(read_documents(spark, data_dir, "landing_files"))


_FIELD_VALUES = f"""
    {sql.FILE_RECORDS},
    field_values AS (
        SELECT file_id, written_at, field_name, json_type(record -> field_name) AS kind,
               record ->> field_name AS text
        FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name
              FROM file_records))"""

INFERRED_SCHEMA_SQL = f"""
    WITH {_FIELD_VALUES},
    typed AS (
        SELECT field_name, kind,
               CASE WHEN kind = 'NULL' OR text = '' THEN NULL
                    WHEN kind IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN kind
                    WHEN NOT regexp_full_match(text, '-?[0-9]{{1,38}}') THEN 'N3'
                    WHEN try_cast(text AS BIGINT) IS NULL THEN 'N2' ELSE 'N1' END AS type
        FROM field_values)
    SELECT field_name,
           CASE WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(type = 'ARRAY') THEN 'array'
                WHEN bool_and(type = 'OBJECT') THEN 'struct'
                WHEN bool_and(type = 'N1') THEN 'bigint'
                WHEN bool_and(type IN ('N1', 'N2')) THEN 'decimal'
                WHEN bool_and(type IN ('N1', 'N2', 'N3')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS present_records, count(*) FILTER (kind = 'NULL') AS null_records
    FROM typed GROUP BY field_name"""


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's data type across all files."""
    return inferred_schema(read_documents(spark, data_dir, "landing_files"))


SCHEMA_DRIFT_SQL = f"""
    WITH {_FIELD_VALUES},
    daily AS (
        SELECT CAST(make_timestamp(epoch_us(written_at)) AS DATE) AS written_date, field_name,
               CASE WHEN kind = 'VARCHAR' THEN 'string'
                    WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
                    ELSE 'number' END AS json_kind,
               count(*) AS records, count(DISTINCT file_id) AS files
        FROM field_values GROUP BY 1, 2, 3)
    SELECT *, written_date = min(written_date) OVER (PARTITION BY field_name, json_kind)
              AND written_date > min(written_date) OVER () AS is_new
    FROM daily"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types seen each day, flagging new ones."""
    return schema_drift(read_documents(spark, data_dir, "landing_files"))


def _declared_value_sql(name: str) -> str:
    value_sql = f"(record ->> '{name}')"
    if name in COORDINATES:
        return sql.parse_number(value_sql)
    return f"CASE WHEN json_type(record, '$.{name}') = 'VARCHAR' THEN {value_sql} END"


_DECLARED_VALUES = ", ".join(
    f"{_declared_value_sql(name)} AS {name}" for name in LISTING_FIELDS
)
_TYPE_MISMATCHES = ", ".join(
    f"CASE WHEN (record ->> '{name}') <> '' AND {_declared_value_sql(name)} IS NULL THEN '{name}' END"
    for name in LISTING_FIELDS
)
DECLARED_RECORDS_SQL = f"""
    WITH {sql.FILE_RECORDS}
    SELECT file_id, record_no, {_DECLARED_VALUES}, concat_ws(',', {_TYPE_MISMATCHES}) AS bad_fields,
           bad_fields = '' AS accepted
    FROM file_records"""


def bronze_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files with the declared schema and return both accepted and quarantined records."""
    root = new_folder(spark, "declared")
    files = read_documents(spark, data_dir, "landing_files")
    load_result = load_with_schema(files, f"{root}/bronze", f"{root}/quarantine")
    accepted = load_result.bronze.read().withColumn("bad_fields", F.lit(""))
    records = accepted.unionByName(load_result.bad_records.read().drop("text"))
    return records.withColumn("accepted", F.col("bad_fields") == "")
