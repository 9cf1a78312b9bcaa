"""Bronze ingestion with schema enforcement, for pipelines that cannot tolerate schema drift.

These jobs take Landing files as rows of `file_id` and `content`. Each declared field must be a
string or a double.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lauter.errors import SpecError
from lauter.functions import json
from lauter.functions.text import field, concat_matching_names
from lauter.presets import RAW_LISTING_SCHEMA
from lauter.sources.tables import Table
from lauter.workspace import ScratchDir


class SchemaLoadResult(NamedTuple):
    """Output tables of a load. Every record or malformed file is in exactly one of them."""

    bronze: Table
    bad_records: Table
    bad_files: Table


def load_with_schema(
    files: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    schema: StructType = RAW_LISTING_SCHEMA,
) -> SchemaLoadResult:
    """Overwrite Bronze with records that match `schema` and quarantine the rest with its raw text."""
    spark = files.sparkSession
    tables = SchemaLoadResult(
        Table(spark, bronze_path),
        Table(spark, f"{quarantine_path}/records"),
        Table(spark, f"{quarantine_path}/files"),
    )
    with ScratchDir(spark, "declared") as scratch:
        validated = scratch.keep(validate_records(files, schema))
        unreadable = validated.filter(F.col("record_no").isNull())
        tables.bad_files.overwrite(
            unreadable.select("file_id", F.col("text").alias("content"))
        )
        tables.bad_records.overwrite(validated.filter(F.col("bad_fields") != ""))
        valid_records = validated.filter(
            F.col("record_no").isNotNull() & (F.col("bad_fields") == "")
        )
        tables.bronze.overwrite(valid_records.drop("bad_fields", "text"))
    return tables


def validate_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return one typed row per record, and one row with a null `record_no` per unreadable file.

    String fields must be JSON strings. Numeric fields also accept numeric strings and ''. Invalid
    fields are set to null and listed in `bad_fields`. `text` holds the raw content to quarantine.
    """
    parsed = files.withColumn(
        "_records", json.extract_tagged_fields("content", schema.names)
    )
    raw_records = json.split_json_array("content").alias("raw")
    records = parsed.select(
        "file_id",
        F.when(F.col("_records").isNull(), F.col("content")).alias("_broken"),
        F.arrays_zip(F.col("_records").alias("tagged"), raw_records).alias("_records"),
    ).select(
        "file_id", "_broken", F.posexplode_outer("_records").alias("_index", "_record")
    )

    values, type_mismatches = {}, {}
    for declared in schema:
        tagged = F.col("_record.tagged")[declared.name]
        value = json.untag_string(tagged)
        is_present = tagged.isNotNull()
        if _is_numeric_field(declared):
            value = json.parse_number(F.coalesce(value, tagged))
            is_present &= ~json.is_empty_string(tagged)
        values[declared.name] = value
        type_mismatches[declared.name] = is_present & field(declared.name).isNull()
    rejected_text = F.when(F.col("bad_fields") != "", F.col("_record.raw"))
    return (
        records.filter(F.col("_index").isNotNull() | F.col("_broken").isNotNull())
        .withColumns({**values, "record_no": F.col("_index") + 1})
        .withColumn("bad_fields", concat_matching_names(type_mismatches))
        .withColumn("text", F.coalesce("_broken", rejected_text))
        .select("file_id", "record_no", *map(field, values), "bad_fields", "text")
    )


def coerce_records(
    files: DataFrame, schema: StructType = RAW_LISTING_SCHEMA
) -> DataFrame:
    """Return one typed row per record of each readable file, without rejecting any records.

    String fields accept any value as its JSON text. Unparseable numbers become null.
    """
    records = files.select(
        "file_id",
        F.posexplode(json.extract_object_fields("content", schema.names)).alias(
            "_index", "_record"
        ),
    )
    values = (
        _coerce_field(F.col("_record")[declared.name], declared) for declared in schema
    )
    return records.select("file_id", (F.col("_index") + 1).alias("record_no"), *values)


def conform_to_schema(
    bronze: DataFrame, schema: StructType = RAW_LISTING_SCHEMA
) -> DataFrame:
    """Convert a table with inferred types to `schema`, using the rules of `coerce_records`."""
    text_by_name = {
        source_field.name: json.to_text(field(source_field.name), source_field.dataType)
        for source_field in bronze.schema
    }
    text_cols = (
        text_by_name.get(name, F.lit(None).cast("string")) for name in schema.names
    )
    return bronze.select(*map(_coerce_field, text_cols, schema))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that are not a well-formed JSON array of objects."""
    return files.filter(json.count_objects("content").isNull())


def _coerce_field(text: Column, declared: StructField) -> Column:
    return (json.parse_number(text) if _is_numeric_field(declared) else text).alias(
        declared.name
    )


def _is_numeric_field(declared: StructField) -> bool:
    if not isinstance(declared.dataType, (StringType, DoubleType)):
        raise SpecError(f"{declared.name} must be declared as string or double")
    return isinstance(declared.dataType, DoubleType)
