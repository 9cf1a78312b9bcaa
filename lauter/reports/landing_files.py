"""Reports on Landing files, given as rows of `file_id`, `written_at` and `content`.

A file is readable if it is a well-formed JSON array of objects. Only those files yield records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions import json
from lauter.functions.time import utc_date
from lauter.presets import LISTING_FIELDS
from lauter.workspace import checkpoint

# A bit flag encodes each value's narrowest type. Column types list the value types they accept.
_VALUE_TYPES = ("boolean", "array", "object", "bigint", "decimal", "double", "text")
_BITS = {name: 1 << index for index, name in enumerate(_VALUE_TYPES)}
_COLUMN_TYPES = {
    "boolean": ("boolean",),
    "array": ("array",),
    "struct": ("object",),
    "bigint": ("bigint",),
    "decimal": ("bigint", "decimal"),
    "double": ("bigint", "decimal", "double"),
}


def validate_files(
    files: DataFrame, required_fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Return each file's `verdict` and its missing and unmapped fields. Requires no shuffle."""

    def summarise(keys: Column) -> Column:
        fields = F.sort_array(F.array_distinct(F.flatten(keys)))
        return F.struct(
            F.array_size(keys).cast("bigint").alias("records"), fields.alias("fields")
        )

    summary = json.let(json.extract_object_keys("content"), summarise)
    summaries = files.select("file_id", F.inline(F.array(summary)))
    required_array = F.lit(sorted(required_fields))
    missing_fields = F.when(F.col("records") == 0, "").otherwise(
        F.array_join(F.array_except(required_array, "fields"), ",")
    )
    verdict = (
        F.when(F.col("records").isNull(), "malformed")
        .when(F.col("records") == 0, "empty")
        .when(missing_fields != "", "missing_fields")
        .otherwise("ok")
    )
    return summaries.select(
        "file_id",
        verdict.alias("verdict"),
        "records",
        missing_fields.alias("missing_fields"),
        F.array_join(F.array_except("fields", required_array), ",").alias(
            "unmapped_fields"
        ),
    )


def inferred_schema(files: DataFrame) -> DataFrame:
    """Infer each field's type and count the records in which it is present and null.

    The type matters downstream: Silver fills a coordinate with 0 only if it was read as numeric.
    Inference ignores nulls and empty strings, and falls back to string for incompatible types.
    """
    value = F.col("value")
    json_type = F.col("json_kind")
    type_bit = (
        F.when(json_type == "null", 0)
        .when(
            json_type == "string",
            F.when(json.is_empty_string(value), 0).otherwise(_BITS["text"]),
        )
        .when(json_type == "boolean", _BITS["boolean"])
        .when(json_type == "array", _BITS["array"])
        .when(json_type == "object", _BITS["object"])
        .when(~value.rlike(r"\A-?[0-9]{1,38}\z"), _BITS["double"])
        .when(value.cast("decimal(38,0)").between(-(2**63), 2**63 - 1), _BITS["bigint"])
        .otherwise(_BITS["decimal"])
    )
    field_stats = (
        _explode_fields(files)
        .groupBy("key")
        .agg(
            F.bit_or(type_bit).alias("bits"),
            F.count("*").alias("present_records"),
            F.count_if(json_type == "null").alias("null_records"),
        )
    )
    inferred_type = F.when(F.col("bits") == 0, "string")
    for column_type, accepted_types in _COLUMN_TYPES.items():
        incompatible_mask = ~sum(_BITS[name] for name in accepted_types)
        inferred_type = inferred_type.when(
            F.col("bits").bitwiseAND(incompatible_mask) == 0, column_type
        )
    return field_stats.select(
        json.untag_string(F.col("key")).alias("field_name"),
        inferred_type.otherwise("string").alias("inferred_type"),
        "present_records",
        "null_records",
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Count records and files per UTC day, field and JSON type, flagging new field/type pairs."""
    dated_files = files.withColumn("written_date", utc_date("written_at"))
    field_values = _explode_fields(dated_files, "file_id", "written_date")
    daily_counts = checkpoint(
        field_values.groupBy("written_date", "key", "json_kind").agg(
            F.count("*").alias("records"), F.count_distinct("file_id").alias("files")
        )
    )
    first_seen = F.min("written_date").over(Window.partitionBy("key", "json_kind"))
    first_day = daily_counts.agg(F.min("written_date")).scalar()
    is_new = (F.col("first_seen") == F.col("written_date")) & (
        F.col("first_seen") > first_day
    )
    return daily_counts.withColumn("first_seen", first_seen).select(
        "written_date",
        json.untag_string(F.col("key")).alias("field_name"),
        "json_kind",
        "records",
        "files",
        is_new.alias("is_new"),
    )


def _explode_fields(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record and top-level key, with tagged `key` and `value`, and `json_kind`."""
    records = files.select(
        *passthrough_cols,
        F.explode(json.extract_tagged_maps("content")).alias("record"),
    )
    keys = F.map_keys("record")
    records = records.withColumn(
        "repeats_keys", F.size(F.array_distinct(keys)) < F.size(keys)
    )
    entries = records.select("*", F.posexplode("record").alias("index", "key", "value"))
    # Keep the last value of a duplicate key, as JSON parsers do.
    later_keys = F.slice(keys, F.col("index") + 2, F.size(keys))
    is_superseded = F.col("repeats_keys") & F.array_contains(later_keys, F.col("key"))
    return entries.filter(~is_superseded).select(
        *passthrough_cols,
        "key",
        "value",
        json.get_json_type(F.col("value")).alias("json_kind"),
    )
