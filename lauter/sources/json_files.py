"""I/O for the two JSON file layouts: one record per line, or one array per file.

The layouts intentionally have separate readers. Reading a JSON Lines file in multi-line mode
silently returns only its first record.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lauter.functions.json import (
    PRECISE_TIMESTAMP_OPTIONS,
    to_canonical_text,
    count_objects,
)
from lauter.functions.text import field
from lauter.session import case_sensitive_session, pack_small_files
from lauter.sources import filesystem

# Maps each field that a job relies on to its declared type, or None.
ExpectedFields = Mapping[str, str | None]

_BYTE_ORDER_MARK = "\ufeff"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 JSON Lines, keeping null fields so that no column is lost."""
    writer = df.write.options(**PRECISE_TIMESTAMP_OPTIONS)
    writer.json(path, mode="overwrite", ignoreNullFields=False, encoding="UTF-8")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any record that does not match."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def infer_json_lines(
    spark: SparkSession,
    path: str,
    expected: ExpectedFields,
    record_key: str | None = None,
    numbers_by_value: bool = False,
) -> DataFrame | None:
    """Read JSON Lines with a schema inferred from all records. Return None if there are no files.

    Spark's inference ignores empty strings, which then become null in non-string columns. To
    preserve them, an `expected` field that contains one is inferred as a string. Numbers in string
    columns keep their original formatting, unless `numbers_by_value` is set: then they are
    normalized in expected fields, so 10 and 10.0 both become '10'.

    `record_key` is the key that holds the record if each line is wrapped in an envelope. For
    duplicate keys, the last value is used. Keys that differ only in case would collide as column
    names, so all but one get trailing underscores.
    """
    if not filesystem.has_data(spark, path):
        return None
    session = case_sensitive_session(spark)
    types = _field_types(
        _infer_schema(session.read.text(path, recursiveFileLookup=True), expected)
    )
    types = _field_types(types.get(record_key, StructType())) if record_key else types
    types |= {
        name: DataType.fromDDL(expected[name]) for name in types if expected.get(name)
    }
    variant_cols = [
        name
        for name in expected
        if numbers_by_value and types.get(name) == StringType()
    ]
    record_schema = _to_struct_type(types | dict.fromkeys(variant_cols, VariantType()))

    schema = (
        _to_struct_type({record_key: record_schema}) if record_key else record_schema
    )
    raw_df = session.read.json(
        path, schema=schema, mode="PERMISSIVE", recursiveFileLookup=True
    )
    records = raw_df.select(f"{record_key}.*") if record_key else raw_df
    records = records.withColumns(
        {name: to_canonical_text(field(name)) for name in variant_cols}
    )
    renames = zip(records.columns, _resolve_case_conflicts(records.schema, expected))
    return records.select(
        *(field(old).cast(new.dataType).alias(new.name) for old, new in renames)
    )


def scan_json_arrays(
    spark: SparkSession, source_dir: str, staging_dir: str, expected: ExpectedFields
) -> tuple[DataFrame | None, DataFrame]:
    """Read a directory of files that should each contain one JSON array of objects.

    Returns the records from well-formed files (None if there are none) and the `path` of every
    other file. Malformed files contribute no records and are excluded from schema inference. A
    leading byte order mark is ignored.

    Each file is opened once. Valid files are copied to `staging_dir` as one line each, so schema
    inference and parsing run on a few splittable files, with every value preserved verbatim.
    """
    files_df = spark.read.load(
        source_dir, format="binaryFile", recursiveFileLookup=True
    )
    text_without_bom = F.ltrim(F.col("content").cast("string"), F.lit(_BYTE_ORDER_MARK))
    text_df = files_df.select(
        F.input_file_name().alias("path"), text_without_bom.alias("text")
    )
    counted_df = text_df.withColumn("records", count_objects("text"))
    # Line breaks cannot occur inside a JSON string, so removing them does not alter any value.
    one_line = F.when(
        F.col("records") > 0, F.replace(F.replace("text", F.lit("\n")), F.lit("\r"))
    )
    readable_path = F.when(F.col("records").isNotNull(), F.col("path"))
    outputs = F.create_map(F.lit("records"), one_line, F.lit("readable"), readable_path)
    staged_df = counted_df.select(F.explode(outputs).alias("part", "value")).dropna()
    with pack_small_files(spark):
        staged_df.write.partitionBy("part").text(staging_dir)

    # Scans skip zero-length files, so use Spark's file index to find the unreadable ones.
    unreadable_df = filesystem.list_scan_files(files_df)
    if filesystem.has_data(spark, staging_dir):
        readable_df = spark.read.text(f"{staging_dir}/part=readable").toDF("path")
        unreadable_df = unreadable_df.join(readable_df, "path", "left_anti")
    return (
        infer_json_lines(spark, f"{staging_dir}/part=records", expected),
        unreadable_df,
    )


def _infer_schema(lines: DataFrame, expected: ExpectedFields) -> StructType:
    """Infer the schema from a string column in the JVM; Spark rejects duplicate keys in files."""
    spark = lines.sparkSession
    if expected:
        quoted_keys = {*map(json.dumps, expected), *(f'"{name}"' for name in expected)}
        pattern = "|".join(
            re.escape(quoted_key[1:]) for quoted_key in sorted(quoted_keys)
        )
        lines = lines.select(
            F.regexp_replace("value", rf'("(?:{pattern})\s*:\s*)""', '$1"text"')
        )
    lines_ds = getattr(lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_jdf = spark._jsparkSession.read().option("mode", "FAILFAST").json(lines_ds)
    return _merge_duplicate_fields(DataFrame(inferred_jdf, spark).schema)


def _merge_duplicate_fields(dtype: DataType) -> DataType:
    """Merge fields with the same name, falling back to string if their types differ."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_merge_duplicate_fields(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    types = {}
    for f in dtype:
        field_type = _merge_duplicate_fields(f.dataType)
        types[f.name] = (
            field_type if types.get(f.name, field_type) == field_type else StringType()
        )
    return _to_struct_type(types)


def _resolve_case_conflicts(dtype: DataType, preferred: Collection[str]) -> DataType:
    """Append underscores to field names that differ only in case.

    In each conflict, a `preferred` name is left unchanged, or otherwise the lowercase one.
    """
    if isinstance(dtype, ArrayType):
        return ArrayType(_resolve_case_conflicts(dtype.elementType, preferred))
    if not isinstance(dtype, StructType):
        return dtype
    names, seen = {}, set()
    for key in sorted(
        dtype.names, key=lambda key: (key in preferred, len(key), key), reverse=True
    ):
        names[key] = key
        while names[key].lower() in seen:
            names[key] += "_"
        seen.add(names[key].lower())
    return _to_struct_type(
        {names[f.name]: _resolve_case_conflicts(f.dataType, preferred) for f in dtype}
    )


def _field_types(schema: StructType) -> dict[str, DataType]:
    return {f.name: f.dataType for f in schema}


def _to_struct_type(types: Mapping[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])
