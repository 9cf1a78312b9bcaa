"""Cleaning transformations from raw records to the Silver layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lauter.functions.json import to_text
from lauter.functions.text import field, tidy
from lauter.spec import TableSpec, require_columns


def select_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_map`, in mapping order."""
    require_columns(column_map, df.columns, "the input")
    return df.select(
        *(field(source).alias(target) for source, target in column_map.items())
    )


def align_fields(
    raw: DataFrame, spec: TableSpec, optional_fields: Iterable[str]
) -> DataFrame:
    """Cast text fields to string and add a null column for each missing optional field."""

    def make_typed_null(name: str) -> Column:
        default_type = "double" if spec.columns[name] in spec.number_fills else "string"
        return F.lit(None).cast(spec.raw_types.get(name, default_type))

    text_columns = (column for column in raw.schema if column.name in spec.text_fields)
    return raw.withColumns(
        {
            column.name: to_text(field(column.name), column.dataType)
            for column in text_columns
        }
        | {
            name: make_typed_null(name)
            for name in optional_fields
            if name not in raw.columns
        }
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Each task deduplicates locally before the shuffle."""
    return df.distinct()


def drop_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, across all micro-batches if `df` is streaming.

    In a stream, Spark shuffles every duplicate to the single task that holds its key's state, so
    most duplicates are dropped within each Arrow batch before the shuffle.
    """
    if df.isStreaming:
        is_first = F.pandas_udf(
            lambda keys: ~keys.duplicated(), "boolean"
        ).asNondeterministic()
        df = (
            df.withColumn("_first", is_first(field(key))).where("_first").drop("_first")
        )
    return df.dropDuplicates([key])


def fill_null_strings(df: DataFrame, fill_value: str = "") -> DataFrame:
    """Fill nulls in every top-level string column."""
    return df.fillna(fill_value)


def fill_null_numbers(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls and NaNs in the given columns, skipping any with a non-numeric type."""
    numeric_fills = {
        column.name: fill_values[column.name]
        for column in df.schema
        if column.name in fill_values and isinstance(column.dataType, NumericType)
    }
    return df.fillna(numeric_fills) if numeric_fills else df


def trim_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing ASCII spaces."""
    return _transform_columns(df, columns, F.trim)


def title_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert to title case, treating only ASCII spaces as word delimiters."""
    return _transform_columns(df, columns, F.initcap)


def trim_and_title_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given columns, then convert them to title case."""
    return _transform_columns(df, columns, tidy)


def add_partition_column(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the partition column as a copy, so that the source column stays in the data files.

    Empty strings become null, since that is how their partition directory is read back.
    """
    source = field(spec.partition_source)
    return df.withColumn(
        spec.partition_column, F.when(source.cast("string") != "", source)
    )


def clean_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill nulls and normalize text in the Silver columns present, preserving the row count."""
    filled = fill_null_numbers(fill_null_strings(df, spec.text_fill), spec.number_fills)
    return trim_and_title_case(
        filled, [name for name in spec.tidied if name in df.columns]
    )


def to_silver(raw: DataFrame, spec: TableSpec, keep: Iterable[str] = ()) -> DataFrame:
    """Map columns, deduplicate rows, then clean values.

    The order affects row counts: rows that only become identical after cleaning are all retained.
    Columns in `keep`, such as a snapshot date, pass through and are part of the deduplication key.
    """
    mapped = select_rename(raw, {**spec.columns, **{name: name for name in keep}})
    return add_partition_column(clean_values(drop_duplicate_rows(mapped), spec), spec)


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(field(name)) for name in columns})
