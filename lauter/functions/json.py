"""Strict parsing of strings expected to contain a single JSON array of objects.

`from_json` alone is too permissive for validating raw data: it accepts single quotes, NaN and
trailing content after the closing bracket. The parsers here return null for such input.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# JSON write options. By default Spark truncates timestamps to milliseconds.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INTEGER = r"(?:[0-9]++|-[1-9][0-9]*+)(?![.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_EMPTY_DOCUMENT = r"\A[ \t\r\n]*(\[[ \t\r\n]*\]|\{[ \t\r\n]*\}|null)[ \t\r\n]*\z"
_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."

# Marks content that this module inserts before parsing. Random, so that input cannot spoof it.
_NUMBER_MARKER = f"x{secrets.token_hex(8)}z"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def count_objects(text: Column | str) -> Column:
    """Count the objects in the array. This is the cheapest check, as it materialises no values."""
    return F.array_size(_parse_records(text, StructType()))


def extract_object_fields(text: Column | str, names: Iterable[str]) -> Column:
    """Extract the named fields into one struct per object.

    Strings are returned unchanged and other values as JSON text. Numbers keep their original
    formatting.
    """
    names = list(names)

    def strip_markers(record: Column) -> Column:
        return F.struct(*(_unquote_numbers(record[name]).alias(name) for name in names))

    return F.transform(
        _parse_records(_quote_numbers(text), _build_string_schema(names)), strip_markers
    )


def extract_object_keys(text: Column | str) -> Column:
    """Return an array of top-level keys for each object."""
    return F.transform(
        _parse_records(text, MapType(StringType(), StringType())), F.map_keys
    )


def split_json_array(text: Column | str) -> Column:
    """Split an already validated array of objects into one JSON line per element."""
    lines = F.from_json(_quote_numbers(text), "array<string>", _STRICT_JSON_OPTIONS)
    return F.transform(F.transform(lines, _unquote_numbers), _unescape_surrogates)


def is_well_formed(text: Column | str) -> Column:
    """Check whether the text is a single JSON value of any type."""
    return F.coalesce(
        _parse_value(text, StringType(), lambda value: F.lit(True)), F.lit(False)
    )


def is_empty_document(text: Column | str) -> Column:
    """Check whether the text is JSON `[]`, `{}` or `null`."""
    return F.rlike(text, F.lit(_EMPTY_DOCUMENT))


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null for any other text."""
    return F.when(text.rlike(rf"\A{_NUMBER}\z"), text.cast("double"))


def to_text(value: Column, data_type: DataType) -> Column:
    """Convert a value of an inferred type back to text: strings unchanged, other types as JSON."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    if not isinstance(data_type, DoubleType):
        return value.cast("string")
    # Spark uses scientific notation from 1e7 upwards, which would corrupt phone numbers.
    fixed_point = F.regexp_replace(
        value.cast("decimal(27,10)").cast("string"), r"(?<!\.)0+\z", ""
    )
    return F.when(F.abs(value).between(1e7, 1e16), fixed_point).otherwise(
        value.cast("string")
    )


def to_canonical_text(value: Column) -> Column:
    """Convert a variant to text, with strings unchanged and numbers in canonical form."""
    text = value.cast("string")
    number = parse_number(text)
    integer_text = F.when(
        number == F.rint(number), text.try_cast("decimal(38,0)").cast("string")
    )
    is_number = number.isNotNull() & (F.schema_of_variant(value) != "STRING")
    return F.when(is_number, F.coalesce(integer_text, number.cast("string"))).otherwise(
        text
    )


def extract_tagged_fields(text: Column | str, names: Iterable[str]) -> Column:
    """Like `extract_object_fields`, but tag values to distinguish "12" from 12.

    Read them with `get_json_type` and `untag_string`. Non-string values are returned as JSON text.
    """
    names = list(names)
    parsed = _parse_records(
        _tag_strings(text), _build_string_schema(" " + name for name in names)
    )
    return parsed.cast(ArrayType(_build_string_schema(names)))


def extract_tagged_maps(text: Column | str) -> Column:
    """Return a map of tagged keys to tagged values for each object, preserving duplicate keys."""
    return _parse_records(_tag_strings(text), MapType(StringType(), StringType()))


def untag_string(tagged: Column) -> Column:
    """Return the content of a tagged string, or null for any other JSON type."""
    content = F.replace(F.substr(tagged, F.lit(2)), F.lit('" '), F.lit('"'))
    return F.when(tagged.startswith(" "), content)


def is_empty_string(tagged: Column) -> Column:
    return tagged == " "


def get_json_type(tagged: Column) -> Column:
    """Return a tagged value's type: 'null', 'string', 'array', 'object', 'boolean' or 'number'."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(" "), "string")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _tag_strings(text: Column | str) -> Column:
    """Tag JSON strings by inserting a space after every quote.

    Whitespace between tokens is ignored, so validity is unaffected. Every string then starts with
    a space, which no other JSON value does. Unicode-escaped quotes also get a space, so that
    `untag_string` can safely remove one after every quote.
    """
    backslashes_escaped = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    quotes_normalized = F.replace(backslashes_escaped, F.lit(r"\u0022"), F.lit(r"\""))
    return F.replace(quotes_normalized, F.lit('"'), F.lit('" '))


def _quote_numbers(text: Column | str) -> Column:
    """Wrap all numbers except plain integers in marked strings so Spark does not reformat them."""
    pattern = rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})(?=\s*[,\]}}])'
    return F.regexp_replace(text, pattern, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')


def _unquote_numbers(text: Column) -> Column:
    return F.when(
        text.contains(_NUMBER_MARKER),
        F.regexp_replace(text, f'"?{_NUMBER_MARKER}"?', ""),
    ).otherwise(text)


def _parse_records(text: Column | str, record_type: DataType) -> Column:
    return _parse_value(
        text,
        ArrayType(record_type),
        lambda items: F.when(F.forall(items, F.isnotnull), items),
    )


def _parse_value(
    text: Column | str, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    """Parse exactly one value of `data_type` and apply `func`. Return null for any other text."""
    # The wrapper keeps its structure only if the text is a single value with no trailing content.
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":{{"values":['),
        text,
        F.lit(f'],"{_NUMBER_MARKER}":null}}}}'),
    )
    # Spark continues parsing after some errors and reports them only in the corrupt record column.
    schema = (
        StructType()
        .add(_NUMBER_MARKER, MapType(StringType(), ArrayType(data_type)))
        .add("damage", "string")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}

    def unwrap(parsed: Column) -> Column:
        values = parsed[_NUMBER_MARKER]["values"]
        has_expected_keys = F.map_keys(parsed[_NUMBER_MARKER]) == F.lit(
            ["values", _NUMBER_MARKER]
        )
        is_valid = (
            parsed["damage"].isNull() & has_expected_keys & (F.array_size(values) == 1)
        )
        return F.when(is_valid, func(F.get(values, 0)))

    return let(F.from_json(wrapped, schema, options), unwrap)


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _unescape_surrogates(line: Column) -> Column:
    """Unescape characters above U+FFFF, such as emoji, which Spark escapes when copying JSON."""
    segments = F.regexp_extract_all(line, F.lit(_SURROGATE_PAIR + r"|\\.|[^\\]+"), 0)

    def decode(segment: Column) -> Column:
        character = F.get_json_object(
            F.concat(F.lit('["'), segment, F.lit('"]')), "$[0]"
        )
        return F.when(segment.startswith("\\uD"), character).otherwise(segment)

    decoded = F.array_join(F.transform(segments, decode), "")
    return F.when(line.contains("\\uD"), decoded).otherwise(line)
