"""Fixed-size hashes of entire rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from lauter.functions.json import PRECISE_TIMESTAMP_OPTIONS
from lauter.functions.text import field


def row_digest(schema: StructType) -> Column:
    """Return the 32-byte SHA-256 digest of all columns.

    Rows that `distinct` treats as equal have the same digest.
    """
    values = [_serialize_column(struct_field) for struct_field in schema]
    # Length prefixes distinguish null from '' and make value boundaries unambiguous.
    lengths = (F.coalesce(F.octet_length(value), F.lit(-1)) for value in values)
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *values), 256))


def _serialize_column(struct_field: StructField) -> Column:
    value = field(struct_field.name)
    if isinstance(struct_field.dataType, StringType):
        return value
    if isinstance(struct_field.dataType, NumericType):
        # Adding 0 turns -0.0 into 0.0.
        return (value + 0).cast("string")
    return F.to_json(F.array(value), PRECISE_TIMESTAMP_OPTIONS)
