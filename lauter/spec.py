"""Table specification that configures the Bronze, Silver and Gold jobs for a feed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from lauter.errors import SpecError


@dataclass(frozen=True)
class TableSpec:
    """Configuration for transforming a feed's records into a Silver table and Gold counts.

    Attributes:
        columns: Raw field name to Silver column name, in output order. Other fields are dropped.
        group_keys: Silver columns that Gold groups and sorts by.
        count_name: Name of the count column in Gold.
        partition_source: Group key whose values partition Silver and Gold.
        partition_column: Name of the copy of that key, stored only in the partition paths.
        text_fill: Fill value for nulls in every string column.
        number_fills: Fill value for null and NaN, per numeric Silver column.
        tidied: Silver columns that are trimmed and title-cased.
        raw_types: Explicit Spark SQL types for raw fields, overriding schema inference in Bronze.
        text_fields: Raw fields that are strings in Silver, regardless of their inferred Bronze type.
        optional_fields: Raw fields that are read as null if no record has them, instead of failing.
    """

    columns: Mapping[str, str]
    group_keys: Sequence[str]
    count_name: str
    partition_source: str
    partition_column: str
    text_fill: str = ""
    number_fills: Mapping[str, float] = field(default_factory=dict)
    tidied: Sequence[str] = ()
    raw_types: Mapping[str, str] = field(default_factory=dict)
    text_fields: Sequence[str] = ()
    optional_fields: Sequence[str] = ()

    def __post_init__(self) -> None:
        name_counts = Counter(
            name.lower() for name in [*self.silver_columns, self.partition_column]
        )
        duplicates = [name for name, count in name_counts.items() if count > 1]
        if self.count_name in [*self.group_keys, self.partition_column]:
            duplicates.append(self.count_name)
        if duplicates:
            raise SpecError(f"column names are used twice: {', '.join(duplicates)}")
        referenced_columns = [*self.group_keys, *self.number_fills, *self.tidied]
        require_columns(referenced_columns, self.silver_columns, "the column map")
        referenced_fields = [*self.raw_types, *self.text_fields, *self.optional_fields]
        require_columns(referenced_fields, self.raw_fields, "the column map")
        require_columns(
            [self.partition_source], self.group_keys, "the list of group keys"
        )

    @property
    def raw_fields(self) -> list[str]:
        return list(self.columns)

    @property
    def silver_columns(self) -> list[str]:
        return list(self.columns.values())

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Build a specification from a JSON object whose keys are the attribute names."""
        try:
            return cls(**json.loads(text))
        except (TypeError, json.JSONDecodeError) as error:
            raise SpecError(f"not a table specification: {error}") from error


def require_columns(
    required: Iterable[str], available: Iterable[str], source_name: str
) -> None:
    """Raise a `SpecError` listing any required columns that are missing from `available`."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise SpecError(f"{source_name} has no column {', '.join(missing)}")
