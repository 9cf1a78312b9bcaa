"""Text expressions. A "space" is U+0020 only: tabs and no-break spaces are ordinary characters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(name: str) -> Column:
    """Return the top-level column `name`, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def tidy(text: Column | str) -> Column:
    """Trim spaces and convert to title case: ' ab-CD éf' becomes 'Ab-cd Éf'."""
    return F.initcap(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase the text for comparison."""
    return F.lower(F.trim(text))


def is_blank(text: Column | str) -> Column:
    return F.trim(text) == ""


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def normalize_phone(phone: Column | str) -> Column:
    """Return the phone digits, or null for placeholders (under seven digits, or all identical)."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.nullif(F.regexp_extract(digits, r"\A(?!(.)\1*+\z).{7,}", 0), F.lit(""))


def normalize_url(url: Column | str) -> Column:
    """Lowercase a URL and strip its scheme, 'www.' and trailing slashes; null if no dot remains."""
    pattern = r"(?s)\A(?:https?://)?+(?:www\.)?+([^.]*+\.(?:.*[^/])?)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))
