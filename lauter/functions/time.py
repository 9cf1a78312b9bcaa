"""Time expressions that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_date(timestamp_col: str, day: dt.date) -> Column:
    """Check whether a timestamp falls on `day` in UTC, using a range for predicate pushdown."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return (F.col(timestamp_col) >= start) & (
        F.col(timestamp_col) < start + dt.timedelta(days=1)
    )
