"""Reports on the listing change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.time import utc_date

_DELAY_LIMITS_SECONDS = {
    "over_5_minutes": 300,
    "over_an_hour": 3_600,
    "over_a_day": 86_400,
}


def update_lateness(updates: DataFrame) -> DataFrame:
    """Report change counts, duplicate deliveries and arrival delays per UTC arrival date.

    A batch merge lets a late change overwrite a newer one from an earlier batch. Use these metrics
    to decide how long to wait before merging, or whether to use the streaming job, which handles
    out-of-order changes correctly.
    """
    changes = updates.groupBy("update_id", "logged_at", "changed_at").count()
    delay_seconds = (F.unix_micros("logged_at") - F.unix_micros("changed_at")) / 1e6
    return changes.groupBy(utc_date("logged_at").alias("logged_date")).agg(
        F.count("*").alias("changes"),
        F.sum(F.col("count") - 1).alias("extra_deliveries"),
        F.count_if(delay_seconds.isNull()).alias("undated"),
        *(
            F.count_if(delay_seconds > limit).alias(name)
            for name, limit in _DELAY_LIMITS_SECONDS.items()
        ),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
