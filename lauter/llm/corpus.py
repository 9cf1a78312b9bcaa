"""Document table helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.workspace import ship_package


def texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_columns`, and ship the package to executors."""
    ship_package(documents.sparkSession)
    return drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def count_text_bytes(corpus: DataFrame) -> int:
    """Return the total text size in bytes, including one terminator per text.

    File sizes are not a reliable estimate because compression ratios vary.
    """
    return corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def sample_ids(corpus: DataFrame, eligible: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` distinct `doc_id`s present in both tables."""
    ids = (
        corpus.select("doc_id")
        .join(eligible.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
