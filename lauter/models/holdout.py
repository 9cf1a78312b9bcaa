"""Deterministic holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out(*key_columns: Column | str) -> Column:
    """Flag about 20% of keys as held out, using a hash that is independent of their labels."""
    return (
        F.pmod(F.xxhash64(F.lit("held out"), *key_columns), F.lit(_HOLDOUT_MODULUS))
        == 0
    )
