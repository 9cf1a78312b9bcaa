"""Save and load a fitted model's arrays and settings as one file on any Spark-supported filesystem."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from lauter.sources import filesystem


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write arrays to a new NumPy `.npz` file. Raise `FileExistsError` if `path` exists."""
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    filesystem.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray | int | float]:
    """Load a file written by `save_arrays`, converting 0-d arrays to Python scalars."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    with np.load(io.BytesIO(filesystem.read_bytes(spark, path))) as archive:
        return {
            name: value if value.ndim else value.item()
            for name, value in archive.items()
        }
