"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor's own disk, so losing an executor loses no finished step.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lauter.errors import LauterError
from lauter.session import using_settings
from lauter.sources import filesystem

# Shuffle files are not needed after a write. By default, Spark keeps them until a later GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise LauterError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lauter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the checkpoint directory."""
    return f"{parent or shared_folder(spark)}/lauter-{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_folder(spark, 'package')}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` and truncate its lineage, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchDir:
    """A unique directory for the intermediate tables of one job.

    As a context manager, it deletes the directory when the block succeeds. A job that returns a lazy
    result leaves the directory in place, since the result still reads from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        label: str,
        compression: str = "snappy",
        parent: str | None = None,
    ) -> None:
        self._spark = spark
        self._compression = compression
        self._folder = new_folder(spark, label, parent)
        self._paths_given = 0

    def new_path(self) -> str:
        self._paths_given += 1
        return f"{self._folder}/step-{self._paths_given}"

    def store(self, df: DataFrame) -> str:
        """Write `df` as Parquet and return the path. Dictionary encoding is not worth its cost here."""
        path = self.new_path()
        writer = df.write.option("parquet.enable.dictionary", False)
        with using_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            writer.parquet(path, compression=self._compression)
        return path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and return a DataFrame that reads it back.

        Unlike a checkpoint, the scan supports column pruning and has accurate size statistics, so
        Spark chooses the next join strategy from the actual size rather than an estimate.
        """
        return self._spark.read.schema(df.schema).parquet(self.store(df))

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            fs, path = filesystem.resolve(self._spark, self._folder)
            fs.delete(path, True)
