"""Helpers for marker files, file listings and moves on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is or contains an entry that Spark's readers do not treat as hidden."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return False
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not statuses.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of every file in a scan's file index, including zero-length files."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from `source` to the same relative paths in `target`, without overwriting."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_contents(source_dir: JavaObject, target_dir: JavaObject) -> None:
        for status in fs.listStatus(source_dir):
            path = status.getPath()
            if not (name := path.getName()).startswith(("_", ".")) or "=" in name:
                destination = path_cls(target_dir, name)
                if status.isDirectory() and fs.exists(destination):
                    move_contents(path, destination)
                elif not fs.rename(path, destination):
                    raise OSError(f"cannot move {path} to {destination}")

    move_contents(source_path, target_path)


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if one path contains the other, to prevent a job from overwriting its own input."""
    shorter, longer = sorted(
        address(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if longer.startswith(shorter):
        raise ValueError(f"cannot write {target} while reading {source}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a small marker file, or '' if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    return (
        _read_all(fs.open(hadoop_path)).decode("utf-8")
        if fs.exists(hadoop_path)
        else ""
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    return _read_all(fs.open(hadoop_path))


def _read_all(stream: JavaObject) -> bytes:
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
