"""Path-based file tables, optionally partitioned by a column.

Batch and streaming jobs use the same commit protocol, so they can alternate writes to a table. A
change is staged in the table directory and marked as pending before any data file is modified. If
it is interrupted, the next write completes it first. Existing data is only ever replaced through
Spark's own overwrite modes. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lauter.errors import LauterError, SpecError, IncompleteTableError
from lauter.operators.joins import join_lookup, filter_by_keys
from lauter.sources import filesystem
from lauter.workspace import ScratchDir

Layout = Callable[[DataFrame], DataFrame]

# A partition value as a string, optionally followed by a bucket number to select a single bucket.
Folder = tuple

BUCKET = "key_bucket"

_MAX_FOLDERS = 200_000
# Compression codec for frequently rewritten data.
_DENSE_CODEC = "zstd"
_SCHEMA_FILE = "_schema.json"
_BUCKETS_FILE = "_buckets.json"
_PENDING_FILE = "_pending.json"
_APPLIED_FOLDER = "_applied"


class Buckets(NamedTuple):
    """Bucketing spec that splits each partition into `count` folders by the hash of column `key`.

    Another `count` folders hold hot (`changing`) rows: those written by merges, and those flagged
    during compaction as likely to change. Updating a hot row does not rewrite any cold rows.
    """

    key: str
    count: int

    def assign(self, df: DataFrame, changing: Column | bool = False) -> DataFrame:
        bucket = F.pmod(F.hash(F.col(self.key).cast("string")), self.count)
        return df.withColumn(BUCKET, bucket + F.lit(changing).cast("int") * self.count)


@dataclass(frozen=True)
class Table:
    """A table stored as files under `path`.

    Attributes:
        partition_column: Column to partition by. Empty strings and nulls share a partition and are
            both read back as null.
        sort_keys: Optional sort order for the rows in each folder's files.
        max_file_rows: Maximum number of rows per data file, or 0 for no limit.
        layout: Function that distributes rows across write tasks, overriding the default.
        file_format: Name of a Spark file data source.
        buckets: Lets a merge rewrite individual buckets instead of whole partitions. Takes effect
            when the table is first written or overwritten, and is then saved in the table metadata.
    """

    spark: SparkSession
    path: str
    partition_column: str | None = None
    sort_keys: Sequence[str] = ()
    max_file_rows: int = 0
    layout: Layout | None = None
    file_format: str = "parquet"
    buckets: Buckets | None = None

    def exists(self) -> bool:
        return bool(self._marker(_SCHEMA_FILE)) or filesystem.has_data(
            self.spark, self.path
        )

    def require_finished(self) -> None:
        """Raise if a write to the table is in progress or was interrupted."""
        if self._marker(_PENDING_FILE) or filesystem.exists(
            self.spark, f"{self.path}/_temporary"
        ):
            raise IncompleteTableError(
                f"{self.path} is partly written; run its job again"
            )

    def read(self) -> DataFrame:
        return self.read_with_buckets().drop(BUCKET)

    def read_with_buckets(self) -> DataFrame:
        """Read the table, including the bucket column if it is bucketed."""
        self.require_finished()
        return self._scan()

    def read_folders(self, folders: Collection[Folder]) -> DataFrame:
        """Scan only the given folders, including the bucket column if the table is bucketed."""
        return self._within(self.read_with_buckets(), folders)

    def read_partitions(self, values: Iterable) -> DataFrame:
        return self.read_folders(_to_partition_folders(values)).drop(BUCKET)

    def locate(self, df: DataFrame, changing: Column | bool = False) -> DataFrame:
        """Add the bucket column if it is missing, the table is bucketed and `df` has the key."""
        buckets = self._buckets()
        needs_bucket = (
            buckets and buckets.key in df.columns and BUCKET not in df.columns
        )
        return buckets.assign(df, changing) if needs_bucket else df

    def folder_columns(self, df: DataFrame) -> list[str]:
        """Return the partition and bucket columns present in `df`."""
        return [name for name in (self.partition_column, BUCKET) if name in df.columns]

    def folders_of(self, df: DataFrame) -> list[Folder]:
        """Return the folders `df` maps to: buckets if its columns allow, otherwise partitions."""
        bucketed_df = self.locate(df)
        value = F.nullif(F.col(self.partition_column).cast("string"), F.lit(""))
        folders_df = bucketed_df.select(
            value, *self.folder_columns(bucketed_df)[1:]
        ).distinct()
        folder_rows = folders_df.coalesce(1).take(_MAX_FOLDERS + 1)
        if len(folder_rows) > _MAX_FOLDERS:
            raise SpecError(
                f"{self.partition_column} has too many values to partition a table by"
            )
        return list(map(tuple, folder_rows))

    def partition_values(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in `df` as strings."""
        return [
            value for value, *_ in self.folders_of(df.select(self.partition_column))
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping partitions that have no new rows."""
        buckets = self.buckets or self._buckets()
        self._save(df, self.path, buckets, "static")
        self._declare(df.schema, buckets)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the folders present in `df`, which must not read this table."""
        buckets = self._buckets()
        self._save(df, self.path, buckets, "dynamic")
        self._declare(df.schema, buckets)

    def append(
        self, df: DataFrame, writer_id: str | None = None, batch_id: int = 0
    ) -> bool:
        """Append `df` atomically. Return False if `writer_id` replays its last `batch_id`."""
        self.recover()
        if writer_id and self._marker(_applied_marker_path(writer_id)) == str(batch_id):
            return False
        if not self.exists():
            self._declare(df.schema, self.buckets)
        elif schema_diff := set(self._scan().drop(BUCKET).dtypes) ^ set(df.dtypes):
            raise SpecError(
                f"{self.path} and the rows to add differ in {sorted(schema_diff)}"
            )
        with self._staging() as scratch:
            staging_path = scratch.new_path()
            self._save(df, staging_path, self._buckets(), "static")
            self._commit(
                {"files": staging_path, "change_id": writer_id, "batch": str(batch_id)}
            )
        return True

    def replace_folders(
        self, df: DataFrame, folders: Collection[Folder], change_id: str | None = None
    ) -> None:
        """Replace the contents of `folders` with `df`, which may be derived from this table.

        Listed folders with no new rows are dropped. Rows belonging to other folders are ignored.
        `change_id` is recorded as part of the commit; see `has_applied`.
        """
        if not folders:
            self._remember(change_id)
            return
        df = self._within(self.locate(df), folders)
        with self._staging() as scratch:
            change = {"schema": df.schema.jsonValue(), "folders": list(folders)}
            self._commit(
                {**change, "staged": scratch.store(df), "change_id": change_id}
            )

    def replace_partitions(
        self, df: DataFrame, values: Iterable, change_id: str | None = None
    ) -> None:
        self.replace_folders(df, _to_partition_folders(values), change_id)

    def merge(
        self, keys_df: DataFrame, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Upsert by deleting the rows that match `keys_df` and inserting `df`.

        Only folders with deletes or inserts are rewritten. If `keys_df` includes the partition
        column, the other folders are also pruned from the scan. The merge is idempotent as long as
        `keys_df` covers every row in `df`.
        """
        self.recover()
        if not self.exists():
            self.overwrite_partitions(df)
            self._remember(change_id)
            return
        if self.partition_column in keys_df.columns:
            deletes_df = self.locate(keys_df)
            if BUCKET in deletes_df.columns:
                deletes_df = deletes_df.union(self.locate(keys_df, changing=True))
        else:
            deletes_df = filter_by_keys(self.read_with_buckets(), keys_df)
        df = self.locate(df, changing=True)
        folder_cols = self.folder_columns(deletes_df)
        folders = self.folders_of(
            deletes_df.select(folder_cols).union(df.select(folder_cols))
        )
        retained_df = join_lookup(
            self.read_folders(folders), keys_df, keys_df.columns, "left_anti"
        )
        self.replace_folders(retained_df.unionByName(df), folders, change_id)

    def recover(self) -> None:
        """Prepare the table for writing by completing any interrupted commit."""
        if filesystem.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise LauterError(
                f"{self.path} belongs to Spark's file sink; copy it to change it"
            )
        if pending := self._marker(_PENDING_FILE):
            self._apply(json.loads(pending))

    def has_applied(self, change_id: str) -> bool:
        """Return whether `change_id` has been applied since the table was last overwritten."""
        return bool(self._marker(_applied_marker_path(change_id)))

    def _staging(self) -> ScratchDir:
        return ScratchDir(
            self.spark, "change", _DENSE_CODEC, parent=f"{self.path}/_staging"
        )

    def _commit(self, change: dict) -> None:
        self._set_marker(_PENDING_FILE, json.dumps(change))
        self._apply(change)

    def _apply(self, change: dict) -> None:
        if "files" in change:
            filesystem.move_data(self.spark, change["files"], self.path)
        else:
            schema = StructType.fromJson(change["schema"])
            staged_df = self.spark.read.schema(schema).parquet(change["staged"])
            self.overwrite_partitions(staged_df)
            self._empty(
                set(map(tuple, change["folders"])), set(self.folders_of(staged_df))
            )
        self._remember(change["change_id"], change.get("batch", "applied"))
        self._set_marker(_PENDING_FILE, "")

    def _remember(self, change_id: str | None, marker_text: str = "applied") -> None:
        if change_id is not None:
            self._set_marker(_applied_marker_path(change_id), marker_text)

    def _declare(self, schema: StructType, buckets: Buckets | None) -> None:
        """Persist the schema so that '007' stays a string and an empty table keeps its columns."""
        if buckets:
            self._set_marker(_BUCKETS_FILE, json.dumps(buckets))
            fields = [field for field in schema if field.name != BUCKET]
            schema = StructType(fields).add(BUCKET, "integer")
        self._set_marker(_SCHEMA_FILE, schema.json())

    def _buckets(self) -> Buckets | None:
        if buckets_json := self._marker(_BUCKETS_FILE):
            return Buckets(*json.loads(buckets_json))
        return self.buckets if self.buckets and not self.exists() else None

    def _save(
        self, df: DataFrame, path: str, buckets: Buckets | None, overwrite_mode: str
    ) -> None:
        df = buckets.assign(df) if buckets and BUCKET not in df.columns else df
        writer = self._arrange(df).write.format(self.file_format).mode("overwrite")
        if buckets and self.file_format == "parquet":
            writer = writer.option("compression", _DENSE_CODEC)
        if self.partition_column:
            writer = writer.partitionBy(
                self.partition_column, *([BUCKET] if buckets else [])
            )
        if self.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.max_file_rows)
        writer.option("partitionOverwriteMode", overwrite_mode).save(path)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Distribute rows to limit files per folder without sending a skewed value to one task.

        A range sort splits a large folder at key boundaries. Rebalancing splits it by size, along
        with any small folder that shares its shuffle partition.
        """
        folder_cols = self.folder_columns(df)
        if self.layout:
            return self.layout(df)
        if self.sort_keys:
            return df.orderBy(*folder_cols, *self.sort_keys)
        return df.hint("rebalance", *folder_cols) if folder_cols else df

    def _empty(self, replaced: set[Folder], written: set[Folder]) -> None:
        """Truncate replaced folders that received no rows, since dynamic overwrite skips them."""
        if not (partitions := {folder[:1] for folder in replaced - written}):
            return
        table_df = self._scan()
        existing = set(self.folders_of(self._within(table_df, partitions)))
        stale = {
            folder for folder in existing - written if {folder, folder[:1]} & replaced
        }
        retained_partitions = {folder[:1] for folder in existing - stale}
        folder_cols = self.folder_columns(table_df)
        for folder in {
            folder if folder[:1] in retained_partitions else folder[:1]
            for folder in stale
        }:
            static_cols = folder_cols[: len(folder)]
            empty_df = self.spark.createDataFrame(
                [], table_df.drop(*static_cols).schema
            ).limit(0)
            partition_spec = ", ".join(
                f"`{name}` = :level{depth}" if name in static_cols else name
                for depth, name in enumerate(folder_cols)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {{stored}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
                args={f"level{depth}": value for depth, value in enumerate(folder)},
                stored=table_df,
                nothing=empty_df,
            )

    def _scan(self) -> DataFrame:
        """Read with the saved schema, or infer it and read non-date partition values as strings."""
        reader = self.spark.read.format(self.file_format).option(
            "partitionOverwriteMode", "static"
        )
        schema_json = self._marker(_SCHEMA_FILE)
        if schema_json:
            return reader.schema(StructType.fromJson(json.loads(schema_json))).load(
                self.path
            )
        inferred_df = reader.load(self.path)
        if dict(inferred_df.dtypes).get(self.partition_column, "string") in (
            "string",
            "date",
        ):
            return inferred_df
        fields = inferred_df.drop(self.partition_column).schema.fields
        schema = StructType([*fields, StructField(self.partition_column, StringType())])
        return reader.schema(schema).load(self.path)

    def _within(self, df: DataFrame, folders: Collection[Folder]) -> DataFrame:
        """Filter `df` to `folders`, casting values to the column's type for partition pruning."""
        column = F.col(self.partition_column)
        dtype = df.schema[self.partition_column].dataType
        values = {value for value, *_ in folders}
        predicate = column.isin(
            [F.lit(value).cast(dtype) for value in sorted(values - {None})]
        )
        if None in values:
            predicate |= column.isNull() | (
                column == "" if dtype == StringType() else False
            )
        if folder_keys := [
            f"{folder[1]}/{folder[0] or ''}" for folder in folders if len(folder) > 1
        ]:
            folder_key = F.concat_ws(
                "/", BUCKET, F.coalesce(column.cast("string"), F.lit(""))
            )
            predicate &= folder_key.isin(folder_keys)
        return df.filter(predicate)

    def _marker(self, name: str) -> str:
        return filesystem.read_marker(self.spark, f"{self.path}/{name}")

    def _set_marker(self, name: str, text: str) -> None:
        if self._marker(name) != text:
            filesystem.write_marker(self.spark, f"{self.path}/{name}", text)


def _to_partition_folders(values: Iterable) -> set[Folder]:
    return {(None if value is None or value == "" else str(value),) for value in values}


def _applied_marker_path(change_id: str) -> str:
    return f"{_APPLIED_FOLDER}/change-{quote(change_id, safe='')}"
