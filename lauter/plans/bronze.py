"""Bronze layer: raw Landing records stored as Parquet, with all fields and no cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lauter.errors import NoRecordsError, UnreadableFilesError
from lauter.presets import LISTINGS
from lauter.sources.filesystem import require_disjoint_paths
from lauter.sources.json_files import ExpectedFields, infer_json_lines, scan_json_arrays
from lauter.sources.tables import Table
from lauter.spec import TableSpec
from lauter.workspace import ScratchDir, new_folder

log = logging.getLogger(__name__)


def load_bronze_from_json_arrays(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    spec: TableSpec = LISTINGS,
    *,
    report_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite Bronze with the records from a directory of files that each hold one JSON array.

    Returns the `path` of each unreadable file and also writes that list to `report_path`. Fails
    before modifying Bronze if Landing has no records, or if `strict` is set and a file is unreadable.
    """
    require_disjoint_paths(spark, landing_path, bronze_path)
    report = Table(spark, report_path or new_folder(spark, "unreadable-files"))
    with ScratchDir(spark, "bronze") as scratch:
        staging_path = scratch.new_path()
        records, unreadable = scan_json_arrays(
            spark, landing_path, staging_path, _get_raw_field_types(spec)
        )
        report.overwrite(unreadable)
        if not report.read().isEmpty():
            message = f"some Landing files are unreadable; see {report.path}"
            if strict:
                raise UnreadableFilesError(message)
            log.warning(message)
        _overwrite_bronze(records, landing_path, Table(spark, bronze_path))
    return report.read()


def load_bronze_from_json_lines(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    spec: TableSpec = LISTINGS,
    *,
    within: str | None = None,
) -> None:
    """Overwrite Bronze with records from a JSON Lines directory, nested under `within` if given.

    If a mapped field mixes numbers and strings, numbers are converted to a canonical string form,
    so equality between records does not depend on the contents of other records.
    """
    require_disjoint_paths(spark, landing_path, bronze_path)
    Table(spark, landing_path).require_finished()
    records = infer_json_lines(
        spark, landing_path, _get_raw_field_types(spec), within, numbers_by_value=True
    )
    _overwrite_bronze(records, landing_path, Table(spark, bronze_path))


def _get_raw_field_types(spec: TableSpec) -> ExpectedFields:
    return {name: spec.raw_types.get(name) for name in spec.raw_fields}


def _overwrite_bronze(
    records: DataFrame | None, landing_path: str, bronze: Table
) -> None:
    if records is None or (not records.columns and records.isEmpty()):
        raise NoRecordsError(
            f"{landing_path} holds no record; {bronze.path} is unchanged"
        )
    # A feed of `{}` records has an empty schema, which Parquet cannot store, so add a placeholder.
    bronze.overwrite(
        records if records.columns else records.selectExpr("true AS _no_fields")
    )
