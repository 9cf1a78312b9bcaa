"""Helpers for building test data and comparing results."""

import datetime as dt
import json
import math
from collections import Counter
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter import presets
from lauter.sources.pages import RESPONSE_SCHEMA

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
PAIR_SCHEMA = "pair_id bigint, id_a string, id_b string, is_same boolean"
SNAPSHOT_SCHEMA = StructType(list(presets.RAW_LISTING_SCHEMA)).add(
    "snapshot_date", "date"
)

_request_ids = count(1)


def day(day_of_month):
    return dt.date(2025, 3, day_of_month)


def arrow_table(rows, schema):
    """Build an Arrow table from dictionaries. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def make_raw_df(spark, *rows):
    return make_df(spark, rows, presets.RAW_LISTING_SCHEMA)


def make_listing(id_brewery, **fields):
    """Build a Silver row, defaulting unspecified fields to an empty string or zero."""
    defaults = dict.fromkeys(presets.TEXT_FIELDS[1:], "") | dict.fromkeys(
        presets.COORDINATES, 0.0
    )
    return {"id_brewery": id_brewery, **defaults, **fields}


def make_silver_df(spark, rows):
    return make_df(spark, rows, presets.SILVER_LISTING_SCHEMA)


def change(update_id, id, minute=0, is_deleted=False, **fields):
    changed_at = None if minute is None else NOON + dt.timedelta(minutes=minute)
    timestamps = {"changed_at": changed_at, "logged_at": NOON}
    return {
        "update_id": update_id,
        "id": id,
        "is_deleted": is_deleted,
        **timestamps,
        **fields,
    }


def make_page_body(*ids, **fields):
    return json.dumps([{"id": id, **fields} for id in ids], ensure_ascii=False)


def make_response(page, body, status=200, feed_id=1, run_date=day(1), attempt=1):
    request_id = next(_request_ids)
    return {
        "request_id": request_id,
        "feed_id": feed_id,
        "run_date": run_date,
        "attempt": attempt,
        "page": page,
        "requested_at": NOON + dt.timedelta(seconds=40 * request_id),
        "status": status,
        "elapsed_ms": None if status is None else request_id % 97,
        "body": body,
    }


def make_crawl(*pages, **crawl_keys):
    """Build responses numbered from 1. Each page is a body, a (body, status) pair, or `...` to skip it."""
    responses = [page if isinstance(page, tuple) else (page, 200) for page in pages]
    return [
        make_response(page_number, body, status, **crawl_keys)
        for page_number, (body, status) in enumerate(responses, 1)
        if body is not ...
    ]


def make_response_df(spark, rows):
    return make_df(spark, rows, RESPONSE_SCHEMA)


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def data_files(path):
    """Map each data file under `path` to its modification time, for detecting rewrites."""
    files = Path(path).rglob("part-*")
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in files}


def folders(path):
    return {entry.name for entry in Path(path).iterdir() if "=" in entry.name}


def stage_metrics(spark, action):
    """Run `action` and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def executed_plan(df):
    """Run the query and return its final physical plan as text."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` matches the query result, ignoring row order. `record` is compared as parsed JSON."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    actual = _comparable_rows(actual)
    expected = _comparable_rows(expected)
    assert (
        actual == expected
    ), f"surplus: {actual - expected}\nmissing: {expected - actual}"


def _comparable_rows(table):
    return Counter(
        tuple(
            _comparable(json.loads(v) if name == "record" else v)
            for name, v in row.items()
        )
        for row in table.to_pylist()
    )


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    if isinstance(value, dict):
        return tuple((key, _comparable(item)) for key, item in value.items())
    return value
