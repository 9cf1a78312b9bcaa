"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from lauter.presets import COORDINATES, LISTING_FIELDS, LISTINGS

RAW_COLUMNS = ", ".join(LISTING_FIELDS)
SILVER_COLUMNS = ", ".join(LISTINGS.silver_columns)
GOLD_KEYS = ", ".join(LISTINGS.group_keys)
COUNTRY_VALUE = "nullif(country, '') AS country_value"
HAS_VALID_COORDINATES = """
    (abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0)"""


def title_cased(expr: str) -> str:
    """Emulate title case, which DuckDB lacks. Wrong for letters with a titlecase form, e.g. ǆ."""
    words = f"string_split({expr}, ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || lower(w)[2:]), ' ')"


def tidied(expr: str) -> str:
    return title_cased(f"trim(coalesce({expr}, ''), ' ')")


def clean_column(name: str) -> str:
    if name in COORDINATES:
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0 ELSE {name} END"
    return tidied(name) if name == "country" else f"coalesce({name}, '')"


CLEANED_COLUMNS = ", ".join(
    f"{clean_column(raw)} AS {name}" for raw, name in LISTINGS.columns.items()
)


def silver_query(raw_relation: str, passthrough_columns: str = "") -> str:
    """Build SQL for Silver's 15 columns. If set, `passthrough_columns` must end with a comma."""
    return f"""
        SELECT {passthrough_columns} {CLEANED_COLUMNS}
        FROM (SELECT DISTINCT {passthrough_columns} {RAW_COLUMNS} FROM {raw_relation})"""


def gold_query(silver_relation: str) -> str:
    return f"""
        SELECT {GOLD_KEYS}, count(*) AS total_breweries, {COUNTRY_VALUE}
        FROM {silver_relation} GROUP BY {GOLD_KEYS}"""


def parse_object_array(expr: str) -> str:
    """Build SQL that parses a JSON array of objects into a list, or null for any other input."""
    return f"""
        CASE WHEN NOT json_valid({expr}) THEN NULL
             WHEN json_type({expr}) <> 'ARRAY' THEN NULL
             WHEN len(list_filter(json_type({expr}, '$[*]'), lambda t: t <> 'OBJECT')) = 0
             THEN json_extract({expr}, '$[*]') END"""


def parse_number(expr: str) -> str:
    pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST({expr} AS DOUBLE) END"


def _coerce_field(name: str) -> str:
    expr = f"(record ->> '{name}')"
    return parse_number(expr) if name in COORDINATES else expr


RECORD_COLUMNS = ", ".join(
    f"{_coerce_field(name)} AS {name}" for name in LISTING_FIELDS
)

# Defines the `files` and `file_records` CTEs.
FILE_RECORDS = f"""
    files AS (SELECT *, {parse_object_array("content")} AS objects FROM landing_files),
    file_records AS (
        SELECT file_id, written_at, CAST(generate_subscripts(objects, 1) AS INT) AS record_no,
               unnest(objects) AS record
        FROM files)"""

# Defines the `counted_pages`, `leading_pages`, `crawls` and `landed_records` CTEs.
CRAWLS = rf"""
    counted_pages AS (
        SELECT *, CASE WHEN status = 200 THEN {parse_object_array("body")} END AS objects
        FROM api_pages
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, run_date, attempt, page ORDER BY request_id DESC) = 1),
    leading_pages AS (
        SELECT * FROM counted_pages WHERE len(objects) > 0 AND page >= 1
        QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, attempt ORDER BY page) = page),
    stops AS (
        SELECT feed_id, run_date, attempt, CAST(count(page) + 1 AS INT) AS page,
               CAST(coalesce(sum(len(objects)), 0) AS BIGINT) AS records,
               max(requested_at) AS read_at
        FROM (SELECT DISTINCT feed_id, run_date, attempt FROM api_pages)
        LEFT JOIN leading_pages USING (feed_id, run_date, attempt)
        GROUP BY feed_id, run_date, attempt),
    crawls AS (
        SELECT feed_id, run_date, attempt, page AS stop_page,
               CASE WHEN request_id IS NULL THEN 'missing_page'
                    WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                    WHEN NOT regexp_full_match(coalesce(body, ''), '\s*(\[\s*\]|\{{\s*\}}|null)\s*')
                    THEN 'bad_body'
                    WHEN page = 1 THEN 'empty_feed' ELSE 'complete' END AS outcome,
               status AS stop_status, records, greatest(read_at, requested_at) AS completed_at
        FROM stops LEFT JOIN counted_pages USING (feed_id, run_date, attempt, page)),
    landed_records AS (
        SELECT feed_id, run_date, page, CAST(generate_subscripts(objects, 1) AS INT) AS record_no,
               unnest(objects) AS record
        FROM leading_pages JOIN (
            SELECT feed_id, run_date, attempt FROM crawls WHERE outcome = 'complete'
            QUALIFY row_number() OVER (
                PARTITION BY feed_id ORDER BY run_date DESC, attempt DESC) = 1
        ) USING (feed_id, run_date, attempt))"""

# Defines the `winners` CTE: the latest change for each id, with cleaned columns.
LATEST_CHANGES = f"""
    winners AS (
        SELECT {CLEANED_COLUMNS}, update_id, changed_at, is_deleted
        FROM listing_updates WHERE id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

# Defines the `calendar` CTE: one row per snapshot date.
CALENDAR = """
    calendar AS (
        SELECT snapshot_date, row_number() OVER days AS day_no,
               lag(snapshot_date) OVER days AS previous_date,
               lead(snapshot_date) OVER days AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM listing_snapshots)
        WINDOW days AS (ORDER BY snapshot_date))"""
