"""Individual pipeline steps, each applied to a full table in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators import cleaning, ordering
from lauter.operators.counting import count_by, to_gold
from lauter.plans.gold import gold_table
from lauter.presets import COORDINATES, LISTING_FIELDS, LISTINGS, TEXT_FIELDS
from lauter.queries import sql
from lauter.queries.inputs import (
    input_path,
    read_documents,
    read_input,
    write_silver_listings,
)
from lauter.sources import pages
from lauter.sources.json_files import read_json_lines, write_json_lines
from lauter.sources.tables import Table
from lauter.workspace import ScratchDir, new_folder


def _raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_listings").select(*LISTING_FIELDS)


def _raw_listings_sql(replacements: dict[str, str]) -> str:
    columns = (f"{replacements.get(name, name)} AS {name}" for name in LISTING_FIELDS)
    return f"SELECT {', '.join(columns)} FROM bronze_listings"


CRAWLED_RECORDS_SQL = f"""
    WITH {sql.CRAWLS}
    SELECT feed_id, run_date, attempt, page, record_no, record ->> 'id' AS id,
           record ->> 'name' AS name
    FROM (SELECT feed_id, run_date, attempt, page, unnest(objects) AS record,
                 CAST(generate_subscripts(objects, 1) AS INT) AS record_no
          FROM leading_pages)"""


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every record each crawl read before stopping, with duplicates."""
    responses = read_documents(spark, data_dir, "api_pages")
    crawls = ScratchDir(spark, "crawls").keep(
        pages.crawl_outcomes(pages.classify_responses(responses))
    )
    records = pages.flatten_pages(pages.crawl_pages(responses, crawls))
    fields = F.json_tuple("record", "id", "name").alias("id", "name")
    return records.select(*pages.CRAWL_KEYS, "page", "record_no", fields)


SILVER_LISTINGS_SQL = "SELECT * FROM silver_listings"


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver as JSON Lines and read it back."""
    silver = read_input(spark, data_dir, "silver_listings")
    path = new_folder(spark, "json")
    write_json_lines(silver, path)
    return read_json_lines(spark, path, silver.schema)


RAW_LISTINGS_SQL = _raw_listings_sql({})


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listings to an unpartitioned Parquet table and read them back."""
    table = Table(spark, new_folder(spark, "parquet"))
    table.overwrite(_raw_listings(spark, data_dir))
    return table.read()


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing fields from a Parquet table, inferring the schema from its files."""
    return (
        Table(spark, input_path(data_dir, "bronze_listings"))
        .read()
        .select(*LISTING_FIELDS)
    )


PARTITIONED_COUNTS_SQL = sql.gold_query("silver_listings")


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold counts partitioned by country and read them back."""
    gold = gold_table(spark, new_folder(spark, "partitioned"))
    gold.overwrite(to_gold(read_input(spark, data_dir, "silver_listings"), LISTINGS))
    return gold.read()


PARTITIONED_SILVER_SQL = f"SELECT *, {sql.COUNTRY_VALUE} FROM silver_listings"


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and read it all back, recovering `country_value` from the partition paths."""
    return write_silver_listings(spark, data_dir, new_folder(spark, "silver")).read()


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the partition column, derived from `country`, to Silver."""
    return cleaning.add_partition_column(
        read_input(spark, data_dir, "silver_listings"), LISTINGS
    )


RENAMED_LISTINGS_SQL = f"SELECT * RENAME (id AS id_brewery) FROM ({RAW_LISTINGS_SQL})"


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mapped Bronze columns and rename them to match the Silver schema."""
    return cleaning.select_rename(
        read_input(spark, data_dir, "bronze_listings"), LISTINGS.columns
    )


FILLED_TEXT_SQL = _raw_listings_sql(
    {name: f"coalesce({name}, '')" for name in TEXT_FIELDS}
)


def fill_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null strings in the raw listings with ''."""
    return cleaning.fill_null_strings(_raw_listings(spark, data_dir))


FILLED_COORDINATES_SQL = _raw_listings_sql(
    {name: sql.clean_column(name) for name in COORDINATES}
)


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and NaN coordinates in the raw listings with 0."""
    return cleaning.fill_null_numbers(
        _raw_listings(spark, data_dir), LISTINGS.number_fills
    )


DISTINCT_LISTINGS_SQL = f"SELECT DISTINCT {sql.RAW_COLUMNS} FROM bronze_listings"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows from the raw listings."""
    return cleaning.drop_duplicate_rows(_raw_listings(spark, data_dir))


TRIMMED_COUNTRY_SQL = _raw_listings_sql({"country": "trim(country, ' ')"})


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from `country` in the raw listings."""
    return cleaning.trim_text(_raw_listings(spark, data_dir), ["country"])


TITLE_CASE_COUNTRY_SQL = _raw_listings_sql({"country": sql.title_cased("country")})


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert `country` to title case in the raw listings."""
    return cleaning.title_case(_raw_listings(spark, data_dir), ["country"])


GROUP_COUNTS_SQL = f"""
    SELECT {sql.GOLD_KEYS}, count(*) AS total_breweries FROM silver_listings GROUP BY ALL"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows by location and type."""
    silver = read_input(spark, data_dir, "silver_listings")
    return count_by(silver, LISTINGS.group_keys, LISTINGS.count_name)


SORTED_LISTINGS_SQL = f"""
    {RAW_LISTINGS_SQL} ORDER BY {", ".join(f"{key} NULLS FIRST" for key in LISTINGS.group_keys)}"""


def sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the raw listings by location and type, nulls first."""
    return ordering.sort_rows(_raw_listings(spark, data_dir), LISTINGS.group_keys)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 arbitrary Bronze rows, including unmapped and nested fields."""
    return ordering.preview(read_input(spark, data_dir, "bronze_listings"))
