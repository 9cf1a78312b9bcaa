"""Record linkage queries that match related listings with different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.queries.inputs import read_input
from lauter.reports.matching import linked_groups, similar_names

SIMILAR_NAMES_SQL = r"""
    WITH named AS (
        SELECT DISTINCT id_brewery AS id, country, state_province, city,
               lower(trim(name, ' ')) AS name
        FROM silver_listings WHERE id_brewery <> '' AND city <> '' AND trim(name, ' ') <> ''),
    -- DuckDB counts edits in bytes, so each pair is respelled with one byte per code point.
    near AS (
        SELECT a.id AS id_a, b.id AS id_b, string_split(a.name, '') AS x,
               string_split(b.name, '') AS y, list_distinct(x || y) AS alphabet
        FROM named a JOIN named b USING (country, state_province, city)
        WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
          AND levenshtein(a.name, b.name) <= 8)
    SELECT id_a, id_b, CAST(min(levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))) AS INT) AS edits
    FROM near GROUP BY id_a, id_b HAVING edits <= 2"""


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listing ids in the same city whose names are within a small edit distance."""
    return similar_names(read_input(spark, data_dir, "silver_listings"))


LINKED_GROUPS_SQL = r"""
    WITH RECURSIVE keyed AS (
        SELECT id_brewery AS id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
               rtrim(regexp_replace(lower(website_url), '^(https?://)?(www\.)?', ''), '/') AS site
        FROM silver_listings WHERE id_brewery <> ''),
    contacts AS (
        SELECT id, digits AS contact FROM keyed
        WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
        UNION SELECT id, site FROM keyed WHERE contains(site, '.')),
    links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
    reach AS (
        SELECT id, id AS other FROM keyed
        UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id)
    SELECT id AS id_brewery, min(other) AS group_id, count(DISTINCT other) AS group_size
    FROM reach GROUP BY id"""


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into businesses by shared phone numbers and websites."""
    return linked_groups(read_input(spark, data_dir, "silver_listings"))
