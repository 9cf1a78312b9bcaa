"""Geospatial queries on brewery listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauter.presets import COORDINATES, LISTING_ID, LOCATION
from lauter.queries import sql
from lauter.queries.inputs import read_input
from lauter.reports import places

MAP_GRID_SQL = f"""
    SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INT) AS cell_y,
           CAST(floor(longitude * cells_per_degree) AS INT) AS cell_x, brewery_type,
           count(*) AS total_breweries
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree
          FROM silver_listings WHERE {sql.HAS_VALID_COORDINATES})
    GROUP BY 1, 2, 3, 4"""


def gold_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by type and grid cell at three resolutions."""
    return places.map_grid(read_input(spark, data_dir, "silver_listings"))


REPAIRED_COORDINATES_SQL = f"""
    WITH centres AS (
        SELECT country, state_province, city,
               list_sort(list(longitude))[(count(*) + 1) // 2] AS x,
               list_sort(list(latitude))[(count(*) + 1) // 2] AS y
        FROM silver_listings WHERE city <> '' AND {sql.HAS_VALID_COORDINATES}
        GROUP BY 1, 2, 3 HAVING count(*) >= 3),
    marked AS (
        SELECT *, CASE WHEN NOT {sql.HAS_VALID_COORDINATES} THEN if(x IS NULL, 'unknown', 'filled')
                       WHEN sin(radians(y - latitude) / 2) ** 2 + cos(radians(y))
                            * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ** 2
                            > sin(100 / 6371 / 2) ** 2 THEN 'moved'
                       ELSE 'kept' END AS repair
        FROM silver_listings LEFT JOIN centres USING (country, state_province, city))
    SELECT id_brewery, country, state_province, city,
           if(repair = 'kept', longitude, x) AS longitude,
           if(repair = 'kept', latitude, y) AS latitude, repair
    FROM marked"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing, invalid or outlier coordinates with the median for the listing's city."""
    repaired = places.repair_coordinates(read_input(spark, data_dir, "silver_listings"))
    return repaired.select(LISTING_ID, *LOCATION, *COORDINATES, "repair")


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brewery's nearest neighbour within 25 km."""
    return places.nearest_neighbours(read_input(spark, data_dir, "silver_listings"))


DISTRICTS_SQL = f"""
    WITH RECURSIVE dense AS (
        SELECT CAST(floor(latitude * 64) AS INT) AS cell_y,
               CAST(floor(if(longitude = 180, -180, longitude) * 64) AS INT) AS cell_x,
               count(DISTINCT id_brewery) AS breweries
        FROM silver_listings WHERE id_brewery <> '' AND {sql.HAS_VALID_COORDINATES}
        GROUP BY 1, 2 HAVING breweries >= 3),
    links AS (
        SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS other
        FROM dense a JOIN dense b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
        WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 360 * 64 - 1)),
    reach AS (
        SELECT cell, other FROM links
        UNION SELECT reach.cell, links.other FROM reach JOIN links ON reach.other = links.cell),
    named AS (SELECT cell, min(other) AS district FROM reach GROUP BY cell)
    SELECT dense.*, district[1] AS district_y, district[2] AS district_x,
           count(*) OVER (PARTITION BY district) AS district_cells,
           CAST(sum(breweries) OVER (PARTITION BY district) AS BIGINT) AS district_breweries
    FROM dense JOIN named ON cell = [cell_y, cell_x]"""


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high brewery density, regardless of city names."""
    return places.dense_districts(read_input(spark, data_dir, "silver_listings"))
