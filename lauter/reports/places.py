"""Geospatial reports on brewery locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import great_circle_km, grid_index, is_valid_position
from lauter.operators.components import connected_components
from lauter.operators.counting import count_by
from lauter.operators.joins import join_lookup
from lauter.operators.nearest import find_nearest_other_site
from lauter.operators.ordering import lower_medians
from lauter.presets import COORDINATES, LISTING_ID, LISTINGS, LOCATION
from lauter.workspace import ScratchDir

# (north, east) offsets. Edges are undirected, so four of a cell's eight neighbours are enough.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def filter_valid_coordinates(silver: DataFrame) -> DataFrame:
    """Return rows whose coordinates are in range and are not fill values."""
    return silver.filter(is_valid_position(F.col("longitude"), F.col("latitude")))


def map_grid(silver: DataFrame, resolutions: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Count listings by type and grid cell at each resolution, given in cells per degree."""
    exploded = filter_valid_coordinates(silver).withColumn(
        "cells_per_degree", F.explode(F.lit(list(resolutions)))
    )
    cells = exploded.select(
        "cells_per_degree",
        grid_index(F.col("latitude"), F.col("cells_per_degree")).alias("cell_y"),
        grid_index(F.col("longitude"), F.col("cells_per_degree")).alias("cell_x"),
        "brewery_type",
    )
    return count_by(cells, cells.columns, LISTINGS.count_name)


def repair_coordinates(
    silver: DataFrame, max_km: float = 100.0, min_rows: int = 3
) -> DataFrame:
    """Replace coordinates with the city centre if they are invalid or over `max_km` from it.

    The centre is the median position of a city with at least `min_rows` valid rows. The added
    column `repair` is 'kept', 'moved', 'filled', or 'unknown' where the coordinates become null.
    """
    valid_listings = filter_valid_coordinates(silver).filter(F.col("city") != "")
    centres = (
        lower_medians(valid_listings, LOCATION, COORDINATES)
        .filter(F.col("group_rows") >= min_rows)
        .select(*LOCATION, F.struct(*COORDINATES).alias("centre"))
    )
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    centre = F.col("centre")
    distance = great_circle_km(
        longitude, latitude, centre["longitude"], centre["latitude"]
    )
    repair_status = (
        F.when(
            is_valid_position(longitude, latitude),
            F.when(distance > max_km, "moved").otherwise("kept"),
        )
        .when(centre.isNotNull(), "filled")
        .otherwise("unknown")
    )
    classified = join_lookup(silver, centres, LOCATION, "left").withColumn(
        "repair", repair_status
    )
    keep_original = F.col("repair") == "kept"
    repaired_cols = {
        axis: F.when(keep_original, F.col(axis)).otherwise(centre[axis])
        for axis in COORDINATES
    }
    return classified.withColumns(repaired_cols).drop("centre")


def nearest_neighbours(silver: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Find the nearest other brewery within `max_km`, if any, for each brewery and position."""
    sites = filter_valid_coordinates(silver).filter(F.col(LISTING_ID) != "")
    return find_nearest_other_site(sites, LISTING_ID, max_km)


def dense_districts(
    silver: DataFrame, cells_per_degree: int = 64, min_breweries: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least `min_breweries` breweries each into districts.

    A district is identified by its south-westernmost cell, and may cross the antimeridian.
    """
    half_width = 180 * cells_per_degree

    def wrap_cell_x(cell_x: Column) -> Column:
        return F.pmod(cell_x + half_width, F.lit(2 * half_width)) - half_width

    def get_cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
        cell_y = F.col("cell_y").cast("bigint") + north_offset
        return cell_y * (2 * half_width) + wrap_cell_x(F.col("cell_x") + east_offset)

    sites = filter_valid_coordinates(silver).filter(F.col(LISTING_ID) != "")
    cells = sites.groupBy(
        grid_index(F.col("latitude"), cells_per_degree).alias("cell_y"),
        wrap_cell_x(grid_index(F.col("longitude"), cells_per_degree)).alias("cell_x"),
    ).agg(F.count_distinct(LISTING_ID).alias("breweries"))
    dense_cells = ScratchDir(silver.sparkSession, "districts").keep(
        cells.filter(F.col("breweries") >= min_breweries).withColumn(
            "node", get_cell_id()
        )
    )
    neighbours = F.array(*(get_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS))
    candidate_edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    members = dense_cells.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    districts = members.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("district_y"),
        F.min_by("cell_x", "node").alias("district_x"),
        F.count("*").alias("district_cells"),
        F.sum("breweries").alias("district_breweries"),
    )
    return join_lookup(members, districts, ["component"]).drop("node", "component")
