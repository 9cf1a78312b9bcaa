"""Exact nearest-neighbour search on the sphere that is robust to spatial skew.

1. Sort along a Z-order curve to give each site a good initial candidate.
2. For each query site, probe the cells of a 3-D grid that could contain a closer neighbour, using
   two representative members of each cell to improve the best candidate.
3. Compare the members of each small cell with the queries that probe it. Subdivide dense cells
   instead, and repeat step 2 on their child cells.

This bounds the number of comparisons between a site and the members of any one cell.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_km,
    squared_norm,
    unit_vector,
    z_order,
)
from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

_AXES = ("x", "y", "z")
_SITE_COLUMNS = ("id", "longitude", "latitude")
_SPLITS_PER_AXIS = 8
_CURVE_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
# Z-order neighbours are looked up within segments of 2**12 consecutive sites.
_CURVE_SEGMENT_BITS = 12
# Unit-sphere chord distances within this tolerance (under a micrometre on Earth) count as equal.
_TIE_TOLERANCE = 1e-13


def find_nearest_other_site(
    sites: DataFrame, id_column: str, max_km: float, cell_capacity: int = 512
) -> DataFrame:
    """Find the nearest site with a different id for each distinct (id, `longitude`, `latitude`).

    `nearest_id` and `distance_km` are null if there is none within `max_km`. Cells with more than
    `cell_capacity` members are subdivided; this setting only affects performance.
    """
    with ScratchDir(sites.sparkSession, "nearest-cells") as scratch:
        nearest = _search(sites, id_column, max_km, cell_capacity, scratch)
        return ScratchDir(sites.sparkSession, "nearest").keep(nearest)


def _search(
    sites: DataFrame,
    id_column: str,
    max_km: float,
    cell_capacity: int,
    scratch: ScratchDir,
) -> DataFrame:
    max_chord = (
        2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) + 2 * _TIE_TOLERANCE
    )
    distinct_sites = sites.select(
        F.col(id_column).alias("id"), "longitude", "latitude"
    ).distinct()
    seeded_sites = scratch.keep(_add_initial_candidate(distinct_sites, max_chord))

    cell_width = 2 * max_chord
    targets = seeded_sites.filter("is_target").select(
        F.struct("id", *_AXES).alias("target")
    )
    queries = _explode_candidate_cells(
        seeded_sites.filter(F.col("best.chord") > _TIE_TOLERANCE), cell_width
    )
    candidate_dfs = [seeded_sites.select(*_SITE_COLUMNS, "best")]
    while True:
        members = targets.withColumns(
            {
                "parent": _hash_target_cell(cell_width),
                "cell": _hash_target_cell(cell_width / _SPLITS_PER_AXIS),
            }
        )
        probes = scratch.keep(_probe_child_cells(queries, _summarise_cells(members)))
        unresolved_probes = probes.filter("undecided")
        sparse_probes = unresolved_probes.filter(F.col("members") <= cell_capacity)
        candidate_dfs += [
            probes.filter("improved").select(*_SITE_COLUMNS, "best"),
            _find_closer_candidates(sparse_probes, members),
        ]
        dense_probes = unresolved_probes.filter(F.col("members") > cell_capacity)
        if dense_probes.isEmpty():
            break
        queries = dense_probes.select(
            *_SITE_COLUMNS, *_AXES, "best", F.col("cell").alias("parent")
        )
        dense_members = join_lookup(
            members, dense_probes.select("cell").distinct(), ["cell"], "left_semi"
        )
        targets = scratch.keep(dense_members.select("target"))
        cell_width /= _SPLITS_PER_AXIS

    nearest = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy(*_SITE_COLUMNS)
        .agg(F.min("best").alias("best"))
    )
    return nearest.select(
        F.col("id").alias(id_column),
        "longitude",
        "latitude",
        F.col("best.id").alias("nearest_id"),
        F.when(F.col("best.id").isNotNull(), chord_to_km(F.col("best.chord"))).alias(
            "distance_km"
        ),
    )


def _add_initial_candidate(sites: DataFrame, max_chord: float) -> DataFrame:
    """Add each site's unit vector, and its closest Z-order neighbour as `best`."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    sort_keys = ["curve", "longitude", "latitude", "id"]
    segment_id = F.shiftright(F.monotonically_increasing_id(), _CURVE_SEGMENT_BITS)
    segmented = (
        sites.withColumn("curve", z_order(longitude, latitude))
        .orderBy(*sort_keys)
        .withColumns({"stretch": segment_id, **unit_vector(longitude, latitude)})
    )
    window = Window.partitionBy("stretch").orderBy(*sort_keys)
    neighbour_columns = {
        offset: f"neighbour_{index}"
        for index, offset in enumerate(_CURVE_NEIGHBOUR_OFFSETS)
    }
    with_neighbours = segmented.withColumns(
        {
            name: F.lead(F.struct("id", *_AXES), offset).over(window)
            for offset, name in neighbour_columns.items()
        }
    )
    no_match = F.struct(
        F.lit(max_chord).alias("chord"), F.when(F.lit(False), F.col("id")).alias("id")
    )
    best = F.least(
        no_match,
        *(_build_candidate(F.col(name)) for name in neighbour_columns.values()),
    )
    # Two target ids per position are enough: at least one differs from any query's id.
    second_previous = F.col(neighbour_columns[-2])
    previous = F.col(neighbour_columns[-1])
    is_redundant = (_chord_distance_to(second_previous) == 0) & (
        second_previous["id"] != previous["id"]
    )
    is_target = ~is_redundant.eqNullSafe(True)
    return with_neighbours.select(
        *_SITE_COLUMNS, *_AXES, best.alias("best"), is_target.alias("is_target")
    )


def _explode_candidate_cells(sites: DataFrame, cell_width: float) -> DataFrame:
    """Explode each site into the `parent` cells (at most eight) that could hold a closer site."""
    chord = F.col("best.chord")
    for axis in _AXES:
        low = F.floor((F.col(axis) - chord) / cell_width)
        high = F.floor((F.col(axis) + chord) / cell_width)
        sites = sites.withColumn(f"step_{axis}", F.explode(F.sequence(low, high)))
    parent = F.xxhash64(*(f"step_{axis}" for axis in _AXES))
    return sites.select(*_SITE_COLUMNS, *_AXES, "best", parent.alias("parent"))


def _hash_target_cell(cell_width: float) -> Column:
    # Hash collisions are harmless: colliding cells act as one larger cell.
    return F.xxhash64(*(F.floor(F.col("target")[axis] / cell_width) for axis in _AXES))


def _summarise_cells(members: DataFrame) -> DataFrame:
    """Return each cell's member count, bounding box, and members with the lowest and highest id."""
    return members.groupBy("parent", "cell").agg(
        F.count("*").alias("members"),
        F.min("target").alias("first"),
        F.max("target").alias("last"),
        *(F.min(F.col("target")[axis]).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(F.col("target")[axis]).alias(f"high_{axis}") for axis in _AXES),
    )


def _probe_child_cells(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Join queries to child cells, keeping probes that improve `best` or remain unresolved."""
    bounds = (
        (F.col(f"low_{axis}"), F.col(axis), F.col(f"high_{axis}")) for axis in _AXES
    )
    axis_distances = (
        F.greatest(low - coord, coord - high, F.lit(0)) for low, coord, high in bounds
    )
    can_improve = F.col("gap") < F.col("best.chord") - _TIE_TOLERANCE
    has_other_id = (F.col("first.id") != F.col("id")) | (
        F.col("last.id") != F.col("id")
    )
    new_best = F.least(
        "best", _build_candidate(F.col("first")), _build_candidate(F.col("last"))
    )
    probes = (
        join_lookup(queries, cells, ["parent"])
        .withColumn("gap", F.sqrt(squared_norm(axis_distances)))
        .filter(can_improve & has_other_id)
        .withColumns(
            {"improved": new_best["chord"] < F.col("best.chord"), "best": new_best}
        )
        .select(*_SITE_COLUMNS, *_AXES, "cell", "members", "gap", "improved", "best")
        .withColumn("best", F.min("best").over(Window.partitionBy(*_SITE_COLUMNS)))
        .withColumn("undecided", can_improve)
    )
    return probes.filter(F.col("improved") | F.col("undecided")).drop("gap")


def _find_closer_candidates(queries: DataFrame, members: DataFrame) -> DataFrame:
    pairs = queries.join(members.select("cell", "target"), "cell")
    candidate = _build_candidate(F.col("target"))
    return pairs.filter(candidate["chord"] < F.col("best.chord")).select(
        *_SITE_COLUMNS, candidate.alias("best")
    )


def _build_candidate(target: Column) -> Column:
    """Return a struct of the `chord` distance to `target` and its `id`; null if the ids match."""
    candidate = F.struct(
        _chord_distance_to(target).alias("chord"), target["id"].alias("id")
    )
    return F.when(target["id"] != F.col("id"), candidate)


def _chord_distance_to(target: Column) -> Column:
    return F.sqrt(squared_norm(target[axis] - F.col(axis) for axis in _AXES))
