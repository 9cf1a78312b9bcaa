"""Geospatial clustering into compact regions, independent of administrative borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import unit_vector
from lauter.operators.kmeans import k_means
from lauter.presets import COORDINATES
from lauter.reports.places import filter_valid_coordinates
from lauter.workspace import ScratchDir


def cluster_regions(silver: DataFrame, num_regions: int = 12) -> DataFrame:
    """Return each distinct valid position with its `region_no` and that region's centroid.

    Positions are clustered as points on the unit sphere, so a region can span the antimeridian.
    """
    vector = unit_vector(F.col("longitude"), F.col("latitude"))
    positions = filter_valid_coordinates(silver).select(*COORDINATES).distinct()
    points = ScratchDir(silver.sparkSession, "regions").keep(
        positions.withColumns(vector)
    )
    return k_means(points, list(vector), num_regions).select(
        *COORDINATES,
        F.col("cluster").alias("region_no"),
        *(
            F.col("centre")[index].alias(f"centre_{axis}")
            for index, axis in enumerate(vector)
        ),
    )
