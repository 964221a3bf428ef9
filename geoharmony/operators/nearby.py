"""Joins by distance on the sphere: sums within a radius, and nearest neighbours.

Positions are WGS84 degrees. The sphere is cut into latitude bands, and each
band into cells about as wide as they are high, so both joins are equi-joins on
cells at any latitude, across the 180th meridian too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.operators.geo import great_circle_metres
from geoharmony.session import materialize

SPHERE_RADIUS_M = 6_371_000.0

# Cells across a radius when summing: more of them leave fewer points to compare one by one.
CELLS_PER_RADIUS = 8

# The first radius searched for a neighbour, and how much wider each next one is.
FIRST_SEARCH_M = 500.0
WIDER = 4

# Added to the reach of a cell against rounding.
SLACK_M = 0.001


def distance(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance in metres."""
    return great_circle_metres(lon1, lat1, lon2, lat2, SPHERE_RADIUS_M)


def cells_in_band(band: Column, step: float) -> Column:
    """Number of cells in a latitude band of ``step`` degrees."""
    return F.greatest(F.lit(1.0), F.floor(F.lit(360 / step) * F.cos(F.radians((band + 0.5) * step)))).cast("long")


def with_cell(points: DataFrame, cell_m: float, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add the cell (``band``, ``xcell``) of each position."""
    step = math.degrees(cell_m / SPHERE_RADIUS_M)
    banded = points.withColumn("band", F.floor(F.col(lat) / step))
    n = cells_in_band(F.col("band"), step)
    return banded.withColumn("xcell", F.pmod(F.floor((F.col(lon) + 180) / 360 * n), n))


def with_cells_around(points: DataFrame, radius_m: float, cell_m: float, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """One row per position and cell that may hold others within ``radius_m``.

    Adds ``band``, ``xcell`` and the least and greatest distance, ``nearest_m``
    and ``farthest_m``, that any position in the cell can have.
    """
    step, angle = math.degrees(cell_m / SPHERE_RADIUS_M), min(math.pi, (radius_m + SLACK_M) / SPHERE_RADIUS_M)
    low = F.greatest(F.col(lat) - math.degrees(angle), F.lit(-90.0))
    high = F.least(F.col(lat) + math.degrees(angle), F.lit(90.0))
    bands = points.withColumn("band", F.explode(F.sequence(F.floor(low / step), F.floor(high / step)))).withColumn("__n", cells_in_band(F.col("band"), step))
    # How far east and west the circle reaches; a circle around a pole reaches everywhere.
    narrow = (F.cos(F.radians(lat)) > math.sin(angle)) & F.lit(angle < math.pi / 2)
    width = F.when(narrow, F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(angle)) / F.cos(F.radians(lat)))))).otherwise(180.0)
    first = F.floor((F.col(lon) - width + 180) / 360 * F.col("__n"))
    last = F.least(F.floor((F.col(lon) + width + 180) / 360 * F.col("__n")), first + F.col("__n") - 1)
    cells = bands.withColumn("__x", F.explode(F.sequence(first, last)))
    south, north = F.greatest(F.col("band") * step, F.lit(-90.0)), F.least((F.col("band") + 1) * step, F.lit(90.0))
    middle = distance(lon, lat, (F.col("__x") + 0.5) * 360 / F.col("__n") - 180, (south + north) / 2)
    # No position of a cell is farther from its middle than half its diagonal at its widest.
    widest = F.greatest(F.cos(F.radians(south)), F.cos(F.radians(north)))
    half = F.lit(SPHERE_RADIUS_M) * F.sqrt(F.pow(F.lit(math.radians(step / 2)), 2) + F.pow(F.lit(math.pi) / F.col("__n") * widest, 2)) + SLACK_M
    return cells.select(*points.columns, "band", F.pmod("__x", "__n").alias("xcell"), (middle - half).alias("nearest_m"), (middle + half).alias("farthest_m"))


def sums_within(centres: DataFrame, points: DataFrame, radius_m: float, measures: Sequence[str], key: str) -> DataFrame:
    """Count ``points`` within ``radius_m`` of each centre and sum their ``measures``.

    Returns ``key``, ``points`` and the sums; centres without any are left out.
    Each ``key`` stands for one centre.
    Cells wholly inside the circle are added up as such, whatever they hold.
    Only positions in cells on its edge are compared one by one. Positions
    have ``longitude`` and ``latitude``, none of them null.
    """
    cell_m = radius_m / CELLS_PER_RADIUS
    placed = with_cell(points.select("longitude", "latitude", *measures), cell_m)
    totals = placed.groupBy("band", "xcell").agg(F.count("*").alias("points"), *(F.sum(name).alias(name) for name in measures))
    reached = with_cells_around(centres.select(key, F.col("longitude").alias("__lon"), F.col("latitude").alias("__lat")), radius_m, cell_m, "__lon", "__lat")
    whole = reached.where(F.col("farthest_m") <= radius_m).join(totals, ["band", "xcell"]).select(key, "points", *measures)
    edge = reached.where((F.col("farthest_m") > radius_m) & (F.col("nearest_m") <= radius_m)).join(placed, ["band", "xcell"])
    near = edge.where(distance("__lon", "__lat", "longitude", "latitude") <= radius_m).select(key, F.lit(1).cast("long").alias("points"), *measures)
    return whole.union(near).groupBy(key).agg(F.sum("points").alias("points"), *(F.sum(name).alias(name) for name in measures))


def nearest(seekers: DataFrame, offered: DataFrame, key: str, offered_key: str) -> DataFrame:
    """The nearest of ``offered`` for each seeker, however far.

    Returns ``key``, ``nearest`` (its ``offered_key``, the smallest on equal
    distance) and ``distance_m``. Both tables have ``longitude`` and ``latitude``,
    none of them null; without anything offered the result is empty.

    The search covers a small radius first. Seekers that find something there
    are done, as nothing beyond can be nearer; the others search a wider one,
    with cells that widen too.
    """
    places = materialize(offered.groupBy("longitude", "latitude").agg(F.min(offered_key).alias("nearest")))
    left = materialize(seekers.select(key, F.col("longitude").alias("__lon"), F.col("latitude").alias("__lat")))
    found, radius = [], FIRST_SEARCH_M
    while not found or (radius < WIDER * math.pi * SPHERE_RADIUS_M and not left.isEmpty() and not places.isEmpty()):
        around = with_cells_around(left, radius, radius, "__lon", "__lat").where(F.col("nearest_m") <= radius)
        pairs = around.join(with_cell(places, radius), ["band", "xcell"]).withColumn("distance_m", distance("__lon", "__lat", "longitude", "latitude"))
        best = pairs.where(F.col("distance_m") <= radius).groupBy(key).agg(F.min(F.struct("distance_m", "nearest")).alias("best"))
        found.append(materialize(best.select(key, "best.nearest", "best.distance_m")))
        left = materialize(left.join(found[-1], key, "left_anti"))
        radius *= WIDER
    return reduce(DataFrame.union, found)
