"""Geospatial operators on plain Spark columns.

Points are ``(longitude, latitude)`` or ``(easting, northing)`` column pairs;
boundary layers carry ``geometry struct<rings: array<array<struct<x, y>>>, srid>``.

* ``bng_to_wgs84`` converts British National Grid metres to WGS84 degrees
  with native trigonometry: the inverse transverse Mercator projection on
  the Airy 1830 ellipsoid (Ordnance Survey method) followed by the
  seven-parameter Helmert shift from OSGB36 to WGS84. It is good to a few
  metres, the accuracy of that shift.
* ``polygon_edges`` and ``edge_cells`` index a boundary layer by grid cell;
  ``point_in_polygon_join`` equi-joins points to the cells and counts the
  edges between a point and its cell's corner, so there is no nested-loop
  join and no Python in the data path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Airy 1830 ellipsoid and the National Grid projection.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
NATGRID_F0 = 0.9996012717
NATGRID_LAT0 = 49.0
NATGRID_LON0 = -2.0
NATGRID_E0 = 400000.0
NATGRID_N0 = -100000.0

# OSGB36 to WGS84 Helmert shift: translations in metres, rotations in
# arc-seconds, scale in parts per million.
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_R = (0.1502, 0.2470, 0.8421)
HELMERT_S_PPM = -20.4894

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245

# Refinements of the footpoint latitude; four reach sub-millimetre
# convergence as far north as Shetland, a fifth is margin.
FOOTPOINT_ITERATIONS = 5

# Default index cell, in degrees, for the point-in-polygon join.
DEFAULT_CELL_DEGREES = 0.05

# Cells start at this fraction off whole multiples of their size, so that their
# corners don't fall on coordinates that people choose.
GRID_SHIFT = 0.3819660112501052

# Distance in degrees under which a point counts as lying on an edge.
EDGE_TOLERANCE = 1e-9

# Mean Earth radius in metres, for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def make_point(x: Column | str, y: Column | str, srid: int) -> Column:
    """A point struct ``(x, y, srid)``; x is easting or longitude."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.struct(xc.cast("double").alias("x"), yc.cast("double").alias("y"), F.lit(srid).alias("srid"))


def _meridional_arc(phi: Column) -> Column:
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    n2, n3 = n * n, n * n * n
    phi0 = math.radians(NATGRID_LAT0)
    d = phi - F.lit(phi0)
    s = phi + F.lit(phi0)
    return F.lit(AIRY_B * NATGRID_F0) * (
        F.lit(1 + n + 1.25 * n2 + 1.25 * n3) * d
        - F.lit(3 * n + 3 * n2 + 21 / 8 * n3) * F.sin(d) * F.cos(s)
        + F.lit(15 / 8 * n2 + 15 / 8 * n3) * F.sin(2 * d) * F.cos(2 * s)
        - F.lit(35 / 24 * n3) * F.sin(3 * d) * F.cos(3 * s)
    )


def bng_to_wgs84(
    df: DataFrame,
    easting: str,
    northing: str,
    lon_out: str = "longitude",
    lat_out: str = "latitude",
    barrier: bool = True,
) -> DataFrame:
    """Add WGS84 ``lon_out`` and ``lat_out`` (degrees) for grid columns (metres).

    A null coordinate gives null outputs. The work is a chain of projections,
    each naming its intermediate values once, so no trigonometric term is
    evaluated twice. With ``barrier`` the outputs pass through a generator,
    which stops later filters from being substituted into the formulas.
    """
    p = f"__bng_{lon_out}_"

    def c(name: str) -> Column:
        return F.col(p + name)

    a, f0 = AIRY_A, NATGRID_F0
    e2 = (AIRY_A**2 - AIRY_B**2) / AIRY_A**2
    keep = df.columns

    out = df.withColumns({
        p + "dn": F.col(northing).cast("double") - F.lit(NATGRID_N0),
        p + "de": F.col(easting).cast("double") - F.lit(NATGRID_E0),
    })
    out = out.withColumn(p + "phi0", c("dn") / F.lit(a * f0) + F.lit(math.radians(NATGRID_LAT0)))
    for i in range(FOOTPOINT_ITERATIONS):
        prev = c(f"phi{i}")
        out = out.withColumn(p + f"phi{i + 1}", prev + (c("dn") - _meridional_arc(prev)) / F.lit(a * f0))
    phi = c(f"phi{FOOTPOINT_ITERATIONS}")
    out = out.withColumns({p + "sin": F.sin(phi), p + "cos": F.cos(phi), p + "tan": F.tan(phi)})
    out = out.withColumn(p + "w", F.lit(1.0) - F.lit(e2) * c("sin") * c("sin"))
    out = out.withColumns({
        p + "nu": F.lit(a * f0) / F.sqrt(c("w")),
        p + "rho": F.lit(a * f0 * (1 - e2)) / F.pow(c("w"), 1.5),
        p + "t2": c("tan") * c("tan"),
        p + "sec": F.lit(1.0) / c("cos"),
    })
    out = out.withColumn(p + "eta2", c("nu") / c("rho") - F.lit(1.0))
    nu, rho, t, t2, sec, eta2, de = c("nu"), c("rho"), c("tan"), c("t2"), c("sec"), c("eta2"), c("de")
    t4 = t2 * t2
    vii = t / (2 * rho * nu)
    viii = t / (24 * rho * F.pow(nu, 3)) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2)
    ix = t / (720 * rho * F.pow(nu, 5)) * (61 + 90 * t2 + 45 * t4)
    x_ = sec / nu
    xi = sec / (6 * F.pow(nu, 3)) * (nu / rho + 2 * t2)
    xii = sec / (120 * F.pow(nu, 5)) * (5 + 28 * t2 + 24 * t4)
    xiia = sec / (5040 * F.pow(nu, 7)) * (61 + 662 * t2 + 1320 * t4 + 720 * t4 * t2)
    out = out.withColumns({
        p + "lat36": phi - vii * F.pow(de, 2) + viii * F.pow(de, 4) - ix * F.pow(de, 6),
        p + "lon36": F.lit(math.radians(NATGRID_LON0)) + x_ * de - xi * F.pow(de, 3) + xii * F.pow(de, 5) - xiia * F.pow(de, 7),
    })
    # OSGB36 geodetic to Cartesian on Airy 1830 (height 0).
    out = out.withColumns({
        p + "s36": F.sin(c("lat36")), p + "c36": F.cos(c("lat36")),
        p + "sl": F.sin(c("lon36")), p + "cl": F.cos(c("lon36")),
    })
    out = out.withColumn(p + "nua", F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * c("s36") * c("s36")))
    out = out.withColumns({
        p + "x": c("nua") * c("c36") * c("cl"),
        p + "y": c("nua") * c("c36") * c("sl"),
        p + "z": F.lit(1 - e2) * c("nua") * c("s36"),
    })
    # Position-vector Helmert shift.
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R)
    s1 = 1 + HELMERT_S_PPM * 1e-6
    x, y, z = c("x"), c("y"), c("z")
    out = out.withColumns({
        p + "x2": F.lit(tx) + F.lit(s1) * x - F.lit(rz) * y + F.lit(ry) * z,
        p + "y2": F.lit(ty) + F.lit(rz) * x + F.lit(s1) * y - F.lit(rx) * z,
        p + "z2": F.lit(tz) - F.lit(ry) * x + F.lit(rx) * y + F.lit(s1) * z,
    })
    # Cartesian to WGS84 geodetic, Bowring's closed form.
    wa, wb = WGS84_A, WGS84_B
    we2 = (wa**2 - wb**2) / wa**2
    wep2 = (wa**2 - wb**2) / wb**2
    out = out.withColumn(p + "pp", F.sqrt(c("x2") * c("x2") + c("y2") * c("y2")))
    out = out.withColumn(p + "th", F.atan2(c("z2") * F.lit(wa), c("pp") * F.lit(wb)))
    out = out.withColumns({p + "sth": F.sin(c("th")), p + "cth": F.cos(c("th"))})
    lat = F.atan2(
        c("z2") + F.lit(wep2 * wb) * F.pow(c("sth"), 3),
        c("pp") - F.lit(we2 * wa) * F.pow(c("cth"), 3),
    )
    lon = F.atan2(c("y2"), c("x2"))
    result = F.struct(F.degrees(lon).alias(lon_out), F.degrees(lat).alias(lat_out))
    keep = [k for k in keep if k not in (lon_out, lat_out)]
    if barrier:
        return out.select(*keep, F.inline(F.array(result)))
    return out.select(*keep, result[lon_out].alias(lon_out), result[lat_out].alias(lat_out))


def _close_ring(ring: Column) -> Column:
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when(first == last, ring).otherwise(F.concat(ring, F.array(first)))


def polygon_vertices(boundaries: DataFrame, keys: Sequence[str], geometry: str = "geometry", keep_empty: bool = False) -> DataFrame:
    """One row per vertex: ``keys``, ``ring_index``, ``vertex_index`` (0-based), ``x``, ``y``.

    With ``keep_empty``, polygons without rings and rings without vertices
    keep one row with nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rings = boundaries.select(*keys, explode(F.col(geometry)["rings"]).alias("ring_index", "ring"))
    verts = rings.select(*keys, "ring_index", explode("ring").alias("vertex_index", "v"))
    return verts.select(
        *keys,
        F.col("ring_index").cast("int").alias("ring_index"),
        F.col("vertex_index").cast("int").alias("vertex_index"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
    )


def polygon_edges(boundaries: DataFrame, keys: Sequence[str], geometry: str = "geometry", to_wgs84: bool = True) -> DataFrame:
    """One row per ring edge ``(x1, y1) -> (x2, y2)``, in WGS84 degrees when ``to_wgs84``.

    Edges come from adjacent vertices within a ring, so no shuffle is needed;
    an open ring is closed first.
    """
    rings = boundaries.select(*keys, F.explode(F.col(geometry)["rings"]).alias("ring"))
    rings = rings.where(F.size("ring") > 0).withColumn("ring", _close_ring(F.col("ring")))
    n = F.size("ring")
    pairs = F.zip_with(
        F.slice("ring", 1, n - 1),
        F.slice("ring", 2, n - 1),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
    )
    edges = rings.select(*keys, F.inline(pairs))
    if to_wgs84:
        edges = bng_to_wgs84(edges, "x1", "y1", "lon1", "lat1")
        edges = bng_to_wgs84(edges, "x2", "y2", "lon2", "lat2")
        edges = edges.select(*keys, F.col("lon1").alias("x1"), F.col("lat1").alias("y1"), F.col("lon2").alias("x2"), F.col("lat2").alias("y2"))
    return edges


def grid_cell(value: Column, cell: float) -> Column:
    """Number of the cell that a coordinate falls in; see ``GRID_SHIFT``."""
    return F.floor(value / F.lit(cell) + F.lit(GRID_SHIFT))


def cell_start(number: Column, cell: float) -> Column:
    """Lowest coordinate of a cell."""
    return (number - F.lit(GRID_SHIFT)) * F.lit(cell)


def crossing_x(edge: Column, y: Column) -> Column:
    """Where an edge meets the horizontal line at ``y``."""
    return edge["x1"] + F.try_divide((y - edge["y1"]) * (edge["x2"] - edge["x1"]), edge["y2"] - edge["y1"])


def edge_cells(edges: DataFrame, keys: Sequence[str], cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Index polygon edges by grid cell for ``point_in_polygon_join``.

    One row per cell (``band``, ``xcell``) with ``polygons``: the keys of every
    polygon that reaches the cell, the ``edges`` of it that cross the cell, and
    whether the cell's south-west corner lies ``inside`` it. A cell wholly
    inside a polygon needs no edges, so the index grows with the number of
    edges and cells alone.
    """
    edge = F.struct("x1", "y1", "x2", "y2")
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    slack = F.lit(2 * EDGE_TOLERANCE)
    banded = edges.select(*keys, edge.alias("edge"), F.explode(F.sequence(grid_cell(low - slack, cell), grid_cell(high + slack, cell))).alias("band"))
    e, south = F.col("edge"), cell_start(F.col("band"), cell)
    low, high = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    part = [F.coalesce(crossing_x(e, F.least(F.greatest(y, low), high)), end) for y, end in ((south, e["x1"]), (south + F.lit(cell), e["x2"]))]
    reached = F.sequence(grid_cell(F.least(*part) - slack, cell), grid_cell(F.greatest(*part) + slack, cell))
    crossed = banded.select(*keys, "band", F.explode(reached).alias("xcell"), "edge", F.lit(False).alias("inside"))

    # A corner is inside when an odd number of edges cross the band's southern line east of it.
    lines = banded.where((e["y1"] > south) != (e["y2"] > south)).groupBy(*keys, "band").agg(F.collect_list(crossing_x(e, south)).alias("at"))
    corners = F.sequence(grid_cell(F.array_min("at"), cell), grid_cell(F.array_max("at"), cell))
    odd = lambda x: F.size(F.filter("at", lambda at: at > cell_start(x, cell))) % 2 == 1
    within = lines.select(*keys, "band", F.explode(F.filter(corners, odd)).alias("xcell"), F.lit(None).cast(banded.schema["edge"].dataType).alias("edge"), F.lit(True).alias("inside"))

    per_polygon = crossed.union(within).groupBy(*keys, "band", "xcell").agg(F.collect_list("edge").alias("edges"), F.max("inside").alias("inside"))
    return per_polygon.groupBy("band", "xcell").agg(F.collect_list(F.struct(*keys, "edges", "inside")).alias("polygons"))


def contains_point(edges: Column, inside: Column, west: Column, south: Column, px: Column, py: Column, tolerance: float = EDGE_TOLERANCE) -> Column:
    """Whether a point is on an edge or inside, given whether the corner ``(west, south)`` of its cell is.

    The way from the corner goes north and then east; every edge it crosses
    changes sides. Counting over all rings makes holes exclude and islands include.
    """
    tol = F.lit(tolerance)

    def on_edge(e: Column) -> Column:
        dx = e["x2"] - e["x1"]
        dy = e["y2"] - e["y1"]
        cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
        return (
            px.between(F.least(e["x1"], e["x2"]) - tol, F.greatest(e["x1"], e["x2"]) + tol)
            & py.between(F.least(e["y1"], e["y2"]) - tol, F.greatest(e["y1"], e["y2"]) + tol)
            & (F.abs(cross) <= tol * F.sqrt(dx * dx + dy * dy))
        )

    def crossings(acc: Column, e: Column) -> Column:
        x_at = crossing_x(e, py)
        y_at = e["y1"] + F.try_divide((west - e["x1"]) * (e["y2"] - e["y1"]), e["x2"] - e["x1"])
        eastward = ((e["y1"] > py) != (e["y2"] > py)) & (x_at > west) & (x_at <= px)
        northward = ((e["x1"] > west) != (e["x2"] > west)) & (y_at > south) & (y_at <= py)
        return acc + F.coalesce(eastward.cast("int"), F.lit(0)) + F.coalesce(northward.cast("int"), F.lit(0))

    odd = F.aggregate(edges, F.lit(0), crossings) % 2 == 1
    return F.exists(edges, on_edge) | (odd != inside)


def point_in_polygon_join(
    points: DataFrame,
    cells: DataFrame,
    lon: str,
    lat: str,
    polygon_cols: Sequence[str],
    cell: float = DEFAULT_CELL_DEGREES,
    how: str = "inner",
) -> DataFrame:
    """Spatial join of points to the polygons that contain or touch them.

    ``how="inner"`` gives one row per (point, containing polygon); a point on
    a shared border gets one row per polygon and a point in none is dropped.
    ``how="left"`` also keeps each point in no polygon once, with null
    ``polygon_cols``. Each point meets one index row, so a crowded cell can be
    split between tasks.
    """
    pts = points.withColumns({"band": grid_cell(F.col(lat), cell), "xcell": grid_cell(F.col(lon), cell)})
    joined = pts.join(cells, ["band", "xcell"], how)
    west, south = cell_start(F.col("xcell"), cell), cell_start(F.col("band"), cell)
    holding = F.filter("polygons", lambda p: contains_point(p["edges"], p["inside"], west, south, F.col(lon), F.col(lat)))
    explode = F.explode_outer if how == "left" else F.explode
    matched = joined.withColumn("__polygon", explode(F.transform(holding, lambda p: F.struct(*(p[name].alias(name) for name in polygon_cols)))))
    return matched.select(*points.columns, *(F.col("__polygon")[name].alias(name) for name in polygon_cols))


def great_circle_metres(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two positions given in degrees, on a sphere of the given radius."""
    lon1, lat1, lon2, lat2 = (F.radians(F.col(c) if isinstance(c, str) else c) for c in (lon1, lat1, lon2, lat2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def ring_measures(boundaries: DataFrame, keys: Sequence[str], geometry: str = "geometry", keep_empty: bool = False) -> DataFrame:
    """One row per ring: ``ring_index``, ``vertices``, ``is_open`` and the signed shoelace ``area``.

    The area is in squared coordinate units (square metres for grid layers),
    positive for counter-clockwise rings; an open ring is measured as if
    closed. Rings are handled inside their row, with no shuffle. With
    ``keep_empty``, polygons without rings keep one row with nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rings = boundaries.select(*keys, explode(F.col(geometry)["rings"]).alias("ring_index", "ring"))
    closed = F.when(F.size("ring") > 0, _close_ring(F.col("ring")))
    n = F.size(closed)
    terms = F.zip_with(F.slice(closed, 1, n - 1), F.slice(closed, 2, n - 1), lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
    return rings.select(
        *keys,
        F.col("ring_index").cast("int").alias("ring_index"),
        F.size("ring").alias("vertices"),
        (F.try_element_at("ring", F.lit(1)) != F.try_element_at("ring", F.lit(-1))).alias("is_open"),
        (F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2).alias("area"),
    )
