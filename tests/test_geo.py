"""Reprojection against published values and the spatial join against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoharmony.operators.geo import bng_to_wgs84, edge_cells, point_in_polygon_join, polygon_edges
from geoharmony.plans.points import boundary_cells, locate, school_constituency_matches
from geoharmony.plans.unified import schools_unified

# (easting, northing) -> WGS84 (longitude, latitude); the first is the Ordnance
# Survey worked example, the second the projection's true origin.
REPROJECTION_CASES = [
    ((651409.903, 313177.270), (1.7160519, 52.6579786)),
    ((400000.0, -100000.0), (-2.0013075, 49.0007708)),
    ((530000.0, 180000.0), (-0.1283540, 51.5039908)),
    ((325000.0, 673000.0), (-3.2023862, 55.9441670)),
    ((446000.0, 1141000.0), (-1.1733368, 60.1509093)),
]


def test_bng_to_wgs84(spark):
    df = spark.createDataFrame([(e, n) for (e, n), _ in REPROJECTION_CASES] + [(None, 1.0)], "e double, n double")
    rows = bng_to_wgs84(df, "e", "n").collect()
    for r, (_, (lon, lat)) in zip(rows, REPROJECTION_CASES):
        assert r["longitude"] == pytest.approx(lon, abs=1e-6)
        assert r["latitude"] == pytest.approx(lat, abs=1e-6)
    assert rows[-1]["longitude"] is None and rows[-1]["latitude"] is None


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


@pytest.mark.parametrize("cell", [0.5, 1.0, 3.0])
def test_point_in_polygon_holes_and_borders(spark, cell):
    polys = spark.createDataFrame(
        [("A", {"rings": [square(0, 0, 4, 4), square(1, 1, 2, 2)], "srid": 4326}),
         ("B", {"rings": [square(4, 0, 8, 4)], "srid": 4326})],
        "code string, geometry struct<rings: array<array<struct<x: double, y: double>>>, srid: int>",
    )
    cells = edge_cells(polygon_edges(polys, ["code"], to_wgs84=False), ["code"], cell)
    pts = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 9.0, 9.0), (5, 0.0, 0.0)], "id int, x double, y double")
    inner = point_in_polygon_join(pts, cells, "x", "y", ["code"], cell)
    got = sorted((r["id"], r["code"]) for r in inner.collect())
    assert got == [(1, "A"), (3, "A"), (3, "B"), (5, "A")]
    left = point_in_polygon_join(pts, cells, "x", "y", ["code"], cell, how="left")
    got = sorted((r["id"], r["code"] or "") for r in left.collect())
    assert got == [(1, "A"), (2, ""), (3, "A"), (3, "B"), (4, ""), (5, "A")]


def brute_contains(edges, px, py):
    inside = False
    for x1, y1, x2, y2 in edges:
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_spatial_join_matches_brute_force(spark, tiny_dir):
    located = locate(schools_unified(spark, tiny_dir)).select("urn", "country", "longitude", "latitude").collect()
    b = spark.read.parquet(f"{tiny_dir}/boundaries.parquet").select(F.col("PCON20CD").alias("code"), "geometry")
    edges = {}
    for r in polygon_edges(b, ["code"]).collect():
        edges.setdefault(r["code"], []).append((r["x1"], r["y1"], r["x2"], r["y2"]))
    want = set()
    for p in located:
        hits = [c for c, es in edges.items() if brute_contains(es, p["longitude"], p["latitude"])]
        for c in hits or [None]:
            want.add((p["urn"], p["country"], c))
    got = {(r["urn"], r["country"], r["constituency_code"]) for r in school_constituency_matches(spark, tiny_dir).collect()}
    assert got == want


def test_cell_size_does_not_change_matches(spark, tiny_dir):
    a = {tuple(r) for r in school_constituency_matches(spark, tiny_dir, cell=0.05).collect()}
    b = {tuple(r) for r in school_constituency_matches(spark, tiny_dir, cell=0.4).collect()}
    assert a == b


def test_boundary_cells_are_built_without_python(spark, tiny_dir):
    plan = boundary_cells(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
