"""Great-circle distances and ring measures on hand-made shapes, including odd rings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geoharmony.operators.geo import EARTH_RADIUS_M, great_circle_metres, polygon_vertices, ring_measures

GEOMETRY_DDL = "code string, geometry struct<rings: array<array<struct<x: double, y: double>>>, srid: int>"


def pts(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def test_great_circle_metres(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (-2.0, 52.0, -2.0, 52.0), (0.0, 0.0, 180.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_metres("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(math.pi / 180 * EARTH_RADIUS_M, rel=1e-12)
    assert got[1] == pytest.approx(0.0, abs=1e-6)
    assert got[2] == pytest.approx(math.pi * EARTH_RADIUS_M, rel=1e-12)


def test_ring_measures_open_clockwise_short_and_empty(spark):
    rows = [
        ("A", {"rings": [pts((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)), pts((1, 1), (1, 2), (2, 2), (2, 1), (1, 1))], "srid": 27700}),
        ("B", {"rings": [pts((0, 0), (3, 0), (0, 3)), pts((5, 5), (6, 6)), []], "srid": 27700}),
    ]
    df = spark.createDataFrame(rows, GEOMETRY_DDL)
    got = {(r["code"], r["ring_index"]): (r["vertices"], r["is_open"], r["area"]) for r in ring_measures(df, ["code"]).collect()}
    assert got[("A", 0)] == (5, False, 16.0)
    assert got[("A", 1)] == (5, False, -1.0)
    assert got[("B", 0)] == (3, True, 4.5)
    assert got[("B", 1)] == (2, True, 0.0)
    assert got[("B", 2)][0] == 0 and got[("B", 2)][2] is None


def test_boundary_ring_summary_on_tables(spark, tiny_dir):
    from geoharmony.plans.points import boundary_ring_summary

    out = boundary_ring_summary(spark, tiny_dir)
    src = spark.read.parquet(f"{tiny_dir}/boundaries.parquet")
    assert out.count() == src.count()
    totals = out.agg(F.sum("rings"), F.sum("vertices"), F.sum("open_rings")).first()
    want = src.select(F.size("geometry.rings").alias("r"), F.aggregate("geometry.rings", F.lit(0), lambda a, r: a + F.size(r)).alias("v")).agg(F.sum("r"), F.sum("v")).first()
    assert (totals[0], totals[1], totals[2]) == (want[0], want[1], 0)


def haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_grid_postcode_offsets_against_python(spark, tiny_dir):
    from geoharmony.plans.points import grid_postcode_offsets
    from geoharmony.plans.unified import schools_unified

    rows = grid_postcode_offsets(spark, tiny_dir).collect()
    both = schools_unified(spark, tiny_dir).where(
        "easting IS NOT NULL AND northing IS NOT NULL AND pc_longitude IS NOT NULL AND pc_latitude IS NOT NULL"
    )
    assert sorted((r["urn"], r["country"]) for r in rows) == sorted((r["urn"], r["country"]) for r in both.collect())
    for r in rows:
        d = haversine(r["grid_longitude"], r["grid_latitude"], r["pc_longitude"], r["pc_latitude"])
        assert r["distance_m"] == pytest.approx(d, rel=1e-9, abs=1e-6)
        assert r["far"] == (d > 1000.0)


def test_polygons_without_rings_keep_a_row(spark):
    schema = "code string, geometry struct<rings: array<array<struct<x double, y double>>>, srid int>"
    df = spark.createDataFrame([("A", ([], 27700)), ("B", ([[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]], 27700))], schema)
    assert sorted(r["code"] for r in ring_measures(df, ["code"], keep_empty=True).collect()) == ["A", "B"]
    assert polygon_vertices(df, ["code"], keep_empty=True).groupBy("code").count().count() == 2
    assert {r["code"] for r in polygon_vertices(df, ["code"]).collect()} == {"B"}
