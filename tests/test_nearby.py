"""Distance joins equal comparing every pair, at any latitude and across the 180th meridian."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoharmony.operators import nearby
from geoharmony.plans import surroundings


def distances(lon, lat, lons, lats):
    """Great-circle distances by unit vectors, in metres."""
    vector = lambda a, b: np.stack([np.cos(np.radians(b)) * np.cos(np.radians(a)), np.cos(np.radians(b)) * np.sin(np.radians(a)), np.sin(np.radians(b))], axis=-1)
    chord = np.linalg.norm(vector(np.asarray(lons), np.asarray(lats)) - vector(lon, lat), axis=-1)
    return 2 * 6_371_000 * np.arcsin(np.minimum(1, chord / 2))


def scattered(n: int, seed: int) -> list[tuple[int, float, float]]:
    random.seed(seed)
    middles = [(-1.5, 52.0), (179.99, -17.0), (-179.99, -17.0), (10.0, 89.95), (-170.0, 89.97), (0.0, 0.0)]
    rows = [(i, *(c + random.gauss(0, 0.05) for c in random.choice(middles))) for i in range(n)]
    return [(i, (lon + 180) % 360 - 180, min(90.0, max(-90.0, lat))) for i, lon, lat in rows] + [(n, 0.0, 90.0), (n + 1, 180.0, -90.0), (n + 2, -180.0, 0.0)]


@pytest.mark.parametrize("radius", [2000.0, 12_000.0])
def test_sums_within_a_radius(spark, radius):
    centres, points = scattered(60, 1), scattered(400, 2)
    table = lambda rows: spark.createDataFrame(rows, "id long, longitude double, latitude double")
    got = {r["id"]: (r["points"], r["amount"]) for r in nearby.sums_within(table(centres), table(points).withColumn("amount", F.col("id")), radius, ["amount"], "id").collect()}
    ids, lons, lats = map(np.array, zip(*points))
    want = {i: ids[distances(lon, lat, lons, lats) <= radius] for i, lon, lat in centres}
    assert got == {i: (len(near), near.sum()) for i, near in want.items() if len(near)}


def test_nearest_however_far(spark):
    seekers, offered = scattered(80, 3), [(7, -1.5, 52.0), (5, -1.5, 52.0), (9, 179.95, -17.0), (11, 100.0, 89.9), (12, 0.2, 0.1)]
    table = lambda rows: spark.createDataFrame(rows, "id long, longitude double, latitude double")
    got = {r["id"]: (r["nearest"], r["distance_m"]) for r in nearby.nearest(table(seekers), table(offered), "id", "id").collect()}
    ids, lons, lats = map(np.array, zip(*offered))
    assert len(got) == len(seekers)
    for i, lon, lat in seekers:
        far = distances(lon, lat, lons, lats)
        assert got[i][1] == pytest.approx(far.min(), abs=0.01)
        assert got[i][0] == min(ids[far <= far.min() + 0.001])
    assert nearby.nearest(table(seekers), table(offered).where("id < 0"), "id", "id").count() == 0


@pytest.fixture(scope="module")
def places(spark, tiny_dir):
    schools = surroundings.positioned_schools(spark, tiny_dir).collect()
    postcodes = surroundings.deprivation_positions(spark, tiny_dir).collect()
    return schools, postcodes, [np.array([p[name] for p in postcodes]) for name in ("longitude", "latitude", "decile")]


def test_neighbourhood_deprivation(spark, tiny_dir, places):
    schools, _, (lons, lats, deciles) = places
    got = {r["urn"]: r for r in surroundings.neighbourhood_deprivation(spark, tiny_dir, radius=20_000).collect()}
    assert len(got) == len(schools)
    for school in schools:
        near = deciles[distances(school["longitude"], school["latitude"], lons, lats) <= 20_000] if school["latitude"] is not None else []
        row = got[school["urn"]]
        assert row["postcodes"] == len(near)
        if len(near):
            assert row["mean_decile"] == pytest.approx(near.mean()) and row["deprived_share"] == pytest.approx((near <= 2).mean())
        else:
            assert row["mean_decile"] is None and row["deprived_share"] is None


def test_nearest_sixth_form(spark, tiny_dir, places):
    schools, _, _ = places
    offered = [s for s in schools if s["has_sixth_form"] == 1 and s["latitude"] is not None]
    lons, lats = np.array([s["longitude"] for s in offered]), np.array([s["latitude"] for s in offered])
    got = {r["urn"]: r for r in surroundings.nearest_sixth_form(spark, tiny_dir).collect()}
    assert set(got) == {s["urn"] for s in schools if s["has_sixth_form"] == 0}
    for school in schools:
        if school["urn"] in got:
            row = got[school["urn"]]
            if school["latitude"] is None:
                assert row["nearest_urn"] is None and row["distance_m"] is None
            else:
                far = distances(school["longitude"], school["latitude"], lons, lats)
                assert row["distance_m"] == pytest.approx(far.min(), abs=0.01) and row["nearest_urn"] == offered[int(far.argmin())]["urn"]


def test_repaired_postcodes(spark, tiny_dir, places):
    schools, postcodes, (lons, lats, _) = places
    known = {r["postcode"]: r["index_of_multiple_deprivation_decile"] for r in spark.read.parquet(f"{tiny_dir}/eng_deprivation.parquet").collect()}
    plain = {}
    for postcode in sorted(known, reverse=True):
        plain["".join(postcode.split()).upper()] = postcode
    got = {r["urn"]: r for r in surroundings.repair_school_postcodes(spark, tiny_dir).collect()}
    assert set(got) == {s["urn"] for s in schools if s["postcode"] not in known}
    for school in (s for s in schools if s["urn"] in got):
        row, same = got[school["urn"]], plain.get("".join((school["postcode"] or "").split()).upper())
        if same:
            assert (row["repaired_postcode"], row["method"], row["imd_decile"]) == (same, "text", known[same])
        elif school["easting"] is None or school["northing"] is None:
            assert row["repaired_postcode"] is None and row["method"] is None and row["imd_decile"] is None
        else:
            far = distances(school["longitude"], school["latitude"], lons, lats)
            assert row["method"] == "nearest" and row["repaired_postcode"] == postcodes[int(far.argmin())]["postcode"]
