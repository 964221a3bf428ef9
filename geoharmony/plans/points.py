"""Located schools, constituency assignment and the published map table.

Flow: the unified table gets one WGS84 position per school (grid reference
converted from the National Grid, else the postcode position), measures are
typed, and a cell-indexed point-in-polygon join against the converted
constituency boundaries assigns each school the polygons that contain it.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.codes import keep_levels, ordinal_encode
from geoharmony.functions.numeric import parse_number, parse_percent
from geoharmony.functions.text import coalesce_blank, null_sentinels
from geoharmony.operators.geo import (
    DEFAULT_CELL_DEGREES,
    bng_to_wgs84,
    edge_cells,
    great_circle_metres,
    point_in_polygon_join,
    polygon_edges,
    polygon_vertices,
    ring_measures,
)
from geoharmony.operators.joins import anti_lookup
from geoharmony.operators.quality import DataQualityWarning
from geoharmony.plans.feedback import DEFAULT_YEAR, feedback_deciles
from geoharmony.plans.unified import SCHOOLS_UNIFIED_SQL, merge_feedback, schools_unified
from geoharmony.session import materialize
from geoharmony.sources.tables import path_version, table_path, Tables

POINT_COLUMNS = (
    "urn", "schname", "country", "postcode", "longitude", "latitude", "constituency_code", "constituency_name",
    "total_pupils", "fsm_share", "attain_8_score", "a_level_score", "progress_to_uni", "progress_to_appren",
    "imd_decile", "idaci_decile", "admission", "has_sixth_form", "institution_type", "school_website",
    "a_level_rank",
)

POLYGON_KEYS = ("polygon_code", "polygon_name")


def boundary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituency code and master name of every boundary."""
    return Tables(spark, data_dir).boundaries.select(F.col("PCON20CD").alias("code"), F.col("PCON20NM").alias("name"))


# Cell indexes already written in this application, by boundary table, its version and cell size.
_CELL_INDEXES: dict[tuple, DataFrame] = {}


def boundary_cells(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Constituency edges in WGS84, indexed by cell for the point-in-polygon join.

    The index depends only on the boundary layer and the cell size, so it
    is written once per application to the checkpoint folder and every
    spatial query of that application reads it back.
    """
    path = table_path(data_dir, "boundaries")
    key = (spark.sparkContext.applicationId, path, path_version(spark, path), cell)
    known = _CELL_INDEXES.get(key)
    if known is not None:
        return known
    b = Tables(spark, data_dir).boundaries.select(
        F.col("PCON20CD").alias("polygon_code"), F.col("PCON20NM").alias("polygon_name"), "geometry"
    )
    cells = polygon_cells(b, cell)
    written = materialize(cells)
    if written is not cells:
        _CELL_INDEXES[key] = written
    return written


def polygon_cells(polygons: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The cell index, in WGS84, of grid polygons with the columns ``POLYGON_KEYS`` and ``geometry``."""
    return edge_cells(polygon_edges(polygons, POLYGON_KEYS), POLYGON_KEYS, cell)


def with_location_source(df: DataFrame) -> DataFrame:
    """Add ``location_source``: grid, postcode or null."""
    has_grid = F.col("easting").isNotNull() & F.col("northing").isNotNull()
    has_pc = F.col("pc_longitude").isNotNull() & F.col("pc_latitude").isNotNull()
    return df.withColumn("location_source", F.when(has_grid, F.lit("grid")).when(has_pc, F.lit("postcode")))


def locate(df: DataFrame) -> DataFrame:
    """Keep schools with a position and add WGS84 ``longitude``/``latitude``.

    The grid reference wins when both coordinates are present, else the
    postcode position; schools with neither are dropped.
    """
    located = with_location_source(df).where(F.col("location_source").isNotNull())
    located = bng_to_wgs84(located, "easting", "northing", "__grid_lon", "__grid_lat")
    grid = F.col("location_source") == "grid"
    return located.withColumns({
        "longitude": F.when(grid, F.col("__grid_lon")).otherwise(F.col("pc_longitude")),
        "latitude": F.when(grid, F.col("__grid_lat")).otherwise(F.col("pc_latitude")),
    }).drop("__grid_lon", "__grid_lat")


def type_measures(df: DataFrame) -> DataFrame:
    """Type the text measures: codes and blanks become null, ``%`` is removed where shares are given."""
    return df.withColumns({
        "total_pupils": parse_number("total_pupils"),
        "attain_8_score": parse_number("attain_8_score"),
        "fsm_share": parse_percent("fsm_share"),
        "progress_to_uni": parse_percent("progress_to_uni"),
        "progress_to_appren": parse_percent("progress_to_appren"),
        "imd_decile": F.col("imd_decile").cast("double"),
        "idaci_decile": F.col("idaci_decile").cast("double"),
        "a_level_rank": ordinal_encode("a_level_score"),
        "a_level_score": keep_levels("a_level_score"),
        "admission": null_sentinels("admission", ("",)),
    })


def with_master_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``master_name``: the boundary name of the given constituency code, if any."""
    m = names.select(F.col("code").alias("__given"), F.col("name").alias("master_name"))
    return df.join(m, df["constituency_code"] == m["__given"], "left").drop("__given")


def assign_region(df: DataFrame) -> DataFrame:
    """Resolve the constituency from the given values, the master names and the containing polygon.

    Code: the given one unless null or blank, else the polygon's. Name: the
    master name of the given code, else the given name unless null or blank,
    else the polygon's. A given code wins even if the point lies elsewhere.
    """
    given_code = F.nullif(F.col("constituency_code"), F.lit(""))
    return df.withColumns({
        "code_source": F.when(given_code.isNotNull(), F.lit("given")).otherwise(F.lit("polygon")),
        "constituency_code": coalesce_blank("constituency_code", "polygon_code"),
        "constituency_name": F.coalesce(F.col("master_name"), coalesce_blank("constituency_name", "polygon_name")),
    })


def orphan_code_rows(df: DataFrame, names: DataFrame) -> DataFrame:
    """Rows whose non-blank constituency code is not a boundary code."""
    coded = df.where(F.col("constituency_code").isNotNull() & (F.col("constituency_code") != ""))
    return anti_lookup(coded, names, ("constituency_code", "code"))


def warn_orphan_codes(located: DataFrame, names: DataFrame) -> int:
    """Warn when located schools carry a constituency code the boundaries do not have."""
    n = orphan_code_rows(located, names).count()
    if n:
        warnings.warn(f"{n} located schools have a constituency code that is not a boundary code", DataQualityWarning, stacklevel=2)
    return n


def located_schools(
    spark: SparkSession,
    data_dir: str,
    show_feedback: bool = False,
    year: int = DEFAULT_YEAR,
    patches: Sequence[tuple[str, float, float]] = (),
    check: bool = True,
) -> DataFrame:
    """Unified schools (optionally with feedback) that have a position."""
    unified = schools_unified(spark, data_dir, patches, check=check)
    if show_feedback:
        unified = merge_feedback(unified, feedback_deciles(spark, data_dir, year, check=check))
    return locate(unified)


def schools_point(
    spark: SparkSession,
    data_dir: str,
    show_feedback: bool = False,
    year: int = DEFAULT_YEAR,
    patches: Sequence[tuple[str, float, float]] = (),
    cell: float = DEFAULT_CELL_DEGREES,
    check: bool = True,
    unified: DataFrame | None = None,
) -> DataFrame:
    """Located, typed schools with their constituency: the published map table.

    One row per (school, containing polygon); schools in no polygon are
    dropped. Warns about constituency codes missing from the boundaries.
    ``unified`` may pass an already materialised unified table.
    """
    if unified is None:
        unified = schools_unified(spark, data_dir, patches, check=check)
        if show_feedback:
            unified = merge_feedback(unified, feedback_deciles(spark, data_dir, year, check=check))
    names = boundary_names(spark, data_dir)
    positioned = with_location_source(unified).where(F.col("location_source").isNotNull())
    if check:
        # The schools with a position feed both the orphan-code warning and
        # the spatial join, so they are written once instead of computed
        # twice; the reprojection is then planned over the written table.
        positioned = materialize(positioned)
        warn_orphan_codes(positioned, names)
    located = locate(positioned)
    typed = with_master_name(type_measures(located), names)
    matched = point_in_polygon_join(typed, boundary_cells(spark, data_dir, cell), "longitude", "latitude", POLYGON_KEYS, cell)
    out = assign_region(matched)
    extra = [c for c in ("contact_hours_ps_decile", "contact_employers_ps_decile") if c in out.columns]
    return out.select(*POINT_COLUMNS, *extra)


def schools_point_with_feedback(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The published map table with the feedback option on.

    Adds the two employer-engagement deciles of ``year``; a reported pupil
    count replaces the official one, and a school with several returns
    appears once per return.
    """
    return schools_point(spark, data_dir, show_feedback=True, year=year)


def locate_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """WGS84 position and its source (grid or postcode) for every unified school that has one."""
    return locate(schools_unified(spark, data_dir)).select("urn", "country", "location_source", "longitude", "latitude")


def located_schools_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified schools per country and location source (grid, postcode or none)."""
    df = with_location_source(schools_unified(spark, data_dir))
    return df.groupBy("country", F.coalesce("location_source", F.lit("none")).alias("location_source")).agg(
        F.count(F.lit(1)).alias("schools")
    )


def school_constituency_matches(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Located schools joined to the polygons that contain them; a school in none keeps one null row."""
    located = locate(schools_unified(spark, data_dir)).select("urn", "country", "longitude", "latitude")
    m = point_in_polygon_join(
        located, boundary_cells(spark, data_dir, cell), "longitude", "latitude", POLYGON_KEYS, cell, how="left"
    )
    return m.select("urn", "country", F.col("polygon_code").alias("constituency_code"), F.col("polygon_name").alias("constituency_name"))


def assign_constituency(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Per school and containing polygon: the resolved constituency code, name and code source."""
    names = boundary_names(spark, data_dir)
    located = locate(schools_unified(spark, data_dir)).select(
        "urn", "country", "longitude", "latitude", "constituency_code", "constituency_name"
    )
    located = with_master_name(located, names)
    m = point_in_polygon_join(located, boundary_cells(spark, data_dir, cell), "longitude", "latitude", POLYGON_KEYS, cell)
    return assign_region(m).select("urn", "country", "polygon_code", "constituency_code", "constituency_name", "code_source")


def unlocated_schools(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Unified schools missing from the map: no position, or outside every constituency."""
    df = with_location_source(schools_unified(spark, data_dir))
    no_position = df.where(F.col("location_source").isNull()).select(
        "urn", "country", "schname", F.lit("no position").alias("reason")
    )
    located = locate(df.where(F.col("location_source").isNotNull())).select("urn", "country", "schname", "longitude", "latitude")
    m = point_in_polygon_join(
        located, boundary_cells(spark, data_dir, cell), "longitude", "latitude", POLYGON_KEYS, cell, how="left"
    )
    outside = m.where(F.col("polygon_code").isNull()).select(
        "urn", "country", "schname", F.lit("outside constituencies").alias("reason")
    )
    return no_position.unionByName(outside)


def multi_constituency_schools(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Located schools on a shared border, with the sorted codes of all polygons they match."""
    located = locate(schools_unified(spark, data_dir)).select("urn", "country", "longitude", "latitude")
    m = point_in_polygon_join(located, boundary_cells(spark, data_dir, cell), "longitude", "latitude", POLYGON_KEYS, cell)
    g = m.groupBy("urn", "country").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sort_array(F.collect_list("polygon_code")).alias("codes"),
    )
    return g.where(F.col("matches") >= 2)


def reproject_school_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """WGS84 position of every English register school with a full grid reference."""
    reg = Tables(spark, data_dir).eng_schools.select("urn", "easting", "northing").where(
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    return bng_to_wgs84(reg, "easting", "northing").select("urn", "longitude", "latitude")


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary vertex in WGS84, keeping ring and vertex order."""
    b = Tables(spark, data_dir).boundaries.select(F.col("PCON20CD").alias("constituency_code"), "geometry")
    verts = polygon_vertices(b, ["constituency_code"])
    return bng_to_wgs84(verts, "x", "y").select("constituency_code", "ring_index", "vertex_index", "longitude", "latitude")


def constituency_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring and vertex counts and the WGS84 bounding box of each constituency."""
    b = Tables(spark, data_dir).boundaries.select(
        F.col("PCON20CD").alias("constituency_code"),
        F.col("PCON20NM").alias("constituency_name"),
        F.size(F.col("geometry")["rings"]).alias("rings"),
        "geometry",
    )
    verts = bng_to_wgs84(polygon_vertices(b, ["constituency_code", "constituency_name", "rings"], keep_empty=True), "x", "y")
    return verts.groupBy("constituency_code", "constituency_name").agg(
        F.first("rings").cast("int").alias("rings"),
        F.count("vertex_index").alias("vertices"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
    )


def grid_postcode_offsets(spark: SparkSession, data_dir: str, far_metres: float = 1000.0) -> DataFrame:
    """How far each school's grid position lies from its postcode position.

    Over unified schools that have both a full grid reference and a postcode
    position. The map uses the grid position; a large distance points to a
    wrong grid reference or postcode. ``far`` marks distances over
    ``far_metres``.
    """
    u = schools_unified(spark, data_dir)
    both = u.where(
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
        & F.col("pc_longitude").isNotNull() & F.col("pc_latitude").isNotNull()
    ).select("urn", "country", "postcode", "easting", "northing", "pc_longitude", "pc_latitude")
    grid = bng_to_wgs84(both, "easting", "northing", "grid_longitude", "grid_latitude")
    d = great_circle_metres("grid_longitude", "grid_latitude", "pc_longitude", "pc_latitude")
    return grid.select(
        "urn", "country", "postcode", "grid_longitude", "grid_latitude", "pc_longitude", "pc_latitude",
        d.alias("distance_m"), (d > F.lit(far_metres)).alias("far"),
    )


def boundary_ring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constituency polygon: rings, vertices, open and degenerate rings, orientation and ring areas.

    Areas are in square kilometres of the grid layer. ``short_rings`` have
    fewer than four vertices once closed, too few to enclose an area;
    ``clockwise_rings`` count negative shoelace areas. ``ring_area_km2`` sums
    the rings' absolute areas and ``largest_ring_km2`` is the biggest ring.
    """
    b = Tables(spark, data_dir).boundaries.select(
        F.col("PCON20CD").alias("constituency_code"), F.col("PCON20NM").alias("constituency_name"), "geometry"
    )
    rings = ring_measures(b, ["constituency_code", "constituency_name"], keep_empty=True)
    closed_vertices = F.col("vertices") + F.when(F.col("is_open"), 1).otherwise(0)
    km2 = F.abs(F.col("area")) / F.lit(1e6)
    return rings.groupBy("constituency_code", "constituency_name").agg(
        F.count("ring_index").alias("rings"),
        F.coalesce(F.sum("vertices"), F.lit(0)).alias("vertices"),
        F.count_if(F.col("is_open")).alias("open_rings"),
        F.count_if(closed_vertices < 4).alias("short_rings"),
        F.count_if(F.col("area") < 0).alias("clockwise_rings"),
        F.sum(km2).alias("ring_area_km2"),
        F.max(km2).alias("largest_ring_km2"),
    )


# DuckDB SQL for the location-source counts.

LOCATED_SCHOOLS_BY_SOURCE_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL})
SELECT country,
       CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN 'grid'
            WHEN pc_longitude IS NOT NULL AND pc_latitude IS NOT NULL THEN 'postcode' ELSE 'none' END AS location_source,
       count(*) AS schools
FROM u GROUP BY ALL
"""

# DuckDB SQL over the unified table and a view ``matches`` with the rows of ``school_constituency_matches``.

ASSIGN_CONSTITUENCY_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL})
SELECT m.urn, m.country, m.constituency_code AS polygon_code,
       coalesce(nullif(u.constituency_code, ''), m.constituency_code) AS constituency_code,
       coalesce(b.PCON20NM, nullif(u.constituency_name, ''), m.constituency_name) AS constituency_name,
       CASE WHEN nullif(u.constituency_code, '') IS NULL THEN 'polygon' ELSE 'given' END AS code_source
FROM matches m JOIN u ON u.urn = m.urn AND u.country = m.country LEFT JOIN boundaries b ON b.PCON20CD = u.constituency_code
WHERE m.constituency_code IS NOT NULL
"""

UNLOCATED_SCHOOLS_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL})
SELECT u.urn, u.country, u.schname, CASE WHEN m.urn IS NULL THEN 'no position' ELSE 'outside constituencies' END AS reason
FROM u LEFT JOIN matches m ON u.urn = m.urn AND u.country = m.country
WHERE m.constituency_code IS NULL
"""

MULTI_CONSTITUENCY_SCHOOLS_SQL = """
SELECT urn, country, count(*) AS matches, list(constituency_code ORDER BY constituency_code) AS codes
FROM matches WHERE constituency_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
