"""What lies around the English state secondaries: deprivation of the area, and other schools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.operators.geo import bng_to_wgs84
from geoharmony.operators.joins import probe
from geoharmony.operators.nearby import nearest, sums_within
from geoharmony.plans.inputs import load_eng_schools
from geoharmony.session import materialize
from geoharmony.sources.tables import Tables

MOST_DEPRIVED = 2


def has_position(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Whether both coordinates are there."""
    return F.col(lon).isNotNull() & F.col(lat).isNotNull()


def positioned_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """English state secondaries with ``longitude`` and ``latitude``: from the full grid reference, else from the postcode, else null."""
    schools = load_eng_schools(spark, data_dir).select("urn", "postcode", "has_sixth_form", "easting", "northing")
    postcodes = Tables(spark, data_dir).postcodes.where(has_position()).select("postcode", F.col("longitude").alias("pc_lon"), F.col("latitude").alias("pc_lat"))
    both = schools.join(probe(postcodes, schools, "postcode"), "postcode", "left")
    placed = bng_to_wgs84(both, "easting", "northing")
    on_grid = F.col("easting").isNotNull() & F.col("northing").isNotNull()
    return placed.withColumns({
        "longitude": F.when(on_grid, F.col("longitude")).otherwise(F.col("pc_lon")),
        "latitude": F.when(on_grid, F.col("latitude")).otherwise(F.col("pc_lat")),
    }).drop("pc_lon", "pc_lat")


def deprivation_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English postcode with a position and a deprivation decile (``decile``), once."""
    tables = Tables(spark, data_dir)
    deciles = tables.eng_deprivation.select("postcode", F.col("index_of_multiple_deprivation_decile").alias("decile")).where("decile is not null").distinct()
    return deciles.join(tables.postcodes.where(has_position()), "postcode")


def neighbourhood_deprivation(spark: SparkSession, data_dir: str, radius: float = 5000.0) -> DataFrame:
    """Deprivation within ``radius`` metres of each English state secondary.

    ``postcodes`` counts the postcodes there, ``mean_decile`` is their mean
    deprivation decile and ``deprived_share`` the share of them in the two most
    deprived deciles. Schools without a position or neighbours have 0 and nulls.
    """
    schools = materialize(positioned_schools(spark, data_dir).select("urn", "longitude", "latitude"))
    points = deprivation_positions(spark, data_dir).select("longitude", "latitude", F.col("decile").cast("long").alias("decile"), (F.col("decile") <= MOST_DEPRIVED).cast("long").alias("deprived"))
    around = sums_within(schools.where(has_position()), materialize(points), radius, ["decile", "deprived"], "urn")
    return schools.select("urn").join(around, "urn", "left").select(
        "urn",
        F.coalesce("points", F.lit(0)).cast("long").alias("postcodes"),
        (F.col("decile") / F.col("points")).alias("mean_decile"),
        (F.col("deprived") / F.col("points")).alias("deprived_share"),
    )


def nearest_sixth_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each English state secondary without a sixth form, the nearest one that has one, and its distance in metres."""
    schools = materialize(positioned_schools(spark, data_dir))
    without = schools.where("has_sixth_form = 0")
    found = nearest(without.where(has_position()), schools.where("has_sixth_form = 1").where(has_position()), "urn", "urn")
    return without.select("urn").join(found, "urn", "left").select("urn", F.col("nearest").alias("nearest_urn"), "distance_m")


def repair_school_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A postcode with deprivation data for each English state secondary whose own has none.

    ``method`` is ``text`` where the given postcode is right but for case and
    white space, and else ``nearest``, the postcode closest to the school's grid
    reference; null where neither finds one.
    """
    known = Tables(spark, data_dir).eng_deprivation.select("postcode", F.col("index_of_multiple_deprivation_decile").alias("imd_decile"))
    schools = positioned_schools(spark, data_dir)
    lacking = materialize(schools.join(known, "postcode", "left_anti"))
    plain = lambda name: F.upper(F.regexp_replace(name, r"\s+", ""))
    asked = lacking.select(plain("postcode").alias("plain")).where("plain != ''").distinct()
    alike = known.withColumn("plain", plain("postcode")).join(asked, "plain")
    by_text = alike.groupBy("plain").agg(F.min(F.struct("postcode", "imd_decile")).alias("same"))
    matched = materialize(lacking.withColumn("plain", plain("postcode")).join(by_text, "plain", "left"))

    seeking = matched.where("same is null and easting is not null and northing is not null")
    offered = deprivation_positions(spark, data_dir).withColumn("place", F.struct("postcode", F.col("decile").alias("imd_decile")))
    near = nearest(seeking, offered, "urn", "place").select("urn", F.col("nearest").alias("near"))
    repaired = F.coalesce("same", "near")
    return matched.join(near, "urn", "left").select(
        "urn",
        "postcode",
        repaired["postcode"].alias("repaired_postcode"),
        F.when(F.col("same").isNotNull(), "text").when(F.col("near").isNotNull(), "nearest").alias("method"),
        repaired["imd_decile"].alias("imd_decile"),
    )
