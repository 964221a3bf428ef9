"""Loading steps of the national inputs: filters, renames and light recodes.

Each loader reads raw tables from ``data_dir`` and returns a lazy
``DataFrame``; column pruning and the type filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.codes import INSTITUTION_TYPES, flag_indicator, flag_label, recode
from geoharmony.operators.quality import check_bounds, check_empty, enforce
from geoharmony.plans.config import ENGLAND_EXCLUDED_GROUP, ENGLAND_PHASE, SCOTLAND_TYPE, WALES_TYPE
from geoharmony.sources.tables import Tables


def is_state_secondary() -> F.Column:
    """English register rows that are state secondary schools; a null in either field fails."""
    return (F.col("establishment_type_group_name") != ENGLAND_EXCLUDED_GROUP) & (
        F.col("phase_of_education_name") == ENGLAND_PHASE
    )


def patch_postcodes(postcodes: DataFrame, patches: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Replace the coordinates of listed postcodes (exact text); a null postcode is never patched."""
    if not patches:
        return postcodes
    pc = F.col("postcode")
    lat, lon = F.col("latitude"), F.col("longitude")
    for code, plat, plon in patches:
        lat = F.when(pc == code, F.lit(float(plat))).otherwise(lat)
        lon = F.when(pc == code, F.lit(float(plon))).otherwise(lon)
    return postcodes.withColumns({"latitude": lat, "longitude": lon})


def patched_postcodes(spark: SparkSession, data_dir: str, patches: Sequence[tuple[str, float, float]] = ()) -> DataFrame:
    """Raw postcode positions after the patch list."""
    return patch_postcodes(Tables(spark, data_dir).postcodes.select("postcode", "latitude", "longitude"), patches)


def load_postcodes(spark: SparkSession, data_dir: str, patches: Sequence[tuple[str, float, float]] = (), check: bool = True) -> DataFrame:
    """Postcode positions as ``pc_latitude``/``pc_longitude``; stops on out-of-range values."""
    pcs = patched_postcodes(spark, data_dir, patches)
    if check:
        enforce(check_bounds(pcs, "postcodes"))
    return pcs.select("postcode", F.col("latitude").alias("pc_latitude"), F.col("longitude").alias("pc_longitude"))


def eng_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """English state secondaries with the raw sixth-form code."""
    t = Tables(spark, data_dir)
    return t.eng_schools.where(is_state_secondary()).select(
        "urn",
        "northing",
        "easting",
        F.col("establishment_name").alias("schname"),
        "postcode",
        "school_website",
        F.col("admissions_policy_name").alias("admission"),
        "official_sixth_form_code",
    )


def load_eng_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """English state secondaries with ``has_sixth_form`` as 1, 0 or null."""
    reg = eng_register(spark, data_dir)
    return reg.withColumn("has_sixth_form", flag_indicator("official_sixth_form_code")).drop("official_sixth_form_code")


def eng_register_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """English state secondaries with ``has_sixth_form`` as Yes, No or null."""
    reg = eng_register(spark, data_dir)
    return reg.withColumn("has_sixth_form", flag_label("official_sixth_form_code")).drop("official_sixth_form_code")


def load_eng_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows of the postcode deprivation file."""
    dep = Tables(spark, data_dir).eng_deprivation.distinct()
    return dep.withColumnRenamed("index_of_multiple_deprivation_decile", "imd_decile")


def eng_deprivation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode of each different row of the postcode deprivation file.

    The other columns are compared by a 64-bit hash of their values and of
    which are null, so only the postcode and the hash are shuffled.
    """
    dep = Tables(spark, data_dir).eng_deprivation
    rest = [name for name in dep.columns if name != "postcode"]
    return dep.select("postcode", F.xxhash64(*rest, *(F.col(name).isNull() for name in rest)).alias("row_hash")).distinct()


def load_eng_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key stage 4 school rows, local-authority subtotals (null urn) dropped."""
    return Tables(spark, data_dir).eng_pupils.where(F.col("urn").isNotNull()).select(
        "urn",
        F.col("pcon_code").alias("constituency_code"),
        F.col("pcon_name").alias("constituency_name"),
        F.col("totpups").alias("total_pupils"),
        F.col("ptfsm6cla1a").alias("fsm_share"),
        F.col("att8scr_fsm6cla1a").alias("attain_8_score"),
    )


def load_eng_a_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average A-level grade text per school, subtotal rows dropped."""
    return Tables(spark, data_dir).eng_ks5.where(F.col("urn").isNotNull()).select(
        "urn", F.col("tallppegrd_alev_dis").alias("a_level_score")
    )


def load_eng_next_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-16 destinations per school, institution type codes as labels."""
    return Tables(spark, data_dir).eng_ks5.where(F.col("urn").isNotNull()).select(
        "urn",
        F.col("all_he").alias("progress_to_uni"),
        F.col("all_appren").alias("progress_to_appren"),
        recode("nftype", INSTITUTION_TYPES).alias("institution_type"),
    )


def eng_ks5_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-level grade and destinations from one scan of the sixth-form file."""
    return Tables(spark, data_dir).eng_ks5.where(F.col("urn").isNotNull()).select(
        "urn",
        F.col("tallppegrd_alev_dis").alias("a_level_score"),
        F.col("all_he").alias("progress_to_uni"),
        F.col("all_appren").alias("progress_to_appren"),
        recode("nftype", INSTITUTION_TYPES).alias("institution_type"),
    )


def scot_secondaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scottish school statistics rows of secondary schools."""
    return Tables(spark, data_dir).scot_deprivation.where(F.col("school_type") == SCOTLAND_TYPE)


def load_scot_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scottish secondary postcodes and positions from the contact list."""
    return Tables(spark, data_dir).scot_contact.where(F.col("school_type") == SCOTLAND_TYPE).select(
        F.col("seed_code").alias("urn"),
        F.col("post_code").alias("postcode"),
        F.col("latitude").alias("pc_latitude"),
        F.col("longitude").alias("pc_longitude"),
        F.col("grid_ref_easting").alias("easting"),
        F.col("grid_ref_northing").alias("northing"),
    )


def wales_secondaries_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welsh maintained secondaries left-joined to the small area of their postcode."""
    t = Tables(spark, data_dir)
    schools = t.wales_schools.where(F.col("school_type") == WALES_TYPE).select(
        F.col("school_number").alias("urn"),
        F.col("school_name").alias("schname"),
        F.col("local_authority").alias("la_name"),
        "postcode",
        F.col("pupils_see_notes").alias("total_pupils"),
    )
    lookup = t.wales_lookup.select(F.col("pcds"), "lsoa_code")
    return schools.join(lookup, schools["postcode"] == lookup["pcds"], "left").drop("pcds")


def wales_missing_area(joined: DataFrame) -> DataFrame:
    """Rows of ``wales_secondaries_with_area`` that found no small area."""
    return joined.where(F.col("lsoa_code").isNull())


def load_wales_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welsh secondaries with their small area; fails if any has none."""
    joined = wales_secondaries_with_area(spark, data_dir)
    enforce(check_empty(wales_missing_area(joined), "wales_lsoa_coverage", "wales_schools", what="schools have no small area"))
    return joined


# DuckDB SQL (tables registered as views under their names) stating
# what each loader returns; the tests compare the loaders with it.

STATE_SECONDARY_SQL = "establishment_type_group_name <> 'Independent schools' AND phase_of_education_name = 'Secondary'"

LOAD_POSTCODES_SQL = "SELECT postcode, latitude AS pc_latitude, longitude AS pc_longitude FROM postcodes"

LOAD_ENG_SCHOOLS_SQL = f"""
SELECT urn, northing, easting, establishment_name AS schname, postcode, school_website,
       admissions_policy_name AS admission,
       CAST(CASE WHEN official_sixth_form_code = 1 THEN 1 WHEN official_sixth_form_code <> 1 THEN 0 END AS INTEGER) AS has_sixth_form
FROM eng_schools WHERE {STATE_SECONDARY_SQL}
"""

LOAD_ENG_DEPRIVATION_SQL = """
SELECT DISTINCT postcode, lsoa_code, lad_code, lad_name, index_of_multiple_deprivation_rank,
       index_of_multiple_deprivation_decile AS imd_decile, idaci_rank, idaci_decile
FROM eng_deprivation
"""

LOAD_ENG_PUPILS_SQL = """
SELECT urn, pcon_code AS constituency_code, pcon_name AS constituency_name, totpups AS total_pupils,
       ptfsm6cla1a AS fsm_share, att8scr_fsm6cla1a AS attain_8_score
FROM eng_pupils WHERE urn IS NOT NULL
"""

LOAD_ENG_A_LEVEL_SQL = "SELECT urn, tallppegrd_alev_dis AS a_level_score FROM eng_ks5 WHERE urn IS NOT NULL"

INSTITUTION_TYPE_SQL = """CASE
    WHEN nftype IN ('AC', 'ACC', 'AC1619') THEN 'Academy Sponsor Led'
    WHEN nftype = 'ACC1619' THEN 'Academy 16-19 Converter'
    WHEN nftype = 'CY' THEN 'Community School'
    WHEN nftype = 'SS' THEN 'Studio School'
    WHEN nftype = 'VC' THEN 'Voluntary Controlled School'
    WHEN nftype = 'VA' THEN 'Voluntary Aided School'
    WHEN nftype = 'F1619' THEN 'Free School - 16-19'
    WHEN nftype = 'FD' THEN 'Foundation School'
    WHEN nftype = 'F' THEN 'Free School'
    WHEN nftype = 'CTC' THEN 'City Technology College'
    ELSE nftype END"""

LOAD_ENG_NEXT_STAGE_SQL = f"""
SELECT urn, all_he AS progress_to_uni, all_appren AS progress_to_appren, {INSTITUTION_TYPE_SQL} AS institution_type
FROM eng_ks5 WHERE urn IS NOT NULL
"""

LOAD_SCOT_CONTACT_SQL = """
SELECT seed_code AS urn, post_code AS postcode, latitude AS pc_latitude, longitude AS pc_longitude,
       grid_ref_easting AS easting, grid_ref_northing AS northing
FROM scot_contact WHERE school_type = 'Secondary'
"""

LOAD_WALES_SCHOOLS_SQL = """
SELECT s.school_number AS urn, s.school_name AS schname, s.local_authority AS la_name, s.postcode,
       s.pupils_see_notes AS total_pupils, l.lsoa_code
FROM wales_schools s LEFT JOIN wales_lookup l ON l.pcds = s.postcode
WHERE s.school_type = 'Secondary (ages 11-19)'
"""
