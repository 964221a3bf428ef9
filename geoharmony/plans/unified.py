"""The unified three-country school table and its key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.operators.joins import left_lookup, override_with, probe
from geoharmony.operators.quality import check_bounds, check_keys, enforce
from geoharmony.operators.reshape import pad_and_tag, union_by_name
from geoharmony.operators.stats import key_profiles
from geoharmony.plans.feedback import DEFAULT_YEAR, FEEDBACK_DECILES_SQL, feedback_deciles
from geoharmony.plans.inputs import (
    eng_deprivation_keys,
    eng_ks5_lookup,
    eng_register,
    load_eng_pupils,
    load_scot_contact,
    patched_postcodes,
    scot_secondaries,
    wales_secondaries_with_area,
)
from geoharmony.plans.national import (
    ENGLAND_SCHOOLS_SQL,
    SCOTLAND_SCHOOLS_SQL,
    WALES_SCHOOLS_DEPRIVATION_SQL,
    england_schools,
    quintile_count_report,
    scotland_schools,
    scottish_quintile_counts,
    wales_area_report,
    wales_schools_deprivation,
)
from geoharmony.sources.tables import INPUT_TABLES, Tables

UNIFIED_COLUMNS = (
    "urn", "schname", "postcode", "country", "easting", "northing", "total_pupils", "fsm_share", "imd_decile",
    "idaci_decile", "constituency_code", "constituency_name", "admission", "has_sixth_form", "attain_8_score",
    "a_level_score", "progress_to_uni", "progress_to_appren", "institution_type", "school_website",
    "pc_latitude", "pc_longitude",
)

# Columns of one country that the unified table carries along.
UNIFIED_EXTRAS = (
    "la_name", "lsoa_code", "wimd_2019", "lad_code", "lad_name", "index_of_multiple_deprivation_rank", "idaci_rank",
)


def input_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key report of the first column of the nine loaded national inputs, one row each."""
    ks5 = eng_ks5_lookup(spark, data_dir)
    return check_keys({
        "postcodes": (Tables(spark, data_dir).postcodes, "postcode"),
        "eng_schools": (eng_register(spark, data_dir), "urn"),
        "eng_deprivation": (eng_deprivation_keys(spark, data_dir), "postcode"),
        "eng_pupils": (load_eng_pupils(spark, data_dir), "urn"),
        "eng_a_level": (ks5, "urn"),
        "eng_next_stage": (ks5, "urn"),
        "scot_deprivation": (scot_secondaries(spark, data_dir), "seed_code"),
        "scot_contact": (load_scot_contact(spark, data_dir), "urn"),
        "wales_deprivation": (wales_secondaries_with_area(spark, data_dir), "urn"),
    })


def validate_input_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key health of the nine loaded national inputs before any join."""
    return input_key_checks(spark, data_dir)


def input_key_profiles(spark: SparkSession, data_dir: str, tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """Profile of the first column of every raw input table, unfiltered, in one shuffle."""
    t = Tables(spark, data_dir)
    frames = {name: t[name] for name in tables}
    keys = {name: df.columns[0] for name, df in frames.items()}
    prof = key_profiles({name: (df, keys[name]) for name, df in frames.items()})
    key_column = F.create_map(*[F.lit(x) for name in tables for x in (name, keys[name])])[F.col("table_name")]
    return prof.select(
        "table_name",
        key_column.alias("key_column"),
        "rows",
        F.col("distinct_keys").alias("distinct_values"),
        F.col("null_keys").alias("null_values"),
        "any_null",
        "all_null",
    )


def schools_unified(
    spark: SparkSession,
    data_dir: str,
    patches: Sequence[tuple[str, float, float]] = (),
    check: bool = True,
) -> DataFrame:
    """England, Scotland and Wales in one schema with postcode coordinates; measures stay text.

    Runs the postcode bounds check, the key checks of the nine inputs, the
    Scottish count check and the Welsh small-area check in one job before
    returning.
    """
    postcodes = patched_postcodes(spark, data_dir, patches)
    if check:
        enforce([
            check_bounds(postcodes, "postcodes"),
            input_key_checks(spark, data_dir),
            quintile_count_report(scottish_quintile_counts(spark, data_dir)),
            wales_area_report(wales_secondaries_with_area(spark, data_dir)),
        ])
    eng = pad_and_tag(england_schools(spark, data_dir, check=False), {}, {"country": "England"})
    sco = scotland_schools(spark, data_dir, check=False)
    wal = wales_schools_deprivation(spark, data_dir, check=False)
    stacked = union_by_name([eng, sco, wal]).withColumn("imd_decile", F.col("imd_decile").cast("double"))
    # Only the postcode rows the schools ask for reach the join.
    pcs = probe(postcodes, stacked, "postcode").select(
        "postcode", F.col("latitude").alias("pc_latitude"), F.col("longitude").alias("pc_longitude")
    )
    out = left_lookup(stacked, pcs, "postcode", null_safe=False)
    return out.select(*UNIFIED_COLUMNS, *UNIFIED_EXTRAS)


def merge_feedback(schools: DataFrame, deciles: DataFrame) -> DataFrame:
    """Add the engagement deciles; a reported pupil count replaces the official text.

    A school with k returns appears k times, with none once.
    """
    fb = deciles.select(
        F.col("urn").alias("__fb_urn"),
        F.col("total_pupils").alias("__fb_pupils"),
        "contact_hours_ps_decile",
        "contact_employers_ps_decile",
    )
    joined = schools.join(fb, schools["urn"] == fb["__fb_urn"], "left")
    joined = override_with(joined, "total_pupils", F.col("__fb_pupils").cast("string"))
    return joined.drop("__fb_urn", "__fb_pupils")


def schools_unified_with_feedback(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    patches: Sequence[tuple[str, float, float]] = (),
    check: bool = True,
) -> DataFrame:
    """The unified table with the employer-engagement deciles of ``year`` merged in."""
    unified = schools_unified(spark, data_dir, patches, check=check)
    merged = merge_feedback(unified, feedback_deciles(spark, data_dir, year, check=check))
    first = ["urn", "country", "schname", "total_pupils", "contact_hours_ps_decile", "contact_employers_ps_decile",
             "imd_decile", "fsm_share", "pc_latitude", "pc_longitude"]
    return merged.select(*first, *[c for c in merged.columns if c not in first])


def check_unified_key(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Key health of urn across the unified table and after the feedback merge."""
    unified = schools_unified(spark, data_dir)
    merged = merge_feedback(unified, feedback_deciles(spark, data_dir, year))
    return check_keys({"schools": (unified, "urn"), "schools_with_feedback": (merged, "urn")})



# DuckDB SQL for the unified table and its checks.

SCHOOLS_UNIFIED_SQL = f"""
WITH eng AS ({ENGLAND_SCHOOLS_SQL}), sco AS ({SCOTLAND_SCHOOLS_SQL}), wal AS ({WALES_SCHOOLS_DEPRIVATION_SQL}),
stacked AS (
    SELECT urn, schname, postcode, 'England' AS country, easting, northing, total_pupils, fsm_share,
           CAST(imd_decile AS DOUBLE) AS imd_decile, idaci_decile, constituency_code, constituency_name, admission,
           has_sixth_form, attain_8_score, a_level_score, progress_to_uni, progress_to_appren, institution_type,
           school_website, NULL AS la_name, lsoa_code, NULL AS wimd_2019, lad_code, lad_name,
           index_of_multiple_deprivation_rank, idaci_rank FROM eng
    UNION ALL
    SELECT urn, schname, postcode, country, easting, northing, total_pupils, fsm_share, imd_decile, NULL, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM sco
    UNION ALL
    SELECT urn, schname, postcode, country, NULL, NULL, total_pupils, NULL, imd_decile, NULL, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, la_name, lsoa_code, wimd_2019, NULL, NULL, NULL, NULL FROM wal
)
SELECT s.*, p.latitude AS pc_latitude, p.longitude AS pc_longitude
FROM stacked s LEFT JOIN postcodes p ON p.postcode = s.postcode
"""

SCHOOLS_UNIFIED_WITH_FEEDBACK_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL}), f AS ({FEEDBACK_DECILES_SQL})
SELECT u.* EXCLUDE (total_pupils), coalesce(CAST(f.total_pupils AS VARCHAR), u.total_pupils) AS total_pupils,
       f.contact_hours_ps_decile, f.contact_employers_ps_decile
FROM u LEFT JOIN f ON f.urn = u.urn
"""

KEY_REPORT_SQL = """
SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT {key}) + CAST(bool_or({key} IS NULL) AS BIGINT) AS distinct_keys,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys
FROM ({source}) t
"""


def key_reports_sql(tables: list[tuple[str, str, str]]) -> str:
    """Key report rows (status and problem) for ``(name, key, source SQL)`` triples."""
    body = " UNION ALL ".join(KEY_REPORT_SQL.format(name=n, key=k, source=s) for n, k, s in tables)
    return f"""
WITH r AS ({body})
SELECT table_name, rows, distinct_keys, null_keys,
       CASE WHEN distinct_keys = rows AND null_keys = 0 THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN distinct_keys < rows AND null_keys > 0 THEN 'not unique and has nulls'
            WHEN distinct_keys < rows THEN 'not unique' WHEN null_keys > 0 THEN 'has nulls' END AS problem
FROM r
"""


VALIDATE_INPUT_KEYS_SQL = key_reports_sql([
    ("postcodes", "postcode", "SELECT postcode FROM postcodes"),
    ("eng_schools", "urn", "SELECT urn FROM eng_schools WHERE establishment_type_group_name <> 'Independent schools' AND phase_of_education_name = 'Secondary'"),
    ("eng_deprivation", "postcode", "SELECT DISTINCT * FROM eng_deprivation"),
    ("eng_pupils", "urn", "SELECT urn FROM eng_pupils WHERE urn IS NOT NULL"),
    ("eng_a_level", "urn", "SELECT urn FROM eng_ks5 WHERE urn IS NOT NULL"),
    ("eng_next_stage", "urn", "SELECT urn FROM eng_ks5 WHERE urn IS NOT NULL"),
    ("scot_deprivation", "seed_code", "SELECT seed_code FROM scot_deprivation WHERE school_type = 'Secondary'"),
    ("scot_contact", "seed_code", "SELECT seed_code FROM scot_contact WHERE school_type = 'Secondary'"),
    ("wales_deprivation", "school_number", "SELECT s.school_number FROM wales_schools s LEFT JOIN wales_lookup l ON l.pcds = s.postcode WHERE s.school_type = 'Secondary (ages 11-19)'"),
])

CHECK_UNIFIED_KEY_SQL = key_reports_sql([
    ("schools", "urn", SCHOOLS_UNIFIED_SQL),
    ("schools_with_feedback", "urn", SCHOOLS_UNIFIED_WITH_FEEDBACK_SQL),
])

INPUT_KEY_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS rows,
       count(DISTINCT {key}) + CAST(coalesce(bool_or({key} IS NULL), false) AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE {key} IS NULL) AS null_values,
       coalesce(bool_or({key} IS NULL), false) AS any_null, coalesce(bool_and({key} IS NULL), false) AS all_null
FROM {name}"""
    for name, key in (
        ("postcodes", "postcode"), ("eng_deprivation", "postcode"), ("eng_schools", "urn"), ("eng_pupils", "urn"),
        ("eng_ks5", "urn"), ("scot_deprivation", "seed_code"), ("scot_contact", "seed_code"), ("wales_lookup", "pcds"),
        ("wales_schools", "school_number"), ("wales_scores", "lsoa_code"), ("boundaries", "PCON20CD"), ("feedback", "urn"),
    )
)
