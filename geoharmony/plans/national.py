"""The three national school tables.

Measures stay as source text here; typing happens when the map table is
published, so missing-value codes survive to be explained in the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.numeric import fixed_width_bin, impute_suppressed, rescale_rank
from geoharmony.functions.text import number_to_text
from geoharmony.operators.joins import left_lookup, probe, star_enrich
from geoharmony.operators.quality import check_empty, check_keys, enforce
from geoharmony.operators.reshape import fence
from geoharmony.operators.stats import median_of_counts
from geoharmony.plans.inputs import (
    INSTITUTION_TYPE_SQL,
    STATE_SECONDARY_SQL,
    eng_ks5_lookup,
    eng_register_labelled,
    eng_deprivation_keys,
    load_eng_pupils,
    load_scot_contact,
    scot_secondaries,
    wales_missing_area,
    wales_secondaries_with_area,
)
from geoharmony.sources.tables import Tables

QUINTILE_COLUMNS = tuple(f"simd_quintile_{k}" for k in range(1, 6))

ENGLAND_COLUMNS = (
    "urn", "schname", "postcode", "school_website", "admission", "has_sixth_form", "easting", "northing",
    "constituency_code", "constituency_name", "total_pupils", "fsm_share", "attain_8_score", "a_level_score",
    "progress_to_uni", "progress_to_appren", "institution_type", "lsoa_code", "lad_code", "lad_name",
    "index_of_multiple_deprivation_rank", "imd_decile", "idaci_rank", "idaci_decile",
)


def england_schools(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """English state secondaries enriched with results, destinations and postcode deprivation.

    Fails if a lookup key repeats or is null after its own filtering.
    """
    register = eng_register_labelled(spark, data_dir)
    pupils = load_eng_pupils(spark, data_dir)
    ks5 = eng_ks5_lookup(spark, data_dir)
    if check:
        enforce(check_keys({
            "eng_pupils": (pupils, "urn"),
            "eng_ks5": (ks5, "urn"),
            "eng_deprivation": (eng_deprivation_keys(spark, data_dir), "postcode"),
        }))
    # Only the deprivation rows of the schools' postcodes are deduplicated and
    # joined; the checks above cover the whole file.
    raw = Tables(spark, data_dir).eng_deprivation
    deprivation = probe(raw, register, "postcode").distinct().withColumnRenamed(
        "index_of_multiple_deprivation_decile", "imd_decile"
    )
    # The two urn lookups are adjacent so the register is shuffled on urn once.
    out = star_enrich(register, [(pupils, "urn"), (ks5, "urn"), (deprivation, "postcode")])
    return out.select(*ENGLAND_COLUMNS)


def scottish_quintile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scottish secondaries with numeric quintile counts ``c1..c5`` (``c`` counts as 0)."""
    rows = scot_secondaries(spark, data_dir)
    return rows.withColumns({f"c{k}": impute_suppressed(q) for k, q in enumerate(QUINTILE_COLUMNS, 1)})


def quintile_count_report(counts: DataFrame) -> DataFrame:
    """Error report when a quintile count is null, negative or not a number."""
    bad = None
    for k in range(1, 6):
        cond = F.col(f"c{k}").isNull() | (F.col(f"c{k}") < 0)
        bad = cond if bad is None else bad | cond
    return check_empty(counts.where(bad), "quintile_counts", "scot_deprivation", what="schools have a bad quintile count")


def check_quintile_counts(counts: DataFrame) -> None:
    """Fail if a quintile count is null, negative or not a number."""
    enforce(quintile_count_report(counts))


def wales_area_report(joined: DataFrame) -> DataFrame:
    """Error report when a Welsh secondary has no small area."""
    return check_empty(wales_missing_area(joined), "wales_lsoa_coverage", "wales_schools", what="schools have no small area")


def scot_median_quintile(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Quintile of the median pupil per Scottish secondary, and the matching decile."""
    counts = scottish_quintile_counts(spark, data_dir)
    if check:
        check_quintile_counts(counts)
    median = median_of_counts([F.col(f"c{k}") for k in range(1, 6)])
    out = counts.select(F.col("seed_code").alias("urn"), median.alias("simd_quintile"))
    return fence(out.withColumn("imd_decile", rescale_rank("simd_quintile")))


def scotland_schools(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Scottish secondaries with a median-pupil decile and the contact list's grid position."""
    counts = scottish_quintile_counts(spark, data_dir)
    contact = load_scot_contact(spark, data_dir).select("urn", "postcode", "easting", "northing")
    if check:
        enforce([
            quintile_count_report(counts),
            check_keys({"scot_deprivation": (counts, "seed_code"), "scot_contact": (contact, "urn")}),
        ])
    median = median_of_counts([F.col(f"c{k}") for k in range(1, 6)])
    stats = counts.select(
        F.col("seed_code").alias("urn"),
        F.col("school_name").alias("schname"),
        number_to_text("pupil_roll").alias("total_pupils"),
        F.when(F.col("fsm_percentage") != "c", F.col("fsm_percentage")).alias("fsm_share"),
        rescale_rank(median).alias("imd_decile"),
    )
    out = left_lookup(stats, contact, "urn")
    return out.select(
        "urn", "schname", "postcode", "total_pupils", "fsm_share", "imd_decile", "easting", "northing",
        F.lit("Scotland").alias("country"),
    )


def wales_schools_deprivation(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Welsh maintained secondaries with small area, area score and score decile.

    Fails when a school has no small area or a school number repeats after the join.
    """
    joined = wales_secondaries_with_area(spark, data_dir)
    if check:
        enforce([wales_area_report(joined), check_keys({"wales_deprivation": (joined, "urn")})])
    scores = Tables(spark, data_dir).wales_scores.select("lsoa_code", "wimd_2019")
    out = left_lookup(joined, scores, "lsoa_code", null_safe=False)
    return out.select(
        "urn", "schname", "la_name", "postcode",
        number_to_text("total_pupils").alias("total_pupils"),
        "lsoa_code", "wimd_2019",
        fixed_width_bin("wimd_2019").cast("double").alias("imd_decile"),
        F.lit("Wales").alias("country"),
    )


def wales_postcode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Welsh postcode bridged to its small area, area score and score decile."""
    t = Tables(spark, data_dir)
    lookup = t.wales_lookup.select(F.col("pcds").alias("postcode"), "lsoa_code")
    scores = t.wales_scores.select("lsoa_code", "wimd_2019")
    out = lookup.join(scores, "lsoa_code", "left")
    return out.select("postcode", "lsoa_code", "wimd_2019", fixed_width_bin("wimd_2019").cast("long").alias("imd_decile"))



# DuckDB SQL for the national tables.

PLAIN_NUMBER_SQL = "CASE WHEN {x} = trunc({x}) THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"

ENGLAND_SCHOOLS_SQL = f"""
SELECT s.urn, s.establishment_name AS schname, s.postcode, s.school_website, s.admissions_policy_name AS admission,
       CASE WHEN s.official_sixth_form_code = 1 THEN 'Yes' WHEN s.official_sixth_form_code <> 1 THEN 'No' END AS has_sixth_form,
       s.easting, s.northing, p.pcon_code AS constituency_code, p.pcon_name AS constituency_name,
       p.totpups AS total_pupils, p.ptfsm6cla1a AS fsm_share, p.att8scr_fsm6cla1a AS attain_8_score,
       k.tallppegrd_alev_dis AS a_level_score, k.all_he AS progress_to_uni, k.all_appren AS progress_to_appren,
       {INSTITUTION_TYPE_SQL.replace('nftype', 'k.nftype')} AS institution_type,
       d.lsoa_code, d.lad_code, d.lad_name, d.index_of_multiple_deprivation_rank,
       d.index_of_multiple_deprivation_decile AS imd_decile, d.idaci_rank, d.idaci_decile
FROM eng_schools s
LEFT JOIN (SELECT * FROM eng_pupils WHERE urn IS NOT NULL) p ON p.urn = s.urn
LEFT JOIN (SELECT * FROM eng_ks5 WHERE urn IS NOT NULL) k ON k.urn = s.urn
LEFT JOIN (SELECT DISTINCT * FROM eng_deprivation) d ON d.postcode = s.postcode
WHERE s.{STATE_SECONDARY_SQL.replace(' AND ', ' AND s.')}
"""

# The median pupil's quintile, computed by expanding every school into one row per pupil.
SCOT_MEDIAN_QUINTILE_SQL = """
WITH s AS (
    SELECT seed_code,
           [CASE WHEN simd_quintile_1 = 'c' THEN 0 ELSE CAST(simd_quintile_1 AS DOUBLE) END,
            CASE WHEN simd_quintile_2 = 'c' THEN 0 ELSE CAST(simd_quintile_2 AS DOUBLE) END,
            CASE WHEN simd_quintile_3 = 'c' THEN 0 ELSE CAST(simd_quintile_3 AS DOUBLE) END,
            CASE WHEN simd_quintile_4 = 'c' THEN 0 ELSE CAST(simd_quintile_4 AS DOUBLE) END,
            CASE WHEN simd_quintile_5 = 'c' THEN 0 ELSE CAST(simd_quintile_5 AS DOUBLE) END] AS counts
    FROM scot_deprivation WHERE school_type = 'Secondary'
), pupils AS (
    SELECT seed_code, q.k AS quintile
    FROM s, (SELECT unnest(range(1, 6)) AS k) q, range(CAST(s.counts[q.k] AS BIGINT)) r
), med AS (
    SELECT seed_code, CAST(median(quintile) AS DOUBLE) AS simd_quintile FROM pupils GROUP BY seed_code
)
SELECT s.seed_code AS urn, med.simd_quintile, med.simd_quintile * 2 AS imd_decile
FROM s LEFT JOIN med USING (seed_code)
"""

SCOTLAND_SCHOOLS_SQL = f"""
WITH m AS ({SCOT_MEDIAN_QUINTILE_SQL})
SELECT d.seed_code AS urn, d.school_name AS schname, c.post_code AS postcode,
       {PLAIN_NUMBER_SQL.format(x='d.pupil_roll')} AS total_pupils,
       CASE WHEN d.fsm_percentage <> 'c' THEN d.fsm_percentage END AS fsm_share,
       m.imd_decile, c.grid_ref_easting AS easting, c.grid_ref_northing AS northing, 'Scotland' AS country
FROM scot_deprivation d
JOIN m ON m.urn = d.seed_code
LEFT JOIN (SELECT * FROM scot_contact WHERE school_type = 'Secondary') c ON c.seed_code = d.seed_code
WHERE d.school_type = 'Secondary'
"""

WALES_SCHOOLS_DEPRIVATION_SQL = f"""
SELECT s.school_number AS urn, s.school_name AS schname, s.local_authority AS la_name, s.postcode,
       {PLAIN_NUMBER_SQL.format(x='s.pupils_see_notes')} AS total_pupils,
       l.lsoa_code, w.wimd_2019, CAST(floor(w.wimd_2019 / 10) + 1 AS DOUBLE) AS imd_decile, 'Wales' AS country
FROM wales_schools s
LEFT JOIN wales_lookup l ON l.pcds = s.postcode
LEFT JOIN wales_scores w ON w.lsoa_code = l.lsoa_code
WHERE s.school_type = 'Secondary (ages 11-19)'
"""

WALES_POSTCODE_SCORES_SQL = """
SELECT l.pcds AS postcode, l.lsoa_code, w.wimd_2019, CAST(floor(w.wimd_2019 / 10) + 1 AS BIGINT) AS imd_decile
FROM wales_lookup l LEFT JOIN wales_scores w ON w.lsoa_code = l.lsoa_code
"""
