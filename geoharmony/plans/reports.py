"""Reporting and reconciliation queries over the inputs and the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.codes import GRADE_LEVELS, SENTINEL_CODES, keep_levels, ordinal_encode
from geoharmony.functions.numeric import impute_suppressed, is_decimal, parse_decimal, parse_number, parse_percent, strip_percent
from geoharmony.operators.geo import DEFAULT_CELL_DEGREES
from geoharmony.operators.joins import anti_lookup
from geoharmony.operators.quality import check_bounds, check_empty, enforce
from geoharmony.operators.reshape import union_by_name, unpivot_text
from geoharmony.operators.stats import quantile_bin
from geoharmony.plans.inputs import is_state_secondary, load_eng_deprivation, patched_postcodes, scot_secondaries
from geoharmony.plans.national import (
    ENGLAND_SCHOOLS_SQL,
    QUINTILE_COLUMNS,
    SCOT_MEDIAN_QUINTILE_SQL,
    WALES_SCHOOLS_DEPRIVATION_SQL,
    england_schools,
    scot_median_quintile,
    wales_schools_deprivation,
)
from geoharmony.plans.points import boundary_names, orphan_code_rows, schools_point
from geoharmony.plans.unified import SCHOOLS_UNIFIED_SQL, schools_unified
from geoharmony.session import materialize
from geoharmony.sources.tables import Tables

TEXT_MEASURES = ("total_pupils", "fsm_share", "attain_8_score", "a_level_score", "progress_to_uni", "progress_to_appren")


def normalised_postcode(c: str) -> F.Column:
    """Postcode upper-cased with every space removed, for near-miss matching."""
    return F.upper(F.replace(F.col(c), F.lit(" "), F.lit("")))


# Input checks ---------------------------------------------------------------

def check_postcode_bounds(spark: SparkSession, data_dir: str, patches: Sequence[tuple[str, float, float]] = ()) -> DataFrame:
    """One row: postcode rows with coordinates out of range after the patch list."""
    rep = check_bounds(patched_postcodes(spark, data_dir, patches), "postcodes")
    return rep.select("check_name", "violations", "status")


def check_wales_lsoa_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welsh maintained secondaries whose postcode has no small area in the lookup."""
    t = Tables(spark, data_dir)
    schools = t.wales_schools.where(F.col("school_type") == "Secondary (ages 11-19)").select("school_number", "postcode")
    return anti_lookup(schools, t.wales_lookup, ("postcode", "pcds"), value="lsoa_code")


def deprivation_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes on more than one deprivation row, and whether those rows conflict."""
    dep = Tables(spark, data_dir).eng_deprivation
    whole = F.struct(*[F.col(c) for c in dep.columns])
    g = dep.groupBy("postcode").agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(whole).alias("distinct_rows"))
    return g.where(F.col("raw_rows") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)


def eng_local_authority_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local-authority aggregate rows (null urn) of the key stage 4 and 5 files."""
    t = Tables(spark, data_dir)
    ks4 = t.eng_pupils.where(F.col("urn").isNull()).select(
        F.lit("ks4").alias("source"),
        F.col("pcon_name").alias("area_name"),
        F.col("totpups").alias("total_pupils"),
        F.col("ptfsm6cla1a").alias("fsm_share"),
    )
    ks5 = t.eng_ks5.where(F.col("urn").isNull()).select(
        F.lit("ks5").alias("source"),
        F.col("tallppegrd_alev_dis").alias("a_level_score"),
        F.col("all_he").alias("progress_to_uni"),
    )
    out = union_by_name([ks4, ks5])
    return out.select("source", "area_name", "total_pupils", "fsm_share", "a_level_score", "progress_to_uni")


def partial_grid_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows whose grid reference has exactly one coordinate."""
    t = Tables(spark, data_dir)

    def one_missing(e: str, n: str) -> F.Column:
        return F.col(e).isNull() != F.col(n).isNull()

    eng = t.eng_schools.where(one_missing("easting", "northing")).select(
        F.lit("England").alias("source"), "urn", "easting", "northing"
    )
    sco = t.scot_contact.where(one_missing("grid_ref_easting", "grid_ref_northing")).select(
        F.lit("Scotland").alias("source"),
        F.col("seed_code").alias("urn"),
        F.col("grid_ref_easting").alias("easting"),
        F.col("grid_ref_northing").alias("northing"),
    )
    return eng.unionByName(sco)


def measure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts that are neither missing-value codes nor numbers, with their counts."""
    t = Tables(spark, data_dir)
    specs = [
        ("eng_pupils", "totpups", False, ()),
        ("eng_pupils", "att8scr_fsm6cla1a", False, ()),
        ("eng_pupils", "ptfsm6cla1a", True, ()),
        ("eng_ks5", "all_he", True, ()),
        ("eng_ks5", "all_appren", True, ()),
        ("scot_deprivation", "fsm_percentage", True, ("c",)),
    ]
    frames = []
    for table, column, percent, extra in specs:
        v = F.col(column)
        text = strip_percent(v) if percent else v
        bad = v.isNotNull() & ~v.isin(["", *SENTINEL_CODES, *extra]) & ~is_decimal(text)
        frames.append(t[table].where(bad).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), v.alias("value")))
    return union_by_name(frames).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def register_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register establishments per type group and phase, and whether the state-secondary filter keeps them."""
    reg = Tables(spark, data_dir).eng_schools
    g = reg.groupBy("establishment_type_group_name", "phase_of_education_name").agg(F.count(F.lit(1)).alias("establishments"))
    return g.withColumn("kept", F.coalesce(is_state_secondary(), F.lit(False)))


# England --------------------------------------------------------------------

def a_level_grade_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools per average A-level grade on the 15-level scale; other text counts as null."""
    ks5 = Tables(spark, data_dir).eng_ks5.where(F.col("urn").isNotNull())
    graded = ks5.select(keep_levels("tallppegrd_alev_dis", GRADE_LEVELS).alias("grade"))
    g = graded.groupBy("grade").agg(F.count(F.lit(1)).alias("schools"))
    return g.select("grade", ordinal_encode("grade").alias("grade_rank"), "schools")


def attainment_by_imd_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """FSM share and FSM Attainment 8 of English state secondaries by postcode deprivation decile."""
    eng = england_schools(spark, data_dir).select(
        "imd_decile", parse_percent("fsm_share").alias("fsm"), parse_number("attain_8_score").alias("att8")
    )
    return eng.groupBy("imd_decile").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count("fsm").alias("fsm_schools"),
        F.count("att8").alias("attain_schools"),
        F.avg("fsm").alias("mean_fsm_share"),
        F.avg("att8").alias("mean_attain_8_score"),
    )


def progress_by_institution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """University and apprenticeship progression of English state secondaries per institution type."""
    eng = england_schools(spark, data_dir).select(
        "institution_type", parse_percent("progress_to_uni").alias("uni"), parse_percent("progress_to_appren").alias("appren")
    )
    return eng.groupBy("institution_type").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count("uni").alias("uni_schools"),
        F.count("appren").alias("appren_schools"),
        F.avg("uni").alias("mean_progress_to_uni"),
        F.avg("appren").alias("mean_progress_to_appren"),
    )


def schools_without_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """English state secondaries whose postcode is not in the deprivation file, and whether a normalised form is.

    The deprivation file, the largest input, is only probed with the
    schools' own postcodes (a semi-join Spark can broadcast the small side
    of), so it is filtered where it is read instead of shuffled whole.
    """
    t = Tables(spark, data_dir)
    schools = t.eng_schools.where(is_state_secondary()).select("urn", "postcode")
    dep = t.eng_deprivation.select("postcode")
    asked = schools.select("postcode").where(F.col("postcode").isNotNull()).distinct()
    found = dep.join(asked, "postcode", "left_semi").distinct()
    missing = anti_lookup(schools, found, "postcode")
    asked_norm = missing.select(normalised_postcode("postcode").alias("__norm")).where(F.col("__norm").isNotNull()).distinct()
    norm = dep.select(normalised_postcode("postcode").alias("__norm")).join(asked_norm, "__norm", "left_semi").distinct()
    joined = missing.join(norm, normalised_postcode("postcode") == norm["__norm"], "left")
    return joined.select("urn", "postcode", F.col("__norm").isNotNull().alias("normalized_match"))


def local_authority_deprivation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local authority: postcode and small-area counts and the spread of deprivation deciles.

    Each column's values are counted on their own, as narrow rows that are
    hashed and never sorted. Names and deciles are few per authority; of
    postcodes and small areas only the number goes on. An authority holding a
    large share of the rows is pre-aggregated on every partition before each
    shuffle.
    """
    dep = load_eng_deprivation(spark, data_dir).withColumn("imd_decile", F.col("imd_decile").cast("string"))
    values = dep.unpivot("lad_code", ["postcode", "lsoa_code", "lad_name", "imd_decile"], "measure", "value")
    counted = values.groupBy("lad_code", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    kept = F.when(F.col("measure").isin("lad_name", "imd_decile"), F.col("value"))
    short = counted.groupBy("lad_code", "measure", kept.alias("kept")).agg(F.count("value").alias("different"), F.sum("n").alias("n"))
    of = lambda measure, column: F.when(F.col("measure") == measure, F.col(column))
    d, n = of("imd_decile", "kept").cast("int"), of("imd_decile", "n")
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    return short.groupBy("lad_code").agg(
        F.min(of("lad_name", "kept")).alias("lad_name"),
        F.sum(of("postcode", "different")).alias("postcodes"),
        F.sum(of("lsoa_code", "different")).alias("small_areas"),
        F.array(*[rows_where(d == k) for k in range(1, 11)]).alias("decile_counts"),
        rows_where(d.isNull()).alias("null_deciles"),
        (F.sum(d * n) / F.sum(F.when(d.isNotNull(), n))).alias("mean_imd_decile"),
    )


def approx_postcodes_per_authority(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct postcodes and small areas per local authority (HyperLogLog++)."""
    dep = Tables(spark, data_dir).eng_deprivation
    return dep.groupBy("lad_code").agg(
        F.approx_count_distinct("postcode", rsd).alias("postcodes"),
        F.approx_count_distinct("lsoa_code", rsd).alias("small_areas"),
    )


def constituency_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """English school rows whose given constituency name differs from the master name of the code."""
    t = Tables(spark, data_dir)
    pupils = t.eng_pupils.where(F.col("urn").isNotNull()).select("urn", "pcon_code", "pcon_name")
    names = boundary_names(spark, data_dir)
    j = pupils.join(names, pupils["pcon_code"] == names["code"], "inner")
    j = j.where(F.col("pcon_name").isNull() | (F.col("pcon_name") != F.col("name")))
    trivial = F.coalesce(F.lower(F.trim("pcon_name")) == F.lower(F.trim("name")), F.lit(False))
    return j.select("urn", "pcon_code", F.col("pcon_name").alias("given_name"), F.col("name").alias("master_name"), trivial.alias("trivial"))


def orphan_constituency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given English constituency codes that are not boundary codes, with their use count and names."""
    pupils = Tables(spark, data_dir).eng_pupils.where(
        F.col("urn").isNotNull() & F.col("pcon_code").isNotNull() & (F.col("pcon_code") != "")
    )
    orphans = anti_lookup(pupils, boundary_names(spark, data_dir), ("pcon_code", "code"))
    return orphans.groupBy("pcon_code").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sort_array(F.collect_set("pcon_name")).alias("names"),
    )


# Scotland and Wales ---------------------------------------------------------

def scotland_fsm_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Scottish local authority: secondary pupils, reported and suppressed FSM shares."""
    rows = scot_secondaries(spark, data_dir)
    share = F.col("fsm_percentage")
    parsed = F.when(~share.isin("c", ""), parse_decimal(share))
    roll = F.col("pupil_roll")
    both = parsed.isNotNull() & roll.isNotNull()
    return rows.groupBy("local_authority").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum(roll).alias("pupils"),
        F.count_if(share == "c").alias("suppressed"),
        F.avg(parsed).alias("mean_fsm_share"),
        F.try_divide(F.sum(F.when(both, parsed * roll)), F.sum(F.when(both, roll))).alias("weighted_fsm_share"),
    )


def scotland_odd_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scottish secondaries whose median-pupil decile is odd, fractional or missing."""
    m = scot_median_quintile(spark, data_dir)
    d = F.col("imd_decile")
    kind = (
        F.when(d.isNull(), F.lit("null"))
        .when(d != F.floor(d), F.lit("fraction"))
        .when(F.pmod(d, F.lit(2.0)) == 1.0, F.lit("odd"))
    )
    return m.select("urn", "imd_decile", kind.alias("kind")).where(F.col("kind").isNotNull())


def scotland_quintile_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary pupils living in each area-deprivation quintile; suppressed counts count as zero."""
    rows = scot_secondaries(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(k).alias("quintile"), F.col(q).alias("text")) for k, q in enumerate(QUINTILE_COLUMNS, 1)])
    long = rows.select(F.inline(pairs)).withColumn("count", impute_suppressed("text"))
    enforce(check_empty(long.where(F.col("count").isNull()), "quintile_counts", "scot_deprivation", what="counts are not numbers"))
    return long.groupBy("quintile").agg(
        F.sum("count").cast("long").alias("pupils"),
        F.count_if(F.col("text") == "c").alias("suppressed"),
    )


def wales_decile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welsh maintained secondaries and pupils per area-score decile."""
    w = wales_schools_deprivation(spark, data_dir)
    return w.groupBy("imd_decile").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum(F.col("total_pupils").cast("double")).alias("pupils"),
    )


# Unified table --------------------------------------------------------------

def sentinel_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value codes, blanks and values per measure and country in the unified table."""
    long = unpivot_text(schools_unified(spark, data_dir), ["country"], list(TEXT_MEASURES), "variable", "text", ordinal=None)
    t = F.col("text")
    code = (
        F.when(t.isNull() | (t == "NA"), F.lit("NA"))
        .when(t == "", F.lit("blank"))
        .when(t.isin(list(SENTINEL_CODES)), t)
        .otherwise(F.lit("value"))
    )
    return long.groupBy("country", "variable", code.alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def unmatched_school_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified schools whose postcode finds no coordinates, with the reason and any near match.

    The postcode file is only probed: it is semi-joined with the few
    postcodes (exact and normalised) of the unmatched schools, which Spark
    broadcasts when their runtime size allows, so the large file is
    filtered where it is read and never shuffled or deduplicated whole.
    """
    unified = schools_unified(spark, data_dir)
    missing = unified.where(F.col("pc_latitude").isNull() | F.col("pc_longitude").isNull()).select("urn", "country", "postcode")
    pcs = Tables(spark, data_dir).postcodes.select(F.col("postcode").alias("__pc"))
    asked = missing.select(F.col("postcode").alias("__pc")).where(F.col("__pc").isNotNull()).distinct()
    present = pcs.join(asked, "__pc", "left_semi").distinct()
    asked_norm = missing.select(normalised_postcode("postcode").alias("__norm")).where(F.col("__norm").isNotNull()).distinct()
    norm = pcs.select(normalised_postcode("__pc").alias("__norm")).join(asked_norm, "__norm", "left_semi").distinct()
    j = missing.join(present, missing["postcode"] == present["__pc"], "left")
    j = j.join(norm, normalised_postcode("postcode") == norm["__norm"], "left")
    p = F.col("postcode")
    reason = (
        F.when(p.isNull() | (p == ""), F.lit("no postcode"))
        .when(F.col("__pc").isNull(), F.lit("not in file"))
        .otherwise(F.lit("no coordinates"))
    )
    return j.select("urn", "country", "postcode", reason.alias("reason"), F.col("__norm").isNotNull().alias("normalized_match"))


# Published map table --------------------------------------------------------

def published_points(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The published map table, checkpointed when the session has a checkpoint folder."""
    return materialize(schools_point(spark, data_dir, cell=cell))


def check_orphan_constituency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published schools whose non-blank constituency code is not a boundary code.

    Building the published table checks its inputs and warns of such codes.
    """
    pts = schools_point(spark, data_dir)
    return orphan_code_rows(pts, boundary_names(spark, data_dir)).select("urn", "constituency_code", "constituency_name")


def constituency_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published schools per constituency and country, zero for constituencies with none."""
    pts = schools_point(spark, data_dir)
    c = F.col("country")
    counts = pts.groupBy("constituency_code").agg(
        F.count_if(c == "England").alias("england"),
        F.count_if(c == "Scotland").alias("scotland"),
        F.count_if(c == "Wales").alias("wales"),
    )
    codes = boundary_names(spark, data_dir).select(F.col("code").alias("constituency_code"))
    j = codes.join(counts, "constituency_code", "left")
    cols = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in ("england", "scotland", "wales")}
    j = j.withColumns(cols)
    return j.withColumn("total", F.col("england") + F.col("scotland") + F.col("wales"))


def constituency_school_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constituency code of the published table: schools, pupils and mean typed measures."""
    pts = schools_point(spark, data_dir)
    return pts.groupBy("constituency_code").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("total_pupils").alias("total_pupils"),
        F.avg("fsm_share").alias("mean_fsm_share"),
        F.avg("attain_8_score").alias("mean_attain_8_score"),
        F.avg("progress_to_uni").alias("mean_progress_to_uni"),
        F.avg("imd_decile").alias("mean_imd_decile"),
    )


def schools_by_country_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published schools and pupils per country and deprivation decile."""
    pts = schools_point(spark, data_dir)
    return pts.groupBy("country", "imd_decile").agg(F.count(F.lit(1)).alias("schools"), F.sum("total_pupils").alias("pupils"))


def fsm_share_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of free-school-meal share over the published rows, ties together."""
    pts = published_points(spark, data_dir).select("urn", "country", "constituency_code", "fsm_share")
    return quantile_bin(pts, "fsm_share", "fsm_share_decile")



# DuckDB SQL for the reporting queries.

DECIMAL_SQL = r"regexp_full_match({x}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')"
PARSE_SQL = "CASE WHEN {x} IN ('NP', 'NEW', 'NE', 'SUPP', 'SP', '') THEN NULL WHEN " + DECIMAL_SQL + " THEN CAST(trim({x}) AS DOUBLE) END"
PARSE_PERCENT_SQL = PARSE_SQL.replace("{x}) THEN", "replace({x}, '%', '')) THEN").replace("trim({x})", "trim(replace({x}, '%', ''))").replace(
    DECIMAL_SQL, DECIMAL_SQL.replace("{x}", "replace({x}, '%', '')"))

CHECK_POSTCODE_BOUNDS_SQL = """
SELECT 'postcode_bounds' AS check_name,
       count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS violations,
       CASE WHEN count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) > 0
            THEN 'error' ELSE 'ok' END AS status
FROM postcodes
"""

CHECK_WALES_LSOA_COVERAGE_SQL = """
SELECT school_number, postcode FROM wales_schools
WHERE school_type = 'Secondary (ages 11-19)'
  AND (postcode IS NULL OR postcode NOT IN (SELECT pcds FROM wales_lookup WHERE lsoa_code IS NOT NULL))
"""

DEPRIVATION_REPEATED_ROWS_SQL = """
SELECT postcode, count(*) AS raw_rows,
       count(DISTINCT (postcode, lsoa_code, lad_code, lad_name, index_of_multiple_deprivation_rank,
                       index_of_multiple_deprivation_decile, idaci_rank, idaci_decile)) AS distinct_rows,
       count(DISTINCT (postcode, lsoa_code, lad_code, lad_name, index_of_multiple_deprivation_rank,
                       index_of_multiple_deprivation_decile, idaci_rank, idaci_decile)) > 1 AS conflicting
FROM eng_deprivation GROUP BY postcode HAVING count(*) > 1
"""

ENG_LOCAL_AUTHORITY_SUBTOTALS_SQL = """
SELECT 'ks4' AS source, pcon_name AS area_name, totpups AS total_pupils, ptfsm6cla1a AS fsm_share,
       NULL AS a_level_score, NULL AS progress_to_uni FROM eng_pupils WHERE urn IS NULL
UNION ALL
SELECT 'ks5', NULL, NULL, NULL, tallppegrd_alev_dis, all_he FROM eng_ks5 WHERE urn IS NULL
"""

PARTIAL_GRID_REFERENCES_SQL = """
SELECT 'England' AS source, urn, easting, northing FROM eng_schools WHERE (easting IS NULL) <> (northing IS NULL)
UNION ALL
SELECT 'Scotland', seed_code, grid_ref_easting, grid_ref_northing FROM scot_contact
WHERE (grid_ref_easting IS NULL) <> (grid_ref_northing IS NULL)
"""

MEASURE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN ('', 'NP', 'NEW', 'NE', 'SUPP', 'SP'{extra})
  AND NOT {DECIMAL_SQL.format(x=f"replace({c}, '%', '')" if pct else c)} GROUP BY {c}"""
    for t, c, pct, extra in (
        ("eng_pupils", "totpups", False, ""), ("eng_pupils", "att8scr_fsm6cla1a", False, ""),
        ("eng_pupils", "ptfsm6cla1a", True, ""), ("eng_ks5", "all_he", True, ""), ("eng_ks5", "all_appren", True, ""),
        ("scot_deprivation", "fsm_percentage", True, ", 'c'"),
    )
)

REGISTER_PHASE_COUNTS_SQL = """
SELECT establishment_type_group_name, phase_of_education_name, count(*) AS establishments,
       coalesce(establishment_type_group_name <> 'Independent schools' AND phase_of_education_name = 'Secondary', false) AS kept
FROM eng_schools GROUP BY ALL
"""

A_LEVEL_GRADE_RANKS_SQL = """
WITH g AS (
    SELECT CASE WHEN tallppegrd_alev_dis IN ('E-','E','E+','D-','D','D+','C-','C','C+','B-','B','B+','A-','A','A+')
                THEN tallppegrd_alev_dis END AS grade
    FROM eng_ks5 WHERE urn IS NOT NULL
)
SELECT grade,
       CAST(nullif(list_position(['E-','E','E+','D-','D','D+','C-','C','C+','B-','B','B+','A-','A','A+'], grade), 0) AS INTEGER) AS grade_rank,
       count(*) AS schools
FROM g GROUP BY grade
"""

ATTAINMENT_BY_IMD_DECILE_SQL = f"""
WITH e AS ({ENGLAND_SCHOOLS_SQL}),
t AS (SELECT imd_decile, {PARSE_PERCENT_SQL.format(x='fsm_share')} AS fsm, {PARSE_SQL.format(x='attain_8_score')} AS att8 FROM e)
SELECT imd_decile, count(*) AS schools, count(fsm) AS fsm_schools, count(att8) AS attain_schools,
       avg(fsm) AS mean_fsm_share, avg(att8) AS mean_attain_8_score
FROM t GROUP BY imd_decile
"""

PROGRESS_BY_INSTITUTION_TYPE_SQL = f"""
WITH e AS ({ENGLAND_SCHOOLS_SQL}),
t AS (SELECT institution_type, {PARSE_PERCENT_SQL.format(x='progress_to_uni')} AS uni,
             {PARSE_PERCENT_SQL.format(x='progress_to_appren')} AS appren FROM e)
SELECT institution_type, count(*) AS schools, count(uni) AS uni_schools, count(appren) AS appren_schools,
       avg(uni) AS mean_progress_to_uni, avg(appren) AS mean_progress_to_appren
FROM t GROUP BY institution_type
"""

SCHOOLS_WITHOUT_DEPRIVATION_SQL = """
SELECT urn, postcode,
       replace(upper(postcode), ' ', '') IN (SELECT replace(upper(postcode), ' ', '') FROM eng_deprivation) AS normalized_match
FROM eng_schools
WHERE establishment_type_group_name <> 'Independent schools' AND phase_of_education_name = 'Secondary'
  AND (postcode IS NULL OR postcode NOT IN (SELECT postcode FROM eng_deprivation))
"""

LOCAL_AUTHORITY_DEPRIVATION_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM eng_deprivation)
SELECT lad_code, min(lad_name) AS lad_name, count(DISTINCT postcode) AS postcodes, count(DISTINCT lsoa_code) AS small_areas,
       [count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 1), count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 2),
        count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 3), count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 4),
        count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 5), count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 6),
        count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 7), count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 8),
        count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 9), count(*) FILTER (WHERE index_of_multiple_deprivation_decile = 10)]
           AS decile_counts,
       count(*) FILTER (WHERE index_of_multiple_deprivation_decile IS NULL) AS null_deciles,
       avg(index_of_multiple_deprivation_decile) AS mean_imd_decile
FROM d GROUP BY lad_code
"""

CONSTITUENCY_NAME_MISMATCHES_SQL = """
SELECT p.urn, p.pcon_code, p.pcon_name AS given_name, b.PCON20NM AS master_name,
       coalesce(lower(trim(p.pcon_name)) = lower(trim(b.PCON20NM)), false) AS trivial
FROM eng_pupils p JOIN boundaries b ON b.PCON20CD = p.pcon_code
WHERE p.urn IS NOT NULL AND (p.pcon_name IS NULL OR p.pcon_name <> b.PCON20NM)
"""

ORPHAN_CONSTITUENCY_CODES_SQL = """
SELECT pcon_code, count(*) AS schools, list_sort(list_distinct(list(pcon_name) FILTER (WHERE pcon_name IS NOT NULL))) AS names
FROM eng_pupils
WHERE urn IS NOT NULL AND pcon_code IS NOT NULL AND pcon_code <> '' AND pcon_code NOT IN (SELECT PCON20CD FROM boundaries)
GROUP BY pcon_code
"""

SCOTLAND_FSM_BY_AUTHORITY_SQL = f"""
WITH s AS (
    SELECT local_authority, pupil_roll, fsm_percentage,
           CASE WHEN fsm_percentage NOT IN ('c', '') AND {DECIMAL_SQL.format(x='fsm_percentage')} THEN CAST(trim(fsm_percentage) AS DOUBLE) END AS share
    FROM scot_deprivation WHERE school_type = 'Secondary'
)
SELECT local_authority, count(*) AS schools, sum(pupil_roll) AS pupils, count(*) FILTER (WHERE fsm_percentage = 'c') AS suppressed,
       avg(share) AS mean_fsm_share,
       sum(share * pupil_roll) / sum(CASE WHEN share IS NOT NULL AND pupil_roll IS NOT NULL THEN pupil_roll END) AS weighted_fsm_share
FROM s GROUP BY local_authority
"""

SCOTLAND_ODD_DECILES_SQL = f"""
WITH m AS ({SCOT_MEDIAN_QUINTILE_SQL})
SELECT urn, imd_decile,
       CASE WHEN imd_decile IS NULL THEN 'null' WHEN imd_decile <> floor(imd_decile) THEN 'fraction' ELSE 'odd' END AS kind
FROM m WHERE imd_decile IS NULL OR imd_decile <> floor(imd_decile) OR CAST(imd_decile AS BIGINT) % 2 = 1
"""

SCOTLAND_QUINTILE_PUPILS_SQL = " UNION ALL ".join(
    f"""SELECT {k} AS quintile, CAST(sum(CASE WHEN simd_quintile_{k} = 'c' THEN 0 ELSE CAST(simd_quintile_{k} AS DOUBLE) END) AS BIGINT) AS pupils,
       count(*) FILTER (WHERE simd_quintile_{k} = 'c') AS suppressed FROM scot_deprivation WHERE school_type = 'Secondary'"""
    for k in range(1, 6)
)

WALES_DECILE_DISTRIBUTION_SQL = f"""
WITH w AS ({WALES_SCHOOLS_DEPRIVATION_SQL})
SELECT imd_decile, count(*) AS schools, sum(CAST(total_pupils AS DOUBLE)) AS pupils FROM w GROUP BY imd_decile
"""

SENTINEL_CODE_COUNTS_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL}),
long AS (
    SELECT country, v.variable, v.t FROM u, (VALUES
        ('total_pupils', u.total_pupils), ('fsm_share', u.fsm_share), ('attain_8_score', u.attain_8_score),
        ('a_level_score', u.a_level_score), ('progress_to_uni', u.progress_to_uni), ('progress_to_appren', u.progress_to_appren)
    ) v(variable, t)
)
SELECT country, variable,
       CASE WHEN t IS NULL OR t = 'NA' THEN 'NA' WHEN t = '' THEN 'blank' WHEN t IN ('NP', 'NEW', 'NE', 'SUPP', 'SP') THEN t
            ELSE 'value' END AS code,
       count(*) AS rows
FROM long GROUP BY ALL
"""

UNMATCHED_SCHOOL_POSTCODES_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL})
SELECT urn, country, postcode,
       CASE WHEN postcode IS NULL OR postcode = '' THEN 'no postcode'
            WHEN postcode NOT IN (SELECT postcode FROM postcodes) THEN 'not in file' ELSE 'no coordinates' END AS reason,
       coalesce(replace(upper(postcode), ' ', '') IN (SELECT replace(upper(postcode), ' ', '') FROM postcodes), false) AS normalized_match
FROM u WHERE pc_latitude IS NULL OR pc_longitude IS NULL
"""

# DuckDB SQL over a view ``published`` with the rows of the map table.

CONSTITUENCY_SCHOOL_COUNTS_SQL = """
SELECT b.PCON20CD AS constituency_code, count(*) FILTER (WHERE p.country = 'England') AS england,
       count(*) FILTER (WHERE p.country = 'Scotland') AS scotland, count(*) FILTER (WHERE p.country = 'Wales') AS wales,
       count(p.urn) AS total
FROM boundaries b LEFT JOIN published p ON p.constituency_code = b.PCON20CD GROUP BY ALL
"""

CONSTITUENCY_SCHOOL_PROFILE_SQL = """
SELECT constituency_code, count(*) AS schools, sum(total_pupils) AS total_pupils, avg(fsm_share) AS mean_fsm_share,
       avg(attain_8_score) AS mean_attain_8_score, avg(progress_to_uni) AS mean_progress_to_uni, avg(imd_decile) AS mean_imd_decile
FROM published GROUP BY ALL
"""

SCHOOLS_BY_COUNTRY_DECILE_SQL = """
SELECT country, imd_decile, count(*) AS schools, sum(total_pupils) AS pupils FROM published GROUP BY ALL
"""

CHECK_ORPHAN_CONSTITUENCY_CODES_SQL = """
SELECT urn, constituency_code, constituency_name FROM published
WHERE constituency_code <> '' AND constituency_code NOT IN (SELECT PCON20CD FROM boundaries)
"""
