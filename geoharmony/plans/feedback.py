"""Employer-engagement returns: per-pupil ratios, exact and approximate
deciles, quantile breaks, coverage against the school registers and
summaries of the returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.numeric import per_capita
from geoharmony.operators.joins import source_attribution
from geoharmony.operators.quality import check_coverage, enforce
from geoharmony.operators.stats import approx_quantile_bin, has_repeats, quantile_bin, type7_breaks, value_counts
from geoharmony.plans.config import SCOTLAND_TYPE, WALES_TYPE
from geoharmony.plans.inputs import is_state_secondary
from geoharmony.sources.tables import Tables

DEFAULT_YEAR = 2023


def feedback_per_pupil_ratios(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hours and employer contacts per pupil for each return of ``year``, repeats kept."""
    fb = Tables(spark, data_dir).feedback.where(F.col("year") == year)
    return fb.select(
        "urn",
        "total_pupils",
        per_capita("num_hours", "total_pupils").alias("num_hours_ps"),
        per_capita("num_employers_contacted", "total_pupils").alias("num_employers_contacted_ps"),
    )


def national_registers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """One-column frames of the school ids of each national register, by country."""
    t = Tables(spark, data_dir)
    return {
        "England": t.eng_schools.where(is_state_secondary()).select("urn"),
        "Scotland": t.scot_deprivation.where(F.col("school_type") == SCOTLAND_TYPE).select("seed_code"),
        "Wales": t.wales_schools.where(F.col("school_type") == WALES_TYPE).select("school_number"),
    }


def feedback_source_attribution(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each distinct feedback urn of ``year``, the registers that hold it (null if none)."""
    fb = Tables(spark, data_dir).feedback.where(F.col("year") == year).select("urn")
    return source_attribution(fb, "urn", national_registers(spark, data_dir))


def feedback_matches(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct feedback urns of ``year`` with a ``matched`` flag."""
    attributed = feedback_source_attribution(spark, data_dir, year)
    return attributed.groupBy("urn").agg(F.bool_or(F.col("source").isNotNull()).alias("matched"))


def check_feedback_coverage(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: distinct urns, unmatched urns and the status (ok, warning or error)."""
    m = feedback_matches(spark, data_dir, year)
    return m.agg(
        F.count(F.lit(1)).alias("distinct_urns"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    ).select(
        "distinct_urns",
        "unmatched",
        F.when(F.col("unmatched") == 0, F.lit("ok"))
        .when(F.col("unmatched") == F.col("distinct_urns"), F.lit("error"))
        .otherwise(F.lit("warning"))
        .alias("status"),
    )


def enforce_feedback_coverage(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> None:
    """Raise if no feedback urn matches a school, warn if only some do."""
    enforce(check_coverage(feedback_matches(spark, data_dir, year), "urn", "matched", "feedback", "feedback_coverage"))


def feedback_deciles(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, check: bool = True) -> DataFrame:
    """Exact deciles of hours and employer contacts per pupil for the returns of ``year``.

    Breaks are taken over all returns of the year, including urns that match
    no school. Fails on repeated breaks or fewer than two ratios.
    """
    if check:
        enforce_feedback_coverage(spark, data_dir, year)
    ratios = feedback_per_pupil_ratios(spark, data_dir, year)
    ranked = quantile_bin(ratios, "num_hours_ps", "contact_hours_ps_decile")
    ranked = quantile_bin(ranked, "num_employers_contacted_ps", "contact_employers_ps_decile")
    return ranked.select("urn", "total_pupils", "contact_hours_ps_decile", "contact_employers_ps_decile")


def approx_feedback_deciles(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of hours per pupil: one aggregate for the breaks, then a projection.

    Each decile is within one of the exact decile and equal ratios share a decile.
    """
    ratios = feedback_per_pupil_ratios(spark, data_dir, year)
    out = approx_quantile_bin(ratios, "num_hours_ps", "contact_hours_ps_decile", accuracy=accuracy)
    return out.select("urn", "contact_hours_ps_decile")


def feedback_quantile_breaks(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The eleven type-7 decile breaks of each per-pupil ratio, and whether two repeat."""
    ratios = feedback_per_pupil_ratios(spark, data_dir, year)
    rows = []
    for measure, column in (("hours_ps", "num_hours_ps"), ("employers_ps", "num_employers_contacted_ps")):
        values = value_counts(ratios, column)
        breaks = type7_breaks(values)
        rows.append((measure, values.n, breaks, has_repeats(breaks)))
    return spark.createDataFrame(rows, "measure string, n bigint, breaks array<double>, repeated boolean")


def feedback_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: returns, schools, hours, employer contacts, unusable pupil counts and repeats."""
    return year_summary(Tables(spark, data_dir).feedback)


def year_summary(fb: DataFrame) -> DataFrame:
    """Per-year summary of feedback returns, repeats counted as given."""
    whole_row = F.struct(*[F.col(c) for c in fb.columns])
    return fb.groupBy("year").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_distinct("urn").alias("schools"),
        F.sum("num_hours").alias("total_hours"),
        F.sum("num_employers_contacted").cast("long").alias("total_employers"),
        F.count_if(F.col("total_pupils").isNull() | (F.col("total_pupils") == 0)).alias("bad_pupils"),
        (F.count(F.lit(1)) - F.count_distinct(whole_row)).alias("repeated_rows"),
    )


def feedback_repeated_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(urn, year) pairs with two or more returns, and whether the returns are identical."""
    fb = Tables(spark, data_dir).feedback
    whole_row = F.struct(*[F.col(c) for c in fb.columns])
    out = fb.groupBy("urn", "year").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_distinct(whole_row).alias("distinct_returns"),
    )
    return out.where(F.col("returns") >= 2).withColumn("identical", F.col("distinct_returns") == 1)


# DuckDB SQL for the default collection year.

RATIO_SQL = """CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL
    WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den}
    WHEN {num} > 0 THEN CAST('inf' AS DOUBLE)
    WHEN {num} < 0 THEN CAST('-inf' AS DOUBLE) END"""

FEEDBACK_PER_PUPIL_RATIOS_SQL = f"""
SELECT urn, total_pupils,
       {RATIO_SQL.format(num='num_hours', den='total_pupils')} AS num_hours_ps,
       {RATIO_SQL.format(num='num_employers_contacted', den='total_pupils')} AS num_employers_contacted_ps
FROM feedback WHERE year = {DEFAULT_YEAR}
"""

# Decile from the rank: r values strictly below x among n non-null values.
DECILE_SQL = """CASE WHEN {x} IS NOT NULL THEN CAST(greatest(1,
    (10 * (rank() OVER (PARTITION BY {x} IS NULL ORDER BY {x}) - 1) + count({x}) OVER () - 2)
    // (count({x}) OVER () - 1)) AS INTEGER) END"""

FEEDBACK_DECILES_SQL = f"""
WITH r AS ({FEEDBACK_PER_PUPIL_RATIOS_SQL})
SELECT urn, total_pupils,
       {DECILE_SQL.format(x='num_hours_ps')} AS contact_hours_ps_decile,
       {DECILE_SQL.format(x='num_employers_contacted_ps')} AS contact_employers_ps_decile
FROM r
"""

FEEDBACK_QUANTILE_BREAKS_SQL = f"""
WITH r AS ({FEEDBACK_PER_PUPIL_RATIOS_SQL}),
long AS (
    SELECT 'hours_ps' AS measure, num_hours_ps AS x FROM r
    UNION ALL SELECT 'employers_ps', num_employers_contacted_ps FROM r
)
SELECT measure, count(x) AS n,
       CASE WHEN count(x) > 0 THEN quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) END AS breaks,
       CASE WHEN count(x) > 0 THEN len(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) < 11 ELSE false END AS repeated
FROM long GROUP BY measure
"""

REGISTER_KEYS_SQL = """
    SELECT urn AS key, 'England' AS source FROM eng_schools
        WHERE establishment_type_group_name <> 'Independent schools' AND phase_of_education_name = 'Secondary'
    UNION SELECT seed_code, 'Scotland' FROM scot_deprivation WHERE school_type = 'Secondary'
    UNION SELECT school_number, 'Wales' FROM wales_schools WHERE school_type = 'Secondary (ages 11-19)'
"""

FEEDBACK_SOURCE_ATTRIBUTION_SQL = f"""
WITH k AS (SELECT DISTINCT urn FROM feedback WHERE year = {DEFAULT_YEAR}), reg AS ({REGISTER_KEYS_SQL})
SELECT k.urn, reg.source FROM k LEFT JOIN reg ON reg.key = k.urn
"""

CHECK_FEEDBACK_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT urn FROM feedback WHERE year = {DEFAULT_YEAR}), reg AS ({REGISTER_KEYS_SQL}),
m AS (SELECT urn, urn IN (SELECT key FROM reg) AS matched FROM k)
SELECT count(*) AS distinct_urns, count(*) FILTER (WHERE NOT matched) AS unmatched,
       CASE WHEN count(*) FILTER (WHERE NOT matched) = 0 THEN 'ok'
            WHEN count(*) FILTER (WHERE NOT matched) = count(*) THEN 'error' ELSE 'warning' END AS status
FROM m
"""

FEEDBACK_YEAR_SUMMARY_SQL = """
SELECT year, count(*) AS returns, count(DISTINCT urn) AS schools, sum(num_hours) AS total_hours,
       CAST(sum(num_employers_contacted) AS BIGINT) AS total_employers,
       count(*) FILTER (WHERE total_pupils IS NULL OR total_pupils = 0) AS bad_pupils,
       count(*) - count(DISTINCT (urn, year, total_pupils, num_hours, num_employers_contacted)) AS repeated_rows
FROM feedback GROUP BY year
"""

FEEDBACK_REPEATED_RETURNS_SQL = """
SELECT urn, year, count(*) AS returns,
       count(DISTINCT (urn, year, total_pupils, num_hours, num_employers_contacted)) AS distinct_returns,
       count(DISTINCT (urn, year, total_pupils, num_hours, num_employers_contacted)) = 1 AS identical
FROM feedback GROUP BY urn, year HAVING count(*) >= 2
"""
