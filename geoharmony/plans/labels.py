"""Map labels and the data dictionary.

Labels are rendered from the unified table's raw text, before typing, so
missing-value codes can be explained ("NA (Withheld for confidentiality)")
instead of silently shown as blanks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.functions.codes import SENTINEL_CODES
from geoharmony.functions.text import escape_attribute, explain_missing, html_escape, na_text, number_to_text
from geoharmony.operators.reshape import unpivot_text
from geoharmony.plans.feedback import DEFAULT_YEAR, feedback_deciles
from geoharmony.plans.national import PLAIN_NUMBER_SQL
from geoharmony.plans.unified import SCHOOLS_UNIFIED_SQL, merge_feedback, schools_unified

# Attribute lines of a label, in display order.
LABEL_VARIABLES: tuple[str, ...] = (
    "institution_type", "has_sixth_form", "postcode", "admission", "constituency_code", "constituency_name",
    "total_pupils", "fsm_share", "attain_8_score", "a_level_score", "progress_to_uni", "progress_to_appren",
    "imd_decile", "idaci_decile",
)
FEEDBACK_VARIABLES: tuple[str, ...] = ("contact_hours_ps_decile", "contact_employers_ps_decile")

# Data dictionary: variable -> (display name, description, notes).
DICTIONARY: dict[str, tuple[str, str, str]] = {
    "urn": ("URN", "Unique reference number of the school", "Seed code in Scotland, school number in Wales"),
    "schname": ("School name", "Full name of the school", ""),
    "institution_type": ("School type", "Kind of institution, from the post-16 destination file", "England only"),
    "has_sixth_form": ("Has sixth form", "Whether the school has a sixth form", "England only"),
    "postcode": ("Postcode", "Postcode of the school's address", ""),
    "admission": ("Admission", "Admissions policy of the school", "England only"),
    "constituency_code": ("Constituency code", "Code of the parliamentary constituency",
                          "Given for most English schools; otherwise taken from the boundary that contains the school"),
    "constituency_name": ("Constituency", "Name of the parliamentary constituency",
                          "The boundary file's name for the code when it has one"),
    "total_pupils": ("Total pupils", "Number of pupils on roll", ""),
    "fsm_share": ("% pupils eligible for free school meals", "Share of pupils known to be eligible for free school meals",
                  "Not published for Wales"),
    "attain_8_score": ("Attainment 8 of FSM pupils", "Average Attainment 8 score (out of 90) of pupils eligible for free school meals",
                       "England only"),
    "a_level_score": ("Average A-level grade", "Average grade of A-level entries", "England only"),
    "progress_to_uni": ("% progressing to university", "Share of students going on to higher education", "England only"),
    "progress_to_appren": ("% progressing to an apprenticeship", "Share of students going on to an apprenticeship", "England only"),
    "imd_decile": ("Deprivation decile", "Area deprivation decile of the school, 1 most deprived",
                   "England: decile of the postcode's small area. Scotland: twice the area-deprivation quintile of the "
                   "median pupil, so odd and half deciles occur. Wales: area score divided by ten, plus one."),
    "idaci_decile": ("Child income deprivation decile", "Income deprivation affecting children decile of the postcode's area",
                     "England only"),
    "contact_hours_ps_decile": ("Employer hours per pupil decile", "Decile of employer engagement hours per pupil",
                                "From the employer-engagement returns of the collection year"),
    "contact_employers_ps_decile": ("Employer contacts per pupil decile", "Decile of employers contacted per pupil",
                                    "From the employer-engagement returns of the collection year"),
}

_NUMBER_VARIABLES = ("imd_decile",)


def label_variables(show_feedback: bool = False) -> tuple[str, ...]:
    """Attribute variables of a label, with the engagement deciles when feedback is shown."""
    return LABEL_VARIABLES + (FEEDBACK_VARIABLES if show_feedback else ())


def raw_text(name: str) -> Column:
    """The raw label text of a variable; numbers print without exponent or trailing ``.0``."""
    if name in _NUMBER_VARIABLES:
        return number_to_text(name)
    return F.col(name).cast("string")


def label_source(spark: SparkSession, data_dir: str, show_feedback: bool = False, year: int = DEFAULT_YEAR) -> DataFrame:
    """The unified table, with the engagement deciles merged in when asked."""
    unified = schools_unified(spark, data_dir)
    if show_feedback:
        unified = merge_feedback(unified, feedback_deciles(spark, data_dir, year))
    return unified


def label_values(schools: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Long form: one row per school and variable with display text, missing flag and colour."""
    long = unpivot_text(schools, ["urn", "country"], [(v, raw_text(v)) for v in variables], "variable", "raw")
    shown = explain_missing(F.col("raw"))
    return long.select("urn", "country", "ordinal", "variable", shown["value"].alias("value"),
                       shown["is_na"].alias("is_na"), shown["colour"].alias("colour"))


def school_label_values(spark: SparkSession, data_dir: str, show_feedback: bool = False, year: int = DEFAULT_YEAR) -> DataFrame:
    """Label attributes in long form, from the unified table's raw values."""
    return label_values(label_source(spark, data_dir, show_feedback, year), label_variables(show_feedback))


def _escape(c: Column, escape_html: bool) -> Column:
    return html_escape(c) if escape_html else c


def label_heading(escape_html: bool = True) -> Column:
    """The school's name and id."""
    return F.concat(F.lit("<h3>"), _escape(na_text("schname"), escape_html), F.lit(" <small>URN "), na_text("urn"), F.lit("</small></h3>"))


def label_list(variables: Sequence[str], escape_html: bool = True) -> Column:
    """The measures of one school row as a description list; a name's explanation shows on hover."""
    entries = []
    for variable in variables:
        display, description, _ = DICTIONARY[variable]
        shown = explain_missing(raw_text(variable))
        hover = _escape(F.lit(description), True) if escape_html else escape_attribute(F.lit(description))
        entries += [F.lit("<dt title='"), hover, F.lit("'>"), _escape(F.lit(display), escape_html), F.lit("</dt><dd style='color:")]
        entries += [shown["colour"], F.lit("'>"), _escape(shown["value"], escape_html), F.lit("</dd>")]
    return F.concat(F.lit("<dl>"), *entries, F.lit("</dl>"))


def render_labels(schools: DataFrame, variables: Sequence[str], escape_html: bool = True) -> DataFrame:
    """One HTML label per urn: each different heading once, then one list per school row.

    Several rows share a urn where two countries use the same id, or where a
    school sent several engagement returns. The group per urn holds only those
    few rows, in a stable order.
    """
    part = F.struct("country", label_heading(escape_html).alias("heading"), label_list(variables, escape_html).alias("list"))
    merged = schools.select("urn", part.alias("part")).groupBy("urn").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return merged.select("urn", F.array_join(F.concat(F.array_distinct("parts.heading"), F.col("parts.list")), "").alias("html_label"))


def school_labels(
    spark: SparkSession,
    data_dir: str,
    show_feedback: bool = False,
    year: int = DEFAULT_YEAR,
    escape_html: bool = True,
) -> DataFrame:
    """One HTML map label per school id, explaining missing values."""
    return render_labels(label_source(spark, data_dir, show_feedback, year), label_variables(show_feedback), escape_html)


def school_labels_with_feedback(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Map labels with the feedback option on: two more lines for the engagement deciles."""
    return school_labels(spark, data_dir, show_feedback=True, year=year)


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(["", "NA", *SENTINEL_CODES])


def dictionary_frame(spark: SparkSession, variables: Sequence[str]) -> DataFrame:
    """The dictionary entries of ``variables`` with their display order."""
    rows = [(i + 1, v, *DICTIONARY[v]) for i, v in enumerate(variables)]
    return spark.createDataFrame(rows, "ordinal int, variable string, display_name string, description string, notes string")


def variable_info(
    spark: SparkSession,
    data_dir: str,
    show_feedback: bool = False,
    year: int = DEFAULT_YEAR,
    schools: DataFrame | None = None,
) -> DataFrame:
    """The data dictionary, with how often each variable is filled and in which countries.

    Coverage comes from one aggregate over the unified table grouped by
    country, so it follows the data rather than the hand-written notes.
    ``schools`` may pass an already built unified table.
    """
    variables = ("urn", "schname", *label_variables(show_feedback))
    if schools is None:
        schools = label_source(spark, data_dir, show_feedback, year)
    per_country = schools.groupBy("country").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~_missing(raw_text(v))).alias(v) for v in variables],
    )
    long = per_country.unpivot(["country", "__rows"], list(variables), "variable", "filled")
    stats = long.groupBy("variable").agg(
        F.sum("__rows").alias("rows"),
        F.sum("filled").alias("filled_rows"),
        F.sort_array(F.collect_list(F.when(F.col("filled") > 0, F.col("country")))).alias("countries"),
    )
    out = dictionary_frame(spark, variables).join(stats, "variable", "left")
    return out.select("variable", "display_name", "description", "notes", "rows", "filled_rows", "countries", "ordinal")


# DuckDB SQL for the long form of the label attributes.

SCHOOL_LABEL_VALUES_SQL = f"""
WITH u AS ({SCHOOLS_UNIFIED_SQL}),
long AS (
    SELECT urn, country, v.ordinal, v.variable, v.raw FROM u, (VALUES
        (1, 'institution_type', u.institution_type), (2, 'has_sixth_form', u.has_sixth_form),
        (3, 'postcode', u.postcode), (4, 'admission', u.admission),
        (5, 'constituency_code', u.constituency_code), (6, 'constituency_name', u.constituency_name),
        (7, 'total_pupils', u.total_pupils), (8, 'fsm_share', u.fsm_share), (9, 'attain_8_score', u.attain_8_score),
        (10, 'a_level_score', u.a_level_score), (11, 'progress_to_uni', u.progress_to_uni),
        (12, 'progress_to_appren', u.progress_to_appren),
        (13, 'imd_decile', {PLAIN_NUMBER_SQL.format(x='u.imd_decile')}),
        (14, 'idaci_decile', CAST(u.idaci_decile AS VARCHAR))
    ) v(ordinal, variable, raw)
)
SELECT urn, country, CAST(ordinal AS INTEGER) AS ordinal, variable,
       CASE WHEN raw IS NULL OR raw = '' THEN 'NA'
            WHEN raw = 'NP' THEN 'NA (Not Provided)'
            WHEN raw IN ('NEW', 'NE') THEN 'NA (New school)'
            WHEN raw IN ('SUPP', 'SP') THEN 'NA (Withheld for confidentiality)'
            ELSE raw END AS value,
       coalesce(raw IN ('', 'NA', 'NP', 'NEW', 'NE', 'SUPP', 'SP'), true) AS is_na,
       CASE WHEN coalesce(raw IN ('', 'NA', 'NP', 'NEW', 'NE', 'SUPP', 'SP'), true) THEN '#A9A9A9' ELSE '#000000' END AS colour
FROM long
"""
