"""Column functions on small hand-made vectors, including odd values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoharmony.functions.codes import INSTITUTION_TYPES, flag_label, ordinal_encode, recode
from geoharmony.functions.numeric import fixed_width_bin, parse_number, parse_percent, per_capita
from geoharmony.functions.text import clean_names, explain_missing, html_escape, number_to_text
from geoharmony.sources.csv import scan_csv


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_names():
    assert clean_names(["School Type", "SchoolType", "Pupils (see notes)"]) == ["school_type", "school_type_2", "pupils_see_notes"]
    assert clean_names(["% FSM", "2019 Score", "URN"]) == ["percent_fsm", "x2019_score", "urn"]


def test_latin1_csv(spark, scratch_dir):
    path = f"{scratch_dir}/latin1.csv"
    with open(path, "wb") as fh:
        fh.write(b"School Name,Pupils\n" + bytes([0x63, 0x61, 0x66, 0xE9]) + b",NA\n")
    rows = scan_csv(spark, path, encoding="ISO-8859-1").collect()
    assert rows[0]["school_name"] == "café"
    assert rows[0]["pupils"] is None


def test_recode_passes_unknown_codes(spark):
    df = one_col(spark, ["CY", "ZZ", None], "c string")
    got = [r[0] for r in df.select(recode("c", INSTITUTION_TYPES)).collect()]
    assert got == ["Community School", "ZZ", None]


def test_flag_label_keeps_null(spark):
    df = one_col(spark, [1, 2, 0, None], "c int")
    assert [r[0] for r in df.select(flag_label("c")).collect()] == ["Yes", "No", "No", None]


def test_parse_number_and_percent(spark):
    df = one_col(spark, ["45%", "SUPP", "", "1,200", "12d", "1e3", " 7 ", None], "c string")
    pct = [r[0] for r in df.select(parse_percent("c")).collect()]
    num = [r[0] for r in df.select(parse_number("c")).collect()]
    assert pct == [45.0, None, None, None, None, 1000.0, 7.0, None]
    assert num == [None, None, None, None, None, 1000.0, 7.0, None]


def test_number_to_text(spark):
    df = one_col(spark, [4.0, 10000000.0, 12.5, None], "x double")
    assert [r[0] for r in df.select(number_to_text("x")).collect()] == ["4", "10000000", "12.5", None]


def test_per_capita_never_nan(spark):
    df = spark.createDataFrame([(10, 4), (1, 0), (0, 0), (1, None), (-3, 0)], "n int, d int")
    got = [r[0] for r in df.select(per_capita("n", "d")).collect()]
    assert got[0] == 2.5 and got[1] == math.inf and got[2] is None and got[3] is None and got[4] == -math.inf


def test_fixed_width_bin_is_unclamped(spark):
    df = one_col(spark, [0.0, 9.99, 10.0, 100.0, None], "x double")
    assert [r[0] for r in df.select(fixed_width_bin("x")).collect()] == [1, 1, 2, 11, None]


def test_ordinal_encode_grades(spark):
    df = one_col(spark, ["E-", "C", "A+", "A*", "SUPP", None], "g string")
    assert [r[0] for r in df.select(ordinal_encode("g")).collect()] == [1, 8, 15, None, None, None]


def test_explain_missing(spark):
    df = one_col(spark, [None, "", "NE", "12%", "NA", "SP"], "raw string")
    got = [tuple(r[0]) for r in df.select(explain_missing(F.col("raw"))).collect()]
    assert got == [
        ("NA", True, "#A9A9A9"),
        ("NA", True, "#A9A9A9"),
        ("NA (New school)", True, "#A9A9A9"),
        ("12%", False, "#000000"),
        ("NA", True, "#A9A9A9"),
        ("NA (Withheld for confidentiality)", True, "#A9A9A9"),
    ]


def test_html_escape(spark):
    df = one_col(spark, ["St Mary's & <All> \"Saints\""], "s string")
    assert df.select(html_escape("s")).first()[0] == "St Mary&#39;s &amp; &lt;All&gt; &quot;Saints&quot;"


def test_clean_names_of_results_files():
    heads = ["PTFSM6CLA1A", "ATT8SCR_FSM6CLA1A", "TALLPPEGRD_ALEV_DIS", "ALL_HE", "SchoolName", "LSOA code (2011)", "% FSM"]
    want = ["ptfsm6cla1a", "att8scr_fsm6cla1a", "tallppegrd_alev_dis", "all_he", "school_name", "lsoa_code_2011", "percent_fsm"]
    assert clean_names(heads) == want


def test_csv_fields_with_line_breaks(spark, scratch_dir):
    path = f"{scratch_dir}/breaks.csv"
    with open(path, "w") as fh:
        fh.write('School Name,Pupils\n"North\nSchool",10\n"South ""Hill""",20\n')
    got = [tuple(r) for r in scan_csv(spark, path, multi_line=True).collect()]
    assert got == [("North\nSchool", "10"), ('South "Hill"', "20")]
