"""Projection, lookup and point helpers on small hand-made tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoharmony.functions.codes import dictionary_lookup
from geoharmony.functions.text import coalesce_blank
from geoharmony.operators.geo import make_point
from geoharmony.operators.joins import anti_lookup, canonical_name, left_lookup, source_attribution
from geoharmony.operators.reshape import drop_prefix, fence, keep_prefix, pad_and_tag, select_rename, unpivot_text


def test_select_rename_and_prefixes(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3.0)], "urn bigint, name string, simd_1 double, simd_2 double")
    assert select_rename(df, {"id": "urn", "schname": "name"}).columns == ["id", "schname"]
    assert select_rename(df, {"id": "urn"}, keep_rest=True).columns == ["id", "name", "simd_1", "simd_2"]
    assert keep_prefix(df, "simd_", also=["urn"]).columns == ["urn", "simd_1", "simd_2"]
    assert drop_prefix(df, "simd_").columns == ["urn", "name"]


def test_pad_and_tag(spark):
    df = spark.createDataFrame([(1,)], "urn bigint")
    out = pad_and_tag(df, {"easting": "double", "urn": "string"}, {"country": "Wales"})
    assert out.dtypes == [("urn", "bigint"), ("easting", "double"), ("country", "string")]
    assert out.first()["easting"] is None


def test_left_lookup_null_keys_match_and_suffixes(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    got = sorted((r["k"] or 0, r["v_x"], r["v_y"]) for r in left_lookup(left, right, "k").collect())
    assert got == [(0, "y", "b"), (1, "x", "a"), (3, "z", None)]
    strict = sorted((r["k"] or 0, r["v_y"]) for r in left_lookup(left, right, "k", null_safe=False).collect())
    assert strict == [(0, None), (1, "a"), (3, None)]


def test_anti_lookup_ignores_null_values(spark):
    schools = spark.createDataFrame([("P1",), ("P2",), (None,)], "postcode string")
    lookup = spark.createDataFrame([("P1", "L1"), ("P2", None)], "postcode string, lsoa string")
    got = sorted(r["postcode"] or "" for r in anti_lookup(schools, lookup, "postcode", value="lsoa").collect())
    assert got == ["", "P2"]


def test_canonical_name_and_dictionary_lookup(spark):
    df = spark.createDataFrame([("E1", "old name"), ("E9", "kept"), (None, None)], "code string, name string")
    master = spark.createDataFrame([("E1", "Master One")], "code string, name string")
    got = sorted((r["code"] or "", r["canonical_name"] or "") for r in canonical_name(df, master, "code", "name", "code", "name").collect())
    assert got == [("", ""), ("E1", "Master One"), ("E9", "kept")]
    looked = [r[0] for r in df.select(dictionary_lookup("code", {"E1": "first"})).collect()]
    assert looked == ["first", None, None]


def test_coalesce_blank(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, "b"), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(coalesce_blank("x", "y")).collect()] == ["a", "b", "b", None]


def test_source_attribution_lists_every_register(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (5,)], "urn bigint")
    registers = {
        "England": spark.createDataFrame([(1,), (1,)], "urn bigint"),
        "Wales": spark.createDataFrame([(1,), (2,)], "school_number bigint"),
    }
    got = sorted((r["urn"], r["source"] or "") for r in source_attribution(keys, "urn", registers).collect())
    assert got == [(1, "England"), (1, "Wales"), (2, "Wales"), (5, "")]


def test_make_point_and_fence(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "e double, n double")
    pts = df.select(make_point("e", "n", 27700).alias("p"))
    assert [tuple(r["p"]) if r["p"] else None for r in pts.collect()] == [(1.0, 2.0, 27700), (None, 3.0, 27700)]
    fenced = fence(df.withColumn("s", F.col("e") + F.col("n"))).where(F.col("s") > 0)
    assert [tuple(r) for r in fenced.collect()] == [(1.0, 2.0, 3.0)]


def test_unpivot_text_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([(1, "a", None, 2.5)], "urn bigint, x string, y string, z double")
    rows = unpivot_text(df, ["urn"], ["x", "y", "z"]).orderBy("ordinal").collect()
    assert [(r["variable"], r["value"], r["ordinal"]) for r in rows] == [("x", "a", 1), ("y", None, 2), ("z", "2.5", 3)]


def test_reported_pupils_override_official_text(spark):
    from geoharmony.plans.unified import merge_feedback

    schools = spark.createDataFrame([(1, "SUPP"), (2, "800"), (3, "700")], "urn bigint, total_pupils string")
    deciles = spark.createDataFrame(
        [(1, 900, 3, 4), (2, None, 5, 6), (2, 850, 7, 8)],
        "urn bigint, total_pupils int, contact_hours_ps_decile int, contact_employers_ps_decile int",
    )
    got = sorted((r["urn"], r["total_pupils"], r["contact_hours_ps_decile"]) for r in merge_feedback(schools, deciles).collect())
    # A school with two returns appears twice; one with none keeps its text and null deciles.
    assert got == [(1, "900", 3), (2, "800", 5), (2, "850", 7), (3, "700", None)]


def test_assign_region_given_blank_and_unknown_codes(spark):
    from geoharmony.plans.points import assign_region, with_master_name

    names = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "code string, name string")
    rows = spark.createDataFrame(
        [(1, "B", "old beta", "A", "Alpha"), (2, "", "", "A", "Alpha"), (3, "Z", None, "A", "Alpha"), (4, None, "Given", "A", "Alpha")],
        "urn int, constituency_code string, constituency_name string, polygon_code string, polygon_name string",
    )
    got = {r["urn"]: (r["constituency_code"], r["constituency_name"], r["code_source"])
           for r in assign_region(with_master_name(rows, names)).collect()}
    assert got == {
        1: ("B", "Beta", "given"),
        2: ("A", "Alpha", "polygon"),
        3: ("Z", "Alpha", "given"),
        4: ("A", "Given", "polygon"),
    }


def test_probe_keeps_only_asked_keys(spark):
    from geoharmony.operators.joins import probe

    lookup = spark.createDataFrame([("P1", 1), ("P2", 2), ("P2", 3), ("P3", 4)], "postcode string, v int")
    keys = spark.createDataFrame([("P2",), ("P2",), (None,), ("P9",)], "pc string")
    got = sorted((r["postcode"], r["v"]) for r in probe(lookup, keys, "postcode", keys_column="pc").collect())
    # Repeated asked keys do not repeat lookup rows; a null key asks for nothing.
    assert got == [("P2", 2), ("P2", 3)]


def test_published_points_with_feedback_agree_with_the_plain_table(spark, tiny_dir):
    import warnings

    from geoharmony.plans.feedback import feedback_deciles
    from geoharmony.plans.labels import school_labels, school_labels_with_feedback
    from geoharmony.plans.points import schools_point, schools_point_with_feedback

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        plain = schools_point(spark, tiny_dir).collect()
        with_fb = schools_point_with_feedback(spark, tiny_dir).collect()
        deciles = feedback_deciles(spark, tiny_dir).collect()
        labels = {r["urn"]: r["html_label"] for r in school_labels(spark, tiny_dir).collect()}
        labels_fb = {r["urn"]: r["html_label"] for r in school_labels_with_feedback(spark, tiny_dir).collect()}
    key = lambda r: (r["urn"], r["country"], r["constituency_code"])
    assert {key(r) for r in with_fb} == {key(r) for r in plain}
    returns = {}
    for d in deciles:
        returns.setdefault(d["urn"], []).append((d["contact_hours_ps_decile"], d["contact_employers_ps_decile"]))
    for r in with_fb:
        pair = (r["contact_hours_ps_decile"], r["contact_employers_ps_decile"])
        assert pair in returns.get(r["urn"], [(None, None)])
    assert labels.keys() == labels_fb.keys()
    assert all("Employer hours per pupil decile" in v for v in labels_fb.values())
    assert not any("Employer hours per pupil decile" in v for v in labels.values())
