"""Physical plans stay distributed and JVM-side: no nested-loop or cartesian joins, no Python
outside the file scans, no single-partition windows, and bounded plans after reprojection."""

from __future__ import annotations

import re
import warnings

from pyspark.sql import functions as F

from geoharmony.operators.geo import bng_to_wgs84
from geoharmony.plans.feedback import feedback_deciles
from geoharmony.plans.points import schools_point
from geoharmony.plans.reports import local_authority_deprivation_profile, schools_without_deprivation

FORBIDDEN = ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_points_plan_is_equi_joins_without_python(spark, tiny_dir):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        plan = executed(schools_point(spark, tiny_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_exact_deciles_have_no_window_over_rows(spark, tiny_dir):
    plan = executed(feedback_deciles(spark, tiny_dir))
    assert "Window" not in plan and "SinglePartition" not in plan
    assert "Exchange" not in plan


def test_large_files_are_probed_not_shuffled_whole(spark, small_dir):
    plan = executed(schools_without_deprivation(spark, small_dir))
    assert "LeftSemi" in plan
    for word in FORBIDDEN:
        assert word not in plan, word


def test_deprivation_profile_sorts_no_postcodes(spark, scratch_dir):
    columns = "postcode string, lsoa_code string, lad_code string, lad_name string, index_of_multiple_deprivation_rank int, index_of_multiple_deprivation_decile int, idaci_rank int, idaci_decile int"
    rows = [("A1", "S1", "L1", "Elm", 1, 1, 1, 1)] * 2 + [
        ("A1", "S1", "L1", "Elm", 2, 1, 1, 1),
        ("A2", "S1", "L1", "Ash", 3, 10, 1, 1),
        (None, "S2", "L1", None, 4, None, 1, 1),
        ("A1", None, "L2", None, 5, None, 1, 1),
    ]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/profile/eng_deprivation.parquet")
    profile = local_authority_deprivation_profile(spark, f"{scratch_dir}/profile")
    assert sorted(map(tuple, profile.collect())) == [
        ("L1", "Ash", 2, 2, [2, 0, 0, 0, 0, 0, 0, 0, 0, 1], 1, 4.0),
        ("L2", None, 1, 0, [0] * 10, 1, None),
    ]
    sorted_by = re.findall(r"Sort \[([^\]]*)\]", executed(profile))
    assert all(re.fullmatch(r"lad_code#\w+ ASC NULLS FIRST", keys) for keys in sorted_by), sorted_by


def test_reprojection_then_filter_keeps_a_bounded_plan(spark):
    df = spark.range(100).select((F.col("id") * 1000.0 + 400000.0).alias("e"), (F.col("id") * 1000.0 + 300000.0).alias("n"))
    out = bng_to_wgs84(df, "e", "n").where((F.col("latitude") > 50) & (F.col("longitude") < 2))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SIN(") < 40
    assert out.count() == 100
