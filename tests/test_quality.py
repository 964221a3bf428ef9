"""Quality checks on small inputs with keys, nulls and coverage gaps."""

from __future__ import annotations

import pytest

from geoharmony.operators.quality import DataQualityError, DataQualityWarning, check_bounds, check_coverage, check_key, enforce


@pytest.mark.parametrize(
    "keys, status, problem",
    [([1, 2], "ok", None), ([1, 1], "error", "not unique"), ([1, None], "error", "has nulls"),
     ([None, None], "error", "not unique and has nulls")],
)
def test_check_key(spark, keys, status, problem):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    r = check_key(df, "t", "k").first()
    assert (r["status"], r["problem"]) == (status, problem)


def test_check_key_absent_column(spark):
    df = spark.createDataFrame([(1,)], "k int")
    assert check_key(df, "t", "urn").first()["status"] == "error"


@pytest.mark.parametrize("lat, status", [(90.0, "ok"), (100.0, "error"), (None, "ok")])
def test_check_bounds(spark, lat, status):
    df = spark.createDataFrame([(lat, 0.0)], "latitude double, longitude double")
    assert check_bounds(df, "postcodes").first()["status"] == status


@pytest.mark.parametrize(
    "matched, status",
    [([True, True], "ok"), ([True, False], "warning"), ([False, False], "error"), ([], "ok")],
)
def test_check_coverage(spark, matched, status):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(matched)], "urn int, matched boolean")
    assert check_coverage(df, "urn", "matched", "feedback").first()["status"] == status


def test_enforce_raises_and_warns(spark):
    bad = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(DataQualityError):
        enforce(check_key(bad, "t", "k"))
    partial = spark.createDataFrame([(1, True), (2, False)], "urn int, matched boolean")
    with pytest.warns(DataQualityWarning):
        enforce(check_coverage(partial, "urn", "matched", "feedback"))
