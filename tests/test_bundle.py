"""Publishing the versioned bundle: members read back unchanged, versions are never replaced."""

from __future__ import annotations

import os
import warnings

import pytest

from geoharmony.plans.bundle import publish_bundle
from geoharmony.plans.config import RunConfig
from geoharmony.plans.points import schools_point
from geoharmony.sources.bundle import BundleExistsError, read_manifest, write_bundle


def test_bundle_round_trip_and_no_replacement(spark, tiny_dir, scratch_dir):
    out_root = os.path.join(scratch_dir, "bundles")
    config = RunConfig(version="v-test")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        members = {r["member"]: r for r in publish_bundle(spark, tiny_dir, out_root, config).collect()}
        direct = schools_point(spark, tiny_dir)
    assert set(members) == {"schools_point", "labels", "variable_info", "dictionaries", "manifest"}
    published = spark.read.parquet(members["schools_point"]["path"])
    assert published.count() == members["schools_point"]["rows"]
    cols = direct.columns
    assert published.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(published.select(*cols)).count() == 0
    labels = spark.read.parquet(members["labels"]["path"])
    assert labels.count() == labels.select("urn").distinct().count()
    manifest = read_manifest(spark, out_root, "v-test")
    assert manifest["show_feedback"] is False and manifest["attribution"] == config.attribution
    assert [m["member"] for m in manifest["members"]] == ["schools_point", "labels", "variable_info", "dictionaries"]
    with pytest.raises(BundleExistsError):
        publish_bundle(spark, tiny_dir, out_root, config)


def test_a_failed_attempt_does_not_block_its_version(spark, scratch_dir):
    out_root = os.path.join(scratch_dir, "repeated")
    good, broken = spark.range(3), spark.range(3).selectExpr("raise_error('broken') AS id")
    with pytest.raises(Exception, match="broken"):
        write_bundle(spark, out_root, "v1", {"first": good, "second": broken}, {})
    members = write_bundle(spark, out_root, "v1", {"first": good, "second": good}, {"note": "x"})
    assert {row["member"]: row["rows"] for row in members.collect()} == {"first": 3, "second": 3, "manifest": None}
    assert read_manifest(spark, out_root, "v1")["note"] == "x"
    with pytest.raises(BundleExistsError):
        write_bundle(spark, out_root, "v1", {"first": good}, {})
