"""Versioned output bundle: one Parquet table per member plus a JSON manifest."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class BundleExistsError(FileExistsError):
    """Raised when a bundle version is already published."""


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether the version folder ``root`` holds a finished member list, on any file system Spark reads."""
    listing = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_members/part-*")
    files = listing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(listing)
    return files is not None and len(files) > 0


def write_bundle(
    spark: SparkSession,
    out_root: str,
    version: str,
    tables: Mapping[str, DataFrame],
    manifest: Mapping[str, object],
) -> DataFrame:
    """Write ``tables`` and ``manifest`` under ``out_root/version`` and return the member list.

    Each attempt writes its members to a folder of its own inside the version
    folder. The member list comes last and makes the version published, so an
    attempt that failed midway doesn't block its version. A published version
    is never replaced: a new build needs a new version name. The returned
    frame is read back from the written bundle: member, kind, path, rows.
    """
    root = f"{out_root.rstrip('/')}/{version}"
    if is_published(spark, root):
        raise BundleExistsError(f"bundle version {version} already exists under {out_root}")
    attempt = f"{root}/{uuid.uuid4().hex}"
    members = []
    for name, df in tables.items():
        path = f"{attempt}/{name}"
        df.write.parquet(path)
        members.append((name, "table", path, spark.read.parquet(path).count()))
    doc = dict(manifest)
    doc["members"] = [{"member": m, "kind": k, "path": p, "rows": r} for m, k, p, r in members]
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "manifest string").coalesce(1).write.text(f"{attempt}/manifest")
    listing = spark.createDataFrame(
        [*members, ("manifest", "json", f"{attempt}/manifest", None)],
        "member string, kind string, path string, rows bigint",
    )
    # One file, so that the list is either complete or absent; a failed attempt may have left its empty folder.
    listing.coalesce(1).write.mode("append").parquet(f"{root}/_members")
    return spark.read.parquet(f"{root}/_members")


def read_manifest(spark: SparkSession, out_root: str, version: str) -> dict:
    """The manifest of a published bundle."""
    members = spark.read.parquet(f"{out_root.rstrip('/')}/{version}/_members")
    path = members.where("member = 'manifest'").first()["path"]
    return json.loads(spark.read.text(path).first()[0])
