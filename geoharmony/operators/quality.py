"""Data-quality checks.

Each check returns a small report ``DataFrame`` so it can be inspected,
stored or compared; ``enforce`` turns a collected report into an exception
(status ``error``) or a warning (status ``warning``). Reports of several
checks can be unioned and collected in one Spark job.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.operators.stats import key_profile, key_profiles


class DataQualityError(ValueError):
    """Raised when a check reports an error."""


class DataQualityWarning(UserWarning):
    """Issued when a check reports a warning."""


def _problem(not_unique: Column, has_nulls: Column) -> Column:
    return (
        F.when(not_unique & has_nulls, F.lit("not unique and has nulls"))
        .when(not_unique, F.lit("not unique"))
        .when(has_nulls, F.lit("has nulls"))
    )


def check_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key health: rows, distinct keys (null is one value), null keys, status and problem.

    A missing key column gives an error row without touching the data. Two
    nulls count as a repeat.
    """
    spark = df.sparkSession
    if key not in df.columns:
        return spark.createDataFrame(
            [(table_name, None, None, None, "error", f"column {key} is absent")],
            "table_name string, rows bigint, distinct_keys bigint, null_keys bigint, status string, problem string",
        )
    prof = key_profile(df, key)
    not_unique = F.col("distinct_keys") < F.col("rows")
    has_nulls = F.col("null_keys") > 0
    problem = _problem(not_unique, has_nulls)
    return prof.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_keys",
        "null_keys",
        F.when(problem.isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        problem.alias("problem"),
    )


def check_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``check_key`` over several tables, as one report evaluated in one job.

    The present keys are profiled together by ``key_profiles``, one shuffle
    of the key columns for all tables; a table lacking its key column gets
    an error row without touching the data.
    """
    items = list(tables.items())
    if not items:
        raise ValueError("no tables to check")
    frames = [check_key(df, name, key) for name, (df, key) in items if key not in df.columns]
    present = {name: (df, key) for name, (df, key) in items if key in df.columns}
    if present:
        prof = key_profiles(present)
        problem = _problem(F.col("distinct_keys") < F.col("rows"), F.col("null_keys") > 0)
        frames.append(prof.select(
            "table_name", "rows", "distinct_keys", "null_keys",
            F.when(problem.isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
            problem.alias("problem"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _report(check_name: str, table_name: str, violations: Column, status: Column, message: Column) -> list[Column]:
    return [
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        status.alias("status"),
        violations.cast("long").alias("violations"),
        message.alias("message"),
    ]


def check_bounds(df: DataFrame, table_name: str, lat: str = "latitude", lon: str = "longitude", check_name: str = "postcode_bounds") -> DataFrame:
    """Error when a latitude is outside [-90, 90] or a longitude outside [-180, 180].

    The limits pass, and so does a null coordinate.
    """
    bad = F.count_if(~F.col(lat).between(-90, 90) | ~F.col(lon).between(-180, 180))
    out = df.agg(bad.alias("v"))
    status = F.when(F.col("v") > 0, F.lit("error")).otherwise(F.lit("ok"))
    msg = F.when(F.col("v") > 0, F.format_string("%d rows have coordinates out of range", F.col("v")))
    return out.select(*_report(check_name, table_name, F.col("v"), status, msg))


def check_empty(df: DataFrame, check_name: str, table_name: str, severity: str = "error", what: str = "rows") -> DataFrame:
    """``severity`` when ``df`` has any row; the violation count is its row count."""
    out = df.agg(F.count(F.lit(1)).alias("v"))
    status = F.when(F.col("v") > 0, F.lit(severity)).otherwise(F.lit("ok"))
    msg = F.when(F.col("v") > 0, F.format_string(f"%d {what}", F.col("v")))
    return out.select(*_report(check_name, table_name, F.col("v"), status, msg))


def check_coverage(matches: DataFrame, key: str, matched: str, table_name: str, check_name: str = "coverage") -> DataFrame:
    """Error when no key matches, warning when only some do; no keys passes.

    ``matches`` holds one row per distinct key with a boolean ``matched`` column.
    """
    out = matches.agg(F.count(F.lit(1)).alias("keys"), F.count_if(~F.col(matched)).alias("v"))
    status = (
        F.when(F.col("v") == 0, F.lit("ok"))
        .when(F.col("v") == F.col("keys"), F.lit("error"))
        .otherwise(F.lit("warning"))
    )
    msg = F.when(F.col("v") > 0, F.format_string("%d of %d keys match no table", F.col("v"), F.col("keys")))
    return out.select(*_report(check_name, table_name, F.col("v"), status, msg))


def enforce(reports: DataFrame | Iterable[DataFrame]) -> list:
    """Collect reports in one job; raise on ``error`` rows and warn on ``warning`` rows."""
    if not isinstance(reports, DataFrame):
        frames = list(reports)
        reports = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    rows = reports.collect()
    errors, warns = [], []
    for r in rows:
        d = r.asDict()
        label = d.get("check_name") or "check_key"
        text = f"{label} on {d.get('table_name')}: {d.get('message') or d.get('problem')}"
        if d.get("status") == "error":
            errors.append(text)
        elif d.get("status") == "warning":
            warns.append(text)
    for w in warns:
        warnings.warn(w, DataQualityWarning, stacklevel=2)
    if errors:
        raise DataQualityError("; ".join(errors))
    return rows
