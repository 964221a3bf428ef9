"""Lookup joins.

All of these are left equi-joins on one key and let Spark pick the join
strategy: a lookup whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one is
shuffled on the key, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, right: DataFrame, left_key: str, right_key: str, null_safe: bool) -> Column:
    lk, rk = left[left_key], right[right_key]
    return lk.eqNullSafe(rk) if null_safe else lk == rk


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | tuple[str, str],
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Add a lookup's columns, keeping unmatched rows with nulls.

    ``on`` is a shared key name or a ``(left, right)`` pair. Null keys match
    each other when ``null_safe``. Clashing non-key columns get ``suffixes``.
    """
    left_key, right_key = (on, on) if isinstance(on, str) else on
    clash = (set(df.columns) & set(lookup.columns)) - {left_key, right_key}
    left = df.withColumnsRenamed({c: c + suffixes[0] for c in clash}) if clash else df
    right = lookup.withColumnsRenamed({c: c + suffixes[1] for c in clash}) if clash else lookup
    tmp_key = "__lookup_key"
    right = right.withColumnRenamed(right_key, tmp_key)
    joined = left.join(right, _key_condition(left, right, left_key, tmp_key, null_safe), "left")
    out = joined.drop(tmp_key)
    if left_key != right_key and right_key not in out.columns:
        out = out.withColumn(right_key, F.col(left_key))
    return out


def probe(lookup: DataFrame, keys: DataFrame, key: str, keys_column: str | None = None) -> DataFrame:
    """Rows of a large lookup whose ``key`` occurs among ``keys``.

    A left lookup only ever uses the lookup rows whose key the table asks
    for. Semi-joining the lookup with the distinct asked keys lets Spark
    broadcast the (small) key side when its runtime size allows, so a large
    lookup is filtered where it is read instead of being shuffled whole;
    later steps (deduplication, the lookup join itself) then see only the
    rows that matter. Null keys never match and are not asked for.
    """
    col = keys_column or key
    asked = keys.select(F.col(col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return lookup.join(asked, key, "left_semi")


def star_enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str | tuple[str, str]]], null_safe: bool = True) -> DataFrame:
    """Chain left lookups; keep same-key lookups adjacent so they share one shuffle."""
    return reduce(lambda acc, item: left_lookup(acc, item[0], item[1], null_safe), lookups, df)


def anti_lookup(df: DataFrame, lookup: DataFrame, on: str | tuple[str, str], value: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key finds no lookup row (with a non-null ``value`` if given).

    A null key never matches.
    """
    left_key, right_key = (on, on) if isinstance(on, str) else on
    right = lookup if value is None else lookup.where(F.col(value).isNotNull())
    right = right.select(F.col(right_key).alias("__anti_key")).where(F.col("__anti_key").isNotNull())
    return df.join(right, df[left_key] == right["__anti_key"], "left_anti")


def override_with(df: DataFrame, column: str, replacement: Column) -> DataFrame:
    """A non-null replacement wins over the current value."""
    return df.withColumn(column, F.coalesce(replacement, F.col(column)))


def canonical_name(
    df: DataFrame,
    master: DataFrame,
    code: str,
    name: str,
    master_code: str,
    master_name: str,
    out: str = "canonical_name",
) -> DataFrame:
    """The master table's name where the code matches exactly, else the given name."""
    m = master.select(F.col(master_code).alias("__mc"), F.col(master_name).alias("__mn"))
    joined = df.join(m, df[code] == m["__mc"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__mn"), F.col(name))).drop("__mc", "__mn")


def source_attribution(keys: DataFrame, key: str, registers: Mapping[str, DataFrame], source: str = "source") -> DataFrame:
    """For each distinct key, one row per register holding it; null source if none does.

    ``registers`` maps a source tag to a one-column frame of that register's keys.
    """
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [r.select(F.col(r.columns[0]).alias("__reg_key"), F.lit(tag).alias(source)).distinct() for tag, r in registers.items()],
    )
    distinct_keys = keys.select(key).distinct()
    joined = distinct_keys.join(tagged, distinct_keys[key] == tagged["__reg_key"], "left")
    return joined.select(key, source)
