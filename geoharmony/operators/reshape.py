"""Projection, padding, union and unpivot operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str | Column], keep_rest: bool = False) -> DataFrame:
    """Project ``new = old`` pairs in order; with ``keep_rest`` the other columns follow."""
    cols = [(F.col(old) if isinstance(old, str) else old).alias(new) for new, old in mapping.items()]
    if keep_rest:
        used = {old for old in mapping.values() if isinstance(old, str)}
        cols += [F.col(c) for c in df.columns if c not in used and c not in mapping]
    return df.select(*cols)


def drop_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def keep_prefix(df: DataFrame, prefix: str, also: Sequence[str] = ()) -> DataFrame:
    """Keep ``also`` and the columns whose names start with ``prefix``."""
    return df.select(*also, *[c for c in df.columns if c.startswith(prefix) and c not in also])


def pad_and_tag(df: DataFrame, types: Mapping[str, str], tags: Mapping[str, str] | None = None) -> DataFrame:
    """Add typed null columns the table lacks and constant tag columns."""
    add: dict[str, Column] = {name: F.lit(None).cast(t) for name, t in types.items() if name not in df.columns}
    for name, value in (tags or {}).items():
        add[name] = F.lit(value)
    return df.withColumns(add) if add else df


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column a frame lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unpivot_text(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str | tuple[str, Column]],
    variable: str = "variable",
    value: str = "value",
    ordinal: str | None = "ordinal",
) -> DataFrame:
    """Wide to long with every value as text; nulls are kept.

    ``values`` are column names or ``(name, text_column)`` pairs when the text
    form needs its own rendering. With ``ordinal`` the 1-based position of the
    variable in ``values`` is added.
    """
    pairs = [(v, F.col(v).cast("string")) if isinstance(v, str) else v for v in values]
    wide = df.select(*ids, *[expr.alias(name) for name, expr in pairs])
    long = wide.unpivot(list(ids), [name for name, _ in pairs], variable, value)
    if ordinal:
        names = F.array(*[F.lit(name) for name, _ in pairs])
        long = long.withColumn(ordinal, F.array_position(names, F.col(variable)).cast("int"))
    return long


def fence(df: DataFrame) -> DataFrame:
    """Pass every row through unchanged, behind a generator the optimizer does not see through.

    Filters written after a long chain of computed columns are otherwise
    pushed below it with every column replaced by its full formula, which
    can grow generated code past the JVM method limit. The fence keeps each
    formula evaluated once per row; it is a narrow operation with no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
