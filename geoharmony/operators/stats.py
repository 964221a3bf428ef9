"""Aggregates: key profiles, medians of grouped counts, exact ranks, exact and
approximate quantiles.

Exact quantiles are found without a global sort or a single-partition window:
values are first counted per distinct value (map-side combined, so a value
that holds a third of all rows becomes one row). The value ranges around the
wanted positions are then narrowed by counting, until a bounded number of
distinct values is left in them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.session import materialize

# Distinct values that a search for order statistics may fetch, and ranges it tries per pass.
MOST_COLLECTED = 10_000
RANGES_PER_PASS = 256


class RepeatedBreaksError(ValueError):
    """Raised when quantile breaks repeat, so bins would be ambiguous."""


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct keys (null counted as one value), null keys, any-null, all-null."""
    k = F.col(key)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(k)).alias("distinct_keys"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.coalesce(F.bool_or(k.isNull()), F.lit(False)).alias("any_null"),
        F.coalesce(F.bool_and(k.isNull()), F.lit(False)).alias("all_null"),
    )


def key_profiles(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``key_profile`` of several tables in one aggregation: one row per table, keyed by ``table_name``.

    The keys of all tables are tagged with their table name and counted per
    (table, key), so the profile costs one shuffle of the key columns however
    many tables it covers. Counting is map-side combined: a key that holds a
    large share of a table's rows reaches the shuffle as one row per task.
    Keys are compared as text, which keeps integer and text keys exact. A
    table with no rows gets a row of zeros.
    """
    items = list(tables.items())
    if not items:
        raise ValueError("no tables to profile")
    spark = items[0][1][0].sparkSession
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("__key")) for name, (df, key) in items],
    )
    per_key = tagged.groupBy("table_name", "__key").agg(F.count(F.lit(1)).alias("__n"))
    null_rows = F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0))
    per_table = per_key.groupBy("table_name").agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        null_rows.alias("null_keys"),
    )
    names = spark.createDataFrame([(name,) for name, _ in items], "table_name string")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_keys"), F.lit(0)).cast("long")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        rows.alias("rows"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        nulls.alias("null_keys"),
        (nulls > 0).alias("any_null"),
        ((nulls == rows) & (rows > 0)).alias("all_null"),
    )


def median_of_counts(counts: Sequence[Column], levels: Sequence[float] | None = None) -> Column:
    """Median of the multiset holding ``levels[k]`` ``counts[k]`` times.

    An even total averages the two middle elements; an all-zero row gives
    null. Evaluated row by row from running sums, so it needs no shuffle and
    never expands the multiset.
    """
    levels = list(levels) if levels is not None else list(range(1, len(counts) + 1))
    total = sum(counts[1:], counts[0])
    cums: list[Column] = []
    run = counts[0]
    for c in counts[1:]:
        cums.append(run)
        run = run + c

    def element(pos: Column) -> Column:
        # Level of the element at 1-based position ``pos`` in ascending order.
        out = F.lit(float(levels[0]))
        for i, cum in enumerate(cums):
            out = F.when(cum < pos, F.lit(float(levels[i + 1]))).otherwise(out)
        return out

    lower = element(F.floor((total + 1) / 2))
    upper = element(F.floor(total / 2) + 1)
    return F.when(total > 0, (lower + upper) / 2.0)


@dataclass(frozen=True)
class ValueCounts:
    """Distinct non-null values (``value``) with their counts (``cnt``), numbering ``distinct``, of ``n`` values in all."""

    counts: DataFrame
    n: int
    distinct: int
    collected: int = MOST_COLLECTED

    def order_statistics(self, positions: Sequence[int]) -> dict[int, float]:
        """Values at 0-based positions of the ascending sorted multiset.

        Each pass cuts the value ranges that hold a wanted position into
        narrower ones and counts what is in them. Once no more than
        ``collected`` distinct values are left in those ranges, only these are
        fetched and sorted.
        """
        wanted = sorted({int(p) for p in positions if 0 <= p < self.n})
        ranges, inside, found = [(float("-inf"), float("inf"), 0)], self.distinct, {}
        while wanted:
            value = F.col("value")
            within = [(value >= low) & ((value < high) | F.lit(math.isinf(high))) for low, high, _ in ranges]
            held = self.counts.where(reduce(lambda x, y: x | y, within))
            if inside <= max(self.collected, 2 * len(ranges)):
                rows = sorted((row["value"], row["cnt"]) for row in held.collect())
                for low, high, below in ranges:
                    for x, count in rows:
                        if low <= x < high or x == high == float("inf"):
                            found |= {p: x for p in wanted if below <= p < below + count}
                            below += count
                return found
            bounds = held.approxQuantile("value", [i / RANGES_PER_PASS for i in range(RANGES_PER_PASS + 1)], 0.5 / RANGES_PER_PASS)
            edges = sorted({x for x in bounds if math.isfinite(x)} | {x for low, high, _ in ranges for x in (low, high)} | {float("-inf"), float("inf")})
            placed = Bucketizer(splits=edges, inputCol="value", outputCol="bucket").transform(held)
            totals = {int(r["bucket"]): (r["n"], r["values"]) for r in placed.groupBy("bucket").agg(F.sum("cnt").alias("n"), F.count("*").alias("values")).collect()}
            narrower, inside = [], 0
            for low, high, below in ranges:
                for place, (start, end) in enumerate(zip(edges, edges[1:])):
                    n, values = totals.get(place, (0, 0)) if low <= start < high else (0, 0)
                    if any(below <= p < below + n for p in wanted):
                        narrower.append((start, end, below))
                        inside += values
                    below += n
            ranges = narrower
        return found


def value_counts(df: DataFrame, column: str | Column, collected: int = MOST_COLLECTED) -> ValueCounts:
    """Count the distinct non-null values of ``column``.

    They are read by every pass of ``order_statistics`` and so written once.
    """
    value = F.col(column) if isinstance(column, str) else column
    counts = materialize(df.select(value.cast("double").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("cnt")))
    total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    return ValueCounts(counts, total["n"], total["distinct"], collected)


def type7_breaks(values: ValueCounts, steps: int = 10) -> list[float] | None:
    """The ``steps + 1`` linearly interpolated (type 7) quantiles at 0, 1/steps, ..., 1.

    Position ``p (n - 1)`` is evaluated in exact integer arithmetic. Null when
    there are no values.
    """
    n = values.n
    if n == 0:
        return None
    plan = []
    for k in range(steps + 1):
        t = k * (n - 1)
        lo, rem = divmod(t, steps)
        hi = lo + (1 if rem else 0)
        plan.append((lo, hi, rem / steps))
    stats = values.order_statistics([p for lo, hi, _ in plan for p in (lo, hi)])
    breaks = []
    for lo, hi, h in plan:
        a, b = stats[lo], stats[hi]
        if h == 0 or a == b:
            breaks.append(a)
        elif math.isinf(a) or math.isinf(b):
            breaks.append((1 - h) * a + h * b)
        else:
            breaks.append(a + h * (b - a))
    return breaks


def has_repeats(breaks: Sequence[float] | None) -> bool:
    """True if two adjacent breaks are equal."""
    return bool(breaks) and any(a == b for a, b in zip(breaks, breaks[1:]))


def step_positions(n: int, bins: int) -> list[int]:
    """0-based positions of the order statistics above which the bin of ``n`` values steps up; negative where all are above."""
    return [-((n - 2 - d * (n - 1)) // bins) - 1 for d in range(2, bins + 1)]


def bin_thresholds(values: ValueCounts, bins: int = 10) -> list[float | None]:
    """Values above which the bin of ``quantile_bin`` steps up, for bins 2..``bins``.

    With ``n`` values, the bin ``max(1, (bins r + n - 2) div (n - 1))`` is at
    least ``d`` exactly when ``r >= r_d = ceil((d (n - 1) - n + 2) / bins)``,
    that is when the value is greater than the order statistic at 0-based
    position ``r_d - 1``. None marks a step every value takes (``r_d <= 0``).
    Needs ``n >= 2``.
    """
    positions = step_positions(values.n, bins)
    stats = values.order_statistics([p for p in positions if p >= 0])
    return [stats[p] if p >= 0 else None for p in positions]


def quantile_bin(
    df: DataFrame,
    column: str,
    out: str,
    bins: int = 10,
    allow_repeated: bool = False,
    collected: int = MOST_COLLECTED,
) -> DataFrame:
    """Assign ``1..bins`` from the column's own type-7 quantile breaks.

    Bins are right-closed, the minimum is in bin 1, ties share a bin and null
    stays null. The bin of ``x`` is ``max(1, (bins r + n - 2) div (n - 1))``
    with ``r`` values strictly below ``x``, which equals binning on the exact
    breaks without floating-point error. That bin only steps up at ``bins - 1``
    order statistics, so once they are known the bin is a projection of each
    row: the rows are not joined or shuffled, and a value shared by a large
    share of the rows costs nothing extra. Raises ``RepeatedBreaksError`` when
    two breaks are equal or there are fewer than two values, unless
    ``allow_repeated``.
    """
    values = value_counts(df, column, collected)
    n = values.n
    if not allow_repeated:
        if n < 2:
            raise RepeatedBreaksError(f"{column}: {n} non-null values, at least 2 are needed for {bins} bins")
        breaks = type7_breaks(values, bins)
        if has_repeats(breaks):
            raise RepeatedBreaksError(f"{column}: quantile breaks repeat: {breaks}")
    x = F.col(column)
    if n < 2:
        return df.withColumn(out, F.when(x.isNotNull(), F.lit(1)).cast("int") if n == 1 else F.lit(None).cast("int"))
    steps = [F.lit(1) if t is None else F.when(x > F.lit(float(t)), 1).otherwise(0) for t in bin_thresholds(values, bins)]
    return df.withColumn(out, F.when(x.isNotNull(), sum(steps, F.lit(1))).cast("int"))


def approx_thresholds(df: DataFrame, column: str, bins: int = 10, accuracy: int = 10000) -> list[float | None]:
    """Approximate values of the order statistics that ``bin_thresholds`` finds exactly; empty without values."""
    n = df.select(F.count(column)).first()[0]
    if n == 0:
        return []
    positions = step_positions(n, bins) if n > 1 else [0] * (bins - 1)
    shares = [(max(position, 0) + 0.5) / n for position in positions]
    values = df.agg(F.percentile_approx(F.col(column), shares, accuracy)).first()[0]
    return [value if position >= 0 else None for value, position in zip(values, positions)]


def approx_quantile_bin(df: DataFrame, column: str, out: str, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """Bin ``1..bins`` against approximate breaks: a projection, no shuffle of the rows.

    The breaks lie at the positions where ``quantile_bin`` steps up, so with
    a rank error under half a bin width the result differs from
    ``quantile_bin`` by at most one, and equal values always share a bin.
    """
    breaks = approx_thresholds(df, column, bins, accuracy)
    x = F.col(column)
    if not breaks:
        return df.withColumn(out, F.lit(None).cast("int"))
    above = sum((F.lit(1) if b is None else F.when(x > F.lit(float(b)), 1).otherwise(0) for b in breaks), F.lit(0))
    return df.withColumn(out, F.when(x.isNotNull(), (F.lit(1) + above).cast("int")))


def linear_fit(df: DataFrame, target: str, predictors: Sequence[str]) -> Column:
    """The value that the linear model with the least squared error over ``df`` gives each row for ``target``.

    Two aggregations find the means and the products of the deviations from
    them; only these few sums reach the driver. Constant or dependent
    predictors are allowed. None of the columns holds nulls.
    """
    names = [*predictors, target]
    means = df.agg(*(F.avg(name) for name in names)).first()
    if means[0] is None:
        return F.lit(None).cast("double")
    deviation = [F.col(name).cast("double") - F.lit(mean) for name, mean in zip(names, means)]
    products = df.agg(*(F.sum(x * y) for x in deviation for y in deviation)).first()
    matrix = np.array(products, dtype=float).reshape(len(names), len(names))
    scale = np.sqrt(np.diag(matrix))[:-1]
    scale[scale == 0] = 1
    slopes = np.linalg.lstsq(matrix[:-1, :-1] / np.outer(scale, scale), matrix[:-1, -1] / scale, rcond=1e-10)[0] / scale
    return sum((F.lit(float(slope)) * x for slope, x in zip(slopes, deviation)), F.lit(float(means[-1])))
