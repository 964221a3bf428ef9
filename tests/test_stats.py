"""Exact ranks, quantiles, bins and medians against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoharmony.functions.numeric import impute_suppressed
from geoharmony.operators.stats import (
    RepeatedBreaksError,
    approx_quantile_bin,
    key_profile,
    linear_fit,
    median_of_counts,
    quantile_bin,
    type7_breaks,
    value_counts,
)


def brute_decile(values, x, bins=10):
    xs = [v for v in values if v is not None]
    n = len(xs)
    r = sum(1 for v in xs if v < x)
    return max(1, (bins * r + n - 2) // (n - 1))


def bin_values(spark, values, **kw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double")
    out = quantile_bin(df, "x", "d", **kw)
    return [r["d"] for r in out.orderBy("id").collect()]


@pytest.mark.parametrize(
    "values, expected",
    [
        (list(range(1, 12)), [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),
        ([10, 20, 30, 40, None], [1, 4, 7, 10, None]),
        ([1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11], [1, 1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]),
    ],
)
def test_quantile_bin_vectors(spark, values, expected):
    assert bin_values(spark, [None if v is None else float(v) for v in values]) == expected


def test_quantile_bin_63_among_0_to_90(spark):
    got = bin_values(spark, [float(v) for v in range(91)])
    assert got[63] == 7


def test_repeated_breaks_fail(spark):
    with pytest.raises(RepeatedBreaksError):
        bin_values(spark, [1.0, 1.0, 1.0, 1.0, 2.0])
    assert bin_values(spark, [1.0, 1.0, 1.0, 1.0, 2.0], allow_repeated=True) == [1, 1, 1, 1, 10]


@pytest.mark.parametrize("collected", [2, 40, 10_000])
def test_quantile_bin_matches_brute_force_with_hot_value_and_infinities(spark, collected):
    rng = random.Random(7)
    # One value holds a third of the rows; infinities and nulls are mixed in.
    values = [0.25] * 300 + [rng.uniform(0, 5) for _ in range(550)] + [float("inf")] * 20 + [float("-inf")] * 3 + [None] * 30
    values += [float(rng.randint(0, 9)) for _ in range(100)]
    got = bin_values(spark, values, collected=collected, allow_repeated=True)
    want = [None if v is None else brute_decile(values, v) for v in values]
    assert got == want


def test_type7_breaks(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    b = type7_breaks(value_counts(df, "x"))
    assert [round(v, 9) for v in b] == [1.0, 1.9, 2.8, 3.7, 4.6, 5.5, 6.4, 7.3, 8.2, 9.1, 10.0]


def test_approx_bin_within_one_and_tie_stable(spark):
    rng = random.Random(3)
    values = [round(rng.gauss(0, 1), 2) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double")
    rows = approx_quantile_bin(df, "x", "d").collect()
    by_value = {}
    for r in rows:
        assert abs(r["d"] - brute_decile(values, r["x"])) <= 1
        by_value.setdefault(r["x"], set()).add(r["d"])
    assert all(len(s) == 1 for s in by_value.values())


@pytest.mark.parametrize(
    "counts, decile",
    [(["10", "0", "0", "0", "10"], 6.0), (["5", "5", "0", "0", "0"], 3.0), (["c", "3", "4", "c", "2"], 6.0), (["c", "0", "c", "0", "0"], None)],
)
def test_median_of_counts(spark, counts, decile):
    df = spark.createDataFrame([tuple(counts)], ", ".join(f"q{k} string" for k in range(1, 6)))
    med = median_of_counts([impute_suppressed(f"q{k}") for k in range(1, 6)])
    got = df.select((med * 2).alias("d")).first()["d"]
    assert got == decile


def test_median_of_counts_by_expansion(spark):
    rng = random.Random(11)
    rows = [tuple(rng.randint(0, 6) for _ in range(5)) for _ in range(200)]
    df = spark.createDataFrame(rows, ", ".join(f"c{k} int" for k in range(1, 6)))
    got = [r[0] for r in df.select(median_of_counts([F.col(f"c{k}") for k in range(1, 6)])).collect()]
    for row, g in zip(rows, got):
        pupils = sorted(q for q, c in enumerate(row, 1) for _ in range(c))
        if not pupils:
            assert g is None
            continue
        n = len(pupils)
        want = pupils[n // 2] if n % 2 else (pupils[n // 2 - 1] + pupils[n // 2]) / 2
        assert g == want


def test_key_profile_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,)], "k int")
    r = key_profile(df, "k").first()
    assert (r["rows"], r["distinct_keys"], r["null_keys"], r["any_null"], r["all_null"]) == (4, 3, 2, True, False)


def test_approximate_deciles_stay_within_one_of_exact(spark):
    for n in (1, 2, 3, 4, 7, 10, 11, 19, 50):
        df = spark.createDataFrame([(float(i * i),) for i in range(n)] + [(None,)], "x double")
        got = {r["x"]: r["d"] for r in approx_quantile_bin(df, "x", "d").collect()}
        exact = {float(i * i): max(1, (10 * i + n - 2) // (n - 1)) if n > 1 else 1 for i in range(n)}
        assert got.pop(None) is None
        assert all(abs(got[x] - d) <= 1 for x, d in exact.items()), n


def test_linear_fit_equals_least_squares(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(50, 9), rng.randint(1, 10), 3.0) for _ in range(200)]
    rows = [(3 * a - 2 * b + rng.gauss(0, 4), a, b, float(2 * b), c) for a, b, c in rows]
    df = spark.createDataFrame(rows, "y double, a double, b int, twice_b double, constant double").repartition(4)
    # One predictor depends on another and one is constant; plain least squares on the rest gives the same values.
    given = np.array(rows)
    design = np.column_stack([np.ones(len(rows)), given[:, 1], given[:, 2]])
    want = design @ np.linalg.lstsq(design, given[:, 0], rcond=None)[0]
    got = {r["y"]: r["fit"] for r in df.select("y", linear_fit(df, "y", ["a", "b", "twice_b", "constant"]).alias("fit")).collect()}
    assert [got[y] for y in given[:, 0]] == pytest.approx(want.tolist())
