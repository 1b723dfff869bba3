import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.functions.distributions import t_quantile, t_two_sided_p
from panelwise.operators.inference import (
    leave_one_out_ols,
    ols_fit,
    ols_log_band,
    ols_residuals,
    shapiro_wilk,
    welch_test,
)


def _rescale(n, mean, sd, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    x = (x - x.mean()) / x.std(ddof=1)
    return list(mean + sd * x)


def test_welch_known_answer(spark):
    a = _rescale(8, 841.117685497985, 1483.68960122051, 1)
    b = _rescale(7, 253.361434853336, 150.283175188934, 2)
    rows = [("high", float(v)) for v in a] + [("low", float(v)) for v in b]
    df = spark.createDataFrame(rows, "grp string, g double")
    r = welch_test(df, "g", "grp", ("high", "low")).collect()[0]
    assert r.t == pytest.approx(1.1139555889643, rel=1e-9)
    assert r.df == pytest.approx(7.163968485, rel=1e-9)
    assert r.p_value == pytest.approx(0.301271215460128, rel=1e-9)
    assert r.ci_low == pytest.approx(-654.124599528704, rel=1e-9)
    assert r.ci_high == pytest.approx(1829.637100818, rel=1e-9)
    assert r.reject is False and (r.n_a, r.n_b) == (8, 7)
    swapped = welch_test(df, "g", "grp", ("low", "high")).collect()[0]
    assert swapped.t == pytest.approx(-r.t, rel=1e-12)


def test_welch_undefined_with_one_row(spark):
    df = spark.createDataFrame([("high", 1.0), ("low", 2.0), ("low", 3.0)], "grp string, g double")
    r = welch_test(df, "g", "grp", ("high", "low")).collect()[0]
    assert r.t is None and r.p_value is None and r.reject is None and r.ci_low is None
    assert r.mean_a == 1.0 and r.mean_b == 2.5


def test_t_distribution_known_values(spark):
    df = spark.createDataFrame([(58.0,), (54.0,)], "dof double")
    got = [r.q for r in df.select(t_quantile(0.975, F.col("dof")).alias("q")).collect()]
    assert got[0] == pytest.approx(2.001717484, rel=1e-9)


def test_ols_small_example(spark):
    rows = [(1.0, 1.0), (2.0, 3.0), (3.0, 4.0), (9.0, None), (None, 7.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = {r.term: r for r in ols_fit(df, "y", "x").collect()}
    assert out["slope"].n == 3
    assert out["slope"].estimate == pytest.approx(1.5)
    assert out["intercept"].estimate == pytest.approx(-1 / 3)
    assert out["slope"].r2 == pytest.approx(27 / 28)


def test_ols_p_value_from_r2_matches_published(spark):
    # Slope p-value and adjusted R^2 of a 60-row fit with R^2 = 0.0553325673740873.
    n, r2 = 60, 0.0553325673740873
    t = math.sqrt(r2 * (n - 2) / (1 - r2))
    p = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(float(n - 2))).alias("p")).collect()[0].p
    assert p == pytest.approx(0.0704161430871023, rel=1e-9)
    assert 1 - (1 - r2) * (n - 1) / (n - 2) == pytest.approx(0.0390451978460544, rel=1e-9)


def test_ols_matches_numpy_and_null_rules(spark):
    rng = random.Random(3)
    rows = [(float(i), 2.0 + 0.5 * i + rng.gauss(0, 1)) for i in range(30)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = {r.term: r for r in ols_fit(df, "y", "x").collect()}
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    X = np.column_stack([np.ones_like(x), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    s2 = res[0] / (len(x) - 2)
    cov = s2 * np.linalg.inv(X.T @ X)
    assert out["slope"].estimate == pytest.approx(beta[1], rel=1e-9)
    assert out["intercept"].std_error == pytest.approx(math.sqrt(cov[0, 0]), rel=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    c = {r.term: r for r in ols_fit(const, "y", "x").collect()}
    assert c["slope"].n == 3 and c["slope"].estimate is None and c["slope"].r2 is None
    two = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    t2 = {r.term: r for r in ols_fit(two, "y", "x").collect()}
    assert t2["slope"].estimate == pytest.approx(1.0) and t2["slope"].std_error is None
    assert t2["slope"].adj_r2 is None


def test_residuals_sum_to_zero_and_flag_three(spark):
    rows = [("e%d" % i, p, float(i), float(i) * 0.3 + (1 if i % 3 else -2)) for i in range(12) for p in (1970, 1990)]
    df = spark.createDataFrame(rows, "entity_code string, ref_period int, x double, y double")
    out = ols_residuals(df, "y", "x", ["entity_code", "ref_period"]).collect()
    assert abs(sum(r.residual for r in out)) < 1e-9
    flagged = [r for r in out if r.is_extreme]
    assert len(flagged) == 3
    cutoff = min(abs(r.residual) for r in flagged)
    assert all(abs(r.residual) <= cutoff + 1e-12 for r in out if not r.is_extreme)


def test_leave_one_out_matches_refit(spark):
    rng = random.Random(5)
    rows = [(f"u{k}", float(rng.uniform(50, 300)), float(rng.uniform(25, 60))) for k in range(8) for _ in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "unit string, x double, y double")
    got = {r.unit: r for r in leave_one_out_ols(df, "y", "x", "unit").collect()}
    for u in got:
        sub = df.where(F.col("unit") != u)
        ref = {r.term: r for r in ols_fit(sub, "y", "x").collect()}
        assert got[u].n_used == ref["slope"].n
        assert got[u].slope == pytest.approx(ref["slope"].estimate, rel=1e-8)
        assert got[u].r2 == pytest.approx(ref["slope"].r2, rel=1e-8)
        assert got[u].p_value == pytest.approx(ref["slope"].p_value, rel=1e-7)


def test_leave_one_out_keeps_the_fit_beside_an_extreme_unit(spark):
    rows = [("far", 1e12, 5e11)] + [(f"u{i}", float(i), float(2 * i + i % 2)) for i in range(9)]
    df = spark.createDataFrame(rows, "unit string, x double, y double")
    got = {r.unit: r for r in leave_one_out_ols(df, "y", "x", "unit").collect()}
    ref = ols_fit(df.where("unit != 'far'"), "y", "x").where("term = 'slope'").first()
    assert len(got) == 10 and (got["far"].n_used, got["far"].slope, got["far"].p_value) == pytest.approx((9, ref.estimate, ref.p_value))
    pair = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 2.0), ("b", 3.0, 4.0)], "unit string, x double, y double")
    assert {r.unit: (r.n_used, r.slope) for r in leave_one_out_ols(pair, "y", "x", "unit").collect()} == {"a": (1, None), "b": (2, None)}


def test_log_band_grid(spark):
    rng = random.Random(11)
    rows = [(float(rng.uniform(20, 400)), float(rng.uniform(20, 70))) for _ in range(40)] + [(-5.0, 40.0), (0.0, 40.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    band = sorted(ols_log_band(df, "y", "x", 80, (25.0, 65.0)).collect(), key=lambda r: r.point)
    assert [r.point for r in band] == list(range(1, 81))
    fit = [r for r in rows if r[0] > 0 and 25 <= r[1] <= 65]
    assert band[0].x == pytest.approx(min(r[0] for r in fit))
    assert band[-1].x == pytest.approx(max(r[0] for r in fit))
    assert all(r.ci_low < r.fitted < r.ci_high for r in band)


def test_shapiro_wilk_published_example(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "grp string, v double")
    r = shapiro_wilk(df, "v", ["grp"]).collect()[0]
    assert r.n == 11
    assert round(r.w, 6) == 0.788815
    assert round(r.p_value, 6) == 0.006704
    shifted = spark.createDataFrame([("g", 3.0 * v - 1000) for v in vals], "grp string, v double")
    assert shapiro_wilk(shifted, "v", ["grp"]).collect()[0].w == pytest.approx(r.w, rel=1e-9)


def test_shapiro_wilk_published_larger_samples(spark):
    heights = [float(h) for h in range(58, 73)]
    mileage = [21, 21, 22.8, 21.4, 18.7, 18.1, 14.3, 24.4, 22.8, 19.2, 17.8, 16.4, 17.3, 15.2, 10.4, 10.4, 14.7, 32.4, 30.4, 33.9]
    mileage += [21.5, 15.5, 15.2, 13.3, 19.2, 27.3, 26, 30.4, 15.8, 19.7, 15, 21.4]
    rows = [("heights", v) for v in heights] + [("mileage", float(v)) for v in mileage] + [("large", float(i)) for i in range(5001)]
    out = {r.grp: r for r in shapiro_wilk(spark.createDataFrame(rows, "grp string, v double"), "v", ["grp"]).collect()}
    assert (round(out["heights"].w, 5), round(out["heights"].p_value, 4)) == (0.96359, 0.7545)
    assert (round(out["mileage"].w, 5), round(out["mileage"].p_value, 4)) == (0.94756, 0.1229)
    assert (out["large"].n, out["large"].w) == (5001, None)


def test_shapiro_wilk_undefined_cases(spark):
    rows = [("two", 1.0), ("two", 2.0), ("const", 5.0), ("const", 5.0), ("const", 5.0)]
    df = spark.createDataFrame(rows, "grp string, v double")
    out = {r.grp: r for r in shapiro_wilk(df, "v", ["grp"]).collect()}
    assert out["two"].w is None and out["two"].p_value is None
    assert out["const"].w is None and out["const"].p_value is None


def test_shapiro_wilk_size_three_exact(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 4.0)], "grp string, v double")
    r = shapiro_wilk(df, "v", ["grp"]).collect()[0]
    x = np.array([1.0, 2.0, 4.0])
    a = math.sqrt(0.5)
    w = (a * (x[2] - x[0])) ** 2 / ((x - x.mean()) ** 2).sum()
    assert r.w == pytest.approx(w, rel=1e-12)
    assert r.p_value == pytest.approx(6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), rel=1e-9)
