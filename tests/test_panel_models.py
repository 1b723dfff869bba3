"""Series models, resampling, panel regressions and name matching against plain versions on small made-up rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.operators import permutation
from panelwise.operators.comparisons import income_gap, lead_lag, matched_pairs
from panelwise.operators.name_match import match_names
from panelwise.operators.panel_regression import resistant_line, two_way_slopes
from panelwise.operators.permutation import permutation_test
from panelwise.operators.series_models import drift_and_noise, growth_breaks, level_estimates


def _every_cut(n, least):
    for k in range(1, max(1, n // least) + 1):
        for inner in itertools.combinations(range(1, n), k - 1):
            cut = (0, *inner, n)
            if k == 1 or all(b - a >= least for a, b in itertools.pairwise(cut)):
                yield cut


def _score(x, y, cut):
    sse = 0.0
    for a, b in itertools.pairwise(cut):
        line = np.column_stack([np.ones(b - a), x[a:b] - x[a]])
        sse += np.sum((y[a:b] - line @ np.linalg.lstsq(line, y[a:b], rcond=None)[0]) ** 2)
    n = len(x)
    return n * math.log(max(sse / n, 1e-12)) + 3 * (len(cut) - 1) * math.log(n)


def test_growth_breaks_are_the_best_of_all_cuts(spark):
    rng = np.random.default_rng(3)
    series = {}
    for i, n in enumerate([1, 2, 15, 16, 24, 30]):
        years = np.sort(rng.choice(np.arange(1970, 2024), n, replace=False))
        slopes = np.where(np.arange(n) < n // 2, 0.03, -0.02)
        series[f"E{i}"] = (years, 3 + np.cumsum(slopes) + rng.normal(0, 0.01, n))
    # A path of two exact lines, whose corner could belong to either.
    years = np.arange(1980, 2000)
    series["corner"] = (years, 3 + 0.02 * np.minimum(years - 1980, 10))
    rows = [(c, int(t), float(10**v)) for c, (at, logs) in series.items() for t, v in zip(at, logs)]
    rows += [("E1", 2030, None), ("E1", 2031, 0.0), ("E2", 2032, float("nan")), ("none", 1970, None)]
    found = {}
    for r in growth_breaks(spark.createDataFrame(rows, "entity_code string, period int, gdp_pc double"), "gdp_pc").orderBy("entity_code", "segment").collect():
        found.setdefault(r.entity_code, []).append(r)
    assert set(found) == set(series)
    for code, (x, y) in series.items():
        scores = [(round(_score(x, y, cut), 6), len(cut), cut) for cut in _every_cut(len(x), 8)]
        best = min(scores)[2]
        assert [(r.start_period, r.end_period, r.n_points) for r in found[code]] == [(x[a], x[b - 1], b - a) for a, b in itertools.pairwise(best)]
    assert found["E0"][0].growth_pct is None
    assert found["corner"][0].growth_pct == pytest.approx((10**0.02 - 1) * 100)


def _plain_levels(at, values, drift, noise, where):
    """Best linear unbiased estimate from the covariances of all observations."""
    at, where = np.array(at, float), np.array(where, float)
    origin = min(at.min(), where.min())
    cov = drift * (np.minimum.outer(at, at) - origin) + noise * np.eye(len(at))
    to = drift * (np.minimum.outer(where, at) - origin)
    inverse, ones = np.linalg.inv(cov), np.ones(len(at))
    mean = ones @ inverse @ values / (ones @ inverse @ ones)
    level = mean + to @ inverse @ (values - mean)
    left = 1 - to @ inverse @ ones
    variance = drift * (where - origin) - np.sum(to @ inverse * to, axis=1) + left**2 / (ones @ inverse @ ones)
    return level, np.sqrt(variance)


def test_levels_are_the_best_linear_estimates(spark):
    rng = np.random.default_rng(5)
    rows = []
    codes = [f"E{i}" for i in range(60)]
    for code in codes:
        level = 40 + np.cumsum(rng.normal(0, 1, 30))
        rows += [(code, 1970 + t, float(level[t] + rng.normal(0, 2)) if rng.random() < 0.5 else None) for t in range(30) if t % 7]
    rows += [("none", 1970, None), ("one", 1970, None), ("one", 1975, 33.0)]
    df = spark.createDataFrame(rows, "entity_code string, period int, gini double")
    shared = drift_and_noise(df, "gini", "entity_code", "period").first()
    assert shared.drift > 0 and shared.noise > 0
    found = {(r.entity_code, r.period): r for r in level_estimates(df, "gini").collect()}
    assert len(found) == len(rows)
    for code in ["one", *codes]:
        periods = [t for c, t, _ in rows if c == code]
        seen = [(t, v) for c, t, v in rows if c == code and v is not None]
        level, error = _plain_levels([t for t, _ in seen], np.array([v for _, v in seen]), shared.drift, shared.noise, periods)
        assert [found[code, t].level for t in periods] == pytest.approx(list(level), rel=1e-8)
        assert [found[code, t].std_error for t in periods] == pytest.approx(list(error), rel=1e-6)
    assert found["none", 1970].level is None and found["none", 1970].std_error is None


def test_levels_without_noise_or_without_pairs(spark):
    schema = "entity_code string, period int, gini double"
    still = spark.createDataFrame([("A", 1970, 30.0), ("A", 1971, None), ("A", 1972, 30.0), ("B", 1970, 50.0)], schema)
    assert {(r.entity_code, r.level, r.std_error) for r in level_estimates(still, "gini").collect()} == {("A", 30.0, 0.0), ("B", 50.0, 0.0)}
    alone = spark.createDataFrame([("A", 1970, 30.0), ("B", 1971, 40.0)], schema)
    assert {(r.gini, r.level) for r in level_estimates(alone, "gini").collect()} == {(30.0, None), (40.0, None)}
    assert level_estimates(alone.limit(0), "gini").collect() == []


def _welch(a, b):
    error = np.var(a, ddof=1) / len(a) + np.var(b, ddof=1) / len(b)
    return abs(np.mean(a) - np.mean(b)) / math.sqrt(error) if error else math.inf


@pytest.mark.parametrize("block", [2000, 4])
def test_permutation_share_is_near_the_exact_one(spark, monkeypatch, block):
    monkeypatch.setattr(permutation, "BLOCK", block)
    values = [5.0, 9.0, 40.0, 7.0, 30.0, 1.0, 2.0, 6.0, 3.0, 3.0, 8.0]
    n_a = 5
    actual = _welch(values[:n_a], values[n_a:])
    ways = [set(w) for w in itertools.combinations(range(len(values)), n_a)]
    far = [_welch([values[i] for i in w], [v for i, v in enumerate(values) if i not in w]) >= actual * (1 - 1e-9) for w in ways]
    rows = [(f"E{i}", "high" if i < n_a else "low", v) for i, v in enumerate(values)]
    schema = "entity_code string, grp string, growth_pct double"
    results = [
        permutation_test(spark.createDataFrame(given, schema), "growth_pct", "grp", ("high", "low"), "entity_code").first()
        for given in (rows, rows[::-1])
    ]
    assert results[0].p_value == pytest.approx(np.mean(far), abs=0.02)
    assert results[0].p_value == results[1].p_value > 0
    assert (results[0].n_a, results[0].n_b) == (5, 6)


def test_permutation_without_a_statistic(spark):
    rows = spark.createDataFrame([("A", "high", 1.0), ("B", "low", 2.0)], "entity_code string, grp string, growth_pct double")
    for given in (rows, rows.limit(0)):
        assert permutation_test(given, "growth_pct", "grp", ("high", "low"), "entity_code").first().p_value is None


def _panel(seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(12):
        for t in range(1970, 1982):
            if rng.random() < 0.7:
                a, b = rng.normal(100, 20) + 3 * i, rng.lognormal(8, 1)
                rows.append((f"E{i}", t, float(30 + i + 0.3 * (t - 1970) + 0.05 * a - 1e-4 * b + rng.normal()), float(a), float(b)))
    return rows


def test_two_way_slopes_match_a_regression_on_indicators(spark):
    rows = _panel()
    schema = "entity_code string, period int, y double, a double, b double"
    df = spark.createDataFrame([*rows, ("E1", 1999, None, 1.0, 2.0)], schema)
    found = {r.term: r for r in two_way_slopes(df, "y", ["a", "b"]).collect()}
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.array([[r[0] == u for u in units] + [r[1] == p for p in periods] for r in rows], float)
    x, y = np.array([r[3:] for r in rows]), np.array([r[2] for r in rows])
    x, y = (v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0] for v in (x, y))
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = np.array([sum((x[i] * (y[i] - x[i] @ slopes) for i, r in enumerate(rows) if r[0] == u), np.zeros(2)) for u in units])
    inverse, g = np.linalg.inv(x.T @ x), len(units)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * g / (g - 1))
    for i, term in enumerate(["a", "b"]):
        assert (found[term].n_used, found[term].n_entities) == (len(rows), g)
        assert found[term].estimate == pytest.approx(slopes[i], rel=1e-8)
        assert found[term].std_error == pytest.approx(errors[i], rel=1e-8)
        assert found[term].ci_low < found[term].estimate < found[term].ci_high
    shifted = df.withColumn("y", F.col("y") + F.when(F.col("entity_code") == "E3", 50).when(F.col("period") == 1975, 9).otherwise(0))
    shifted = shifted.withColumn("y", F.when((F.col("entity_code") == "E3") & (F.col("period") == 1975), F.col("y") + 9).otherwise(F.col("y")))
    again = {r.term: r for r in two_way_slopes(shifted, "y", ["a", "b"]).collect()}
    assert again["a"].estimate == pytest.approx(found["a"].estimate, rel=1e-8)


def test_two_way_slopes_that_are_not_unique_or_fit_exactly(spark):
    df = spark.createDataFrame(_panel(), "entity_code string, period int, y double, a double, b double")
    same = df.withColumn("twice", F.col("a") * 2 + F.col("period"))
    of_effects = df.withColumn("twice", F.length("entity_code") * 10.0 + F.col("period"))
    for given in (same, of_effects, df.withColumn("twice", F.lit(None).cast("double"))):
        assert {(r.estimate, r.std_error, r.p_value) for r in two_way_slopes(given, "y", ["a", "twice"]).collect()} == {(None, None, None)}
    exact = two_way_slopes(df.withColumn("y", 3 * F.col("a") + F.col("period")), "y", ["a"]).first()
    assert exact.estimate == pytest.approx(3) and exact.std_error == 0 and exact.t is None and exact.p_value is None


def test_resistant_line_has_the_least_loss(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(100, 15, 60), [900.0, 950.0]])
    y = 40 - 0.05 * x + rng.normal(0, 1, 62)
    y[:5] += 30
    y[-2:] += 80
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    found = resistant_line(df, "y", "x").first()
    slope, intercept = np.polyfit(x, y, 1)
    s = np.median(abs(y - intercept - slope * x)) / 0.6745
    far = abs(x - np.median(x))
    v = np.minimum(1, 2.5 * np.median(far) / 0.6745 / np.maximum(far, 1e-300))
    c = 1.345 * s
    e = y - found.intercept - found.slope * x
    pull = v * np.clip(e, -c, c)
    assert abs(pull.sum()) < 1e-8 and abs((pull * x).sum()) < 1e-6
    assert found.n == 62 and found.ols_slope == pytest.approx(slope) and found.n_reduced == np.sum((v < 1) | (abs(e) > c))
    raised = resistant_line(df.withColumn("y", F.col("y") + 7), "y", "x").first()
    assert raised.slope == pytest.approx(found.slope, rel=1e-9) and raised.intercept == pytest.approx(found.intercept + 7, rel=1e-9)


def test_resistant_line_of_odd_samples(spark):
    schema = "x double, y double"
    exact = resistant_line(spark.createDataFrame([(float(i), 2.0 * i) for i in range(5)], schema), "y", "x").first()
    assert (exact.slope, exact.n_reduced) == (pytest.approx(2.0), 0)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], schema)
    assert tuple(resistant_line(constant, "y", "x").first()) == (2, None, None, None, None)
    assert tuple(resistant_line(constant.limit(0), "y", "x").first()) == (0, None, None, None, None)


def test_names_are_matched_most_similar_first(spark):
    schema = "entity_code string, name string"
    left = spark.createDataFrame([("L1", "Republic of São-Venlor"), ("L2", "Venlor"), ("L3", "Qqq"), ("L4", None), ("L5", "Venlor")], schema)
    right = spark.createDataFrame([("R1", "VENLOR"), ("R2", "Sao Venlor, Republic"), ("R3", "Zancha"), ("R4", "Venlora")], schema)
    found = {r.entity_code: r for r in match_names(left, right, "entity_code", "name").collect()}
    assert {c: r.matched_code for c, r in found.items()} == {"L1": "R2", "L2": "R1", "L3": None, "L4": None, "L5": "R4"}
    assert found["L2"].similarity == 1.0 and found["L2"].name == "Venlor" and found["L1"].matched_name == "Sao Venlor, Republic"


def test_equal_incomes_have_no_gap(spark):
    rows = [(2000, 5.0, 10, "high"), (2000, 5.0, 30, "low"), (2000, 5.0, 7, None), (2001, None, 3, "low"), (2001, 2.0, 0, "low")]
    df = spark.createDataFrame(rows, "period int, y double, people long, grp string")
    (only,) = income_gap(df, "y", "people", "grp", ("high", "low")).collect()
    assert (only.n_entities, only.population, only.gini) == (3, 47, 0.0)
    assert [only.theil, only.theil_between, only.theil_within] == pytest.approx([0, 0, 0], abs=1e-12)


def test_matched_pairs_take_the_nearest_ratio(spark):
    rows = [("H1", "high", "N", 20.0), ("L2", "low", "N", 10.0), ("L1", "low", "N", 40.0), ("L3", "low", "N", 200.0), ("H2", "high", "S", 20.0), ("H3", "high", "N", 10.0)]
    df = spark.createDataFrame(rows, "entity_code string, grp string, region string, gdp_start double").withColumn("growth_pct", F.col("gdp_start") / 2)
    found = {r.entity_code: (r.match_code, r.start_ratio, r.difference) for r in matched_pairs(df, "region", ("high", "low")).collect()}
    assert found == {"H1": ("L1", 2.0, -10.0), "H2": (None, None, None), "H3": ("L2", 1.0, 0.0)}


def test_lead_lag_finds_the_delay(spark):
    rng = np.random.default_rng(2)
    steps = rng.normal(0, 0.1, 40)
    first, later = np.exp(np.cumsum(steps)), np.exp(np.cumsum(np.roll(steps, 2)))
    rows = [("A", 1970 + t, float(first[t]), float(later[t])) for t in range(40) if t != 20]
    df = spark.createDataFrame(rows, "entity_code string, period int, a double, b double")
    found = {r.lag: r for r in lead_lag(df, "a", "b", 3).collect()}
    assert sorted(found) == list(range(-3, 4)) and max(found, key=lambda k: found[k].correlation) == 2
    assert found[0].n_pairs == 37 and found[0].n_entities == 1
    assert [(r.n_pairs, r.correlation) for r in lead_lag(df.limit(0), "a", "b", 1).collect()] == [(0, None)] * 3
