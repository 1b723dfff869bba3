"""Consistency of the study queries that have no reference SQL, on the given tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from panelwise.plans.study import Study
from panelwise.sources import indicators as ind


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, data_dir("sf0.01"))


def _rows(df, key):
    return {tuple(getattr(r, k) for k in key): r for r in df.collect()}


def test_panel_as_of_latest_release_is_the_panel(spark, study):
    last = study.raw.release_log.agg(F.max("release_id")).collect()[0][0]
    a = study.panel_as_of(last).collect()
    b = study.panel_from(ind.current_values(study.raw.indicator_raw)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_approx_fences_within_rank_error(study):
    panel = study.panel.collect()
    approx = _rows(study.outliers(approximate=True), ["variable"])
    for var, r in approx.items():
        (var,) = var
        vals = np.sort([getattr(p, var) for p in panel if getattr(p, var) is not None])
        n = len(vals)
        for p, q in [(0.25, r.q1), (0.75, r.q3)]:
            lo = vals[max(0, math.floor(p * n - 0.001 * n) - 1)]
            hi = vals[min(n - 1, math.ceil(p * n + 0.001 * n))]
            assert lo <= q <= hi
        assert r.iqr == pytest.approx(r.q3 - r.q1)
        outside = ((vals < r.lower) | (vals > r.upper)).sum()
        assert r.n_outliers == outside


def test_approx_split_agrees_outside_the_band(study):
    exact = _rows(study.level_groups, ["entity_code"])
    approx = _rows(study.approx_level_groups(), ["entity_code"])
    assert exact.keys() == approx.keys()
    vals = np.sort([r.ind_pc for r in exact.values()])
    n = len(vals)
    lo = vals[max(0, math.floor(0.5 * n - 0.001 * n) - 1)]
    hi = vals[min(n - 1, math.ceil(0.5 * n + 0.001 * n))]
    for k, r in exact.items():
        if r.ind_pc < lo or r.ind_pc > hi:
            assert approx[k].grp == r.grp


def test_last_window_reproduces_welch(study):
    w = study.welch().collect()[0]
    by_end = _rows(study.welch_by_window(), ["end_period"])
    assert len(by_end) == 2023 - 1980 + 1
    last = by_end[(2023,)]
    assert (last.n_a, last.n_b) == (w.n_a, w.n_b)
    assert last.t == pytest.approx(w.t) and last.p_value == pytest.approx(w.p_value)


def test_growth_hypothesis_combines_welch_and_normality(study):
    g = study.growth_hypothesis().collect()[0]
    w = study.welch().collect()[0]
    sw = _rows(study.shapiro(), ["grp"])
    assert g.t == pytest.approx(w.t)
    assert g.p_normal_a == pytest.approx(sw[("high",)].p_value)
    assert g.p_normal_b == pytest.approx(sw[("low",)].p_value)


def test_all_series_decomposition_contains_gdp_decomposition(study):
    one = _rows(study.loess(), ["entity_code", "period"])
    every = study.loess_all_series().where(F.col("variable") == "gdp_pc")
    allr = _rows(every, ["entity_code", "period"])
    assert one.keys() == allr.keys()
    for k, r in one.items():
        if r.trend is None:
            assert allr[k].trend is None
        else:
            assert allr[k].trend == pytest.approx(r.trend, rel=1e-12)


def test_scenario_all_equals_full_fit(study):
    fit = _rows(study.ols_fit(), ["term"])
    sc = _rows(study.ols_scenarios(), ["scenario"])
    assert sc[("all",)].slope == pytest.approx(fit[("slope",)].estimate)
    assert sc[("all",)].n_used == fit[("slope",)].n
    assert sc[("all",)].n == study.aligned.count()


def test_residual_volatility_is_mean_abs_residual(study):
    dec = study.loess().where(F.col("residual").isNotNull()).collect()
    vol = _rows(study.residual_volatility(), ["entity_code"])
    by = {}
    for r in dec:
        by.setdefault(r.entity_code, []).append(abs(r.residual))
    assert set(k[0] for k in vol) == set(by)
    for (e,), r in vol.items():
        assert r.n_points == len(by[e])
        assert r.mean_abs_residual == pytest.approx(sum(by[e]) / len(by[e]))
