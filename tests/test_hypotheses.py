"""Both hypotheses end to end, and the tables that jobs publish, against NumPy and each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from panelwise.operators import classify as cl
from panelwise.operators.diagnostics import profile_source
from panelwise.operators.inference import grouped_slope_test, ols_log_band, regression_report
from panelwise.plans import jobs, queries
from panelwise.plans.design import UP_TO_2010
from panelwise.plans.study import Study
from panelwise.sources.tables import read_saved

SCALE = "sf0.001"

# Industrial output per head of fifteen countries in 2023.
HIGH = {
    "ARG": 2608.55342588474, "CHN": 3390.08134851745, "DEU": 8904.31369550128, "ESP": 3179.26604174212,
    "FRA": 3898.36444759857, "GBR": 4115.31668682208, "KOR": 9949.26698719298, "USA": 6730.28865055737,
}
LOW = {
    "BRA": 858.125355789991, "CHL": 1348.8966975328, "COL": 817.869661846624, "CRI": 2017.26666734162,
    "IDN": 832.85920391029, "MEX": 2090.15228880192, "TUR": 2435.85270744585,
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    return Study(spark, data_dir(SCALE), workspace=str(tmp_path_factory.mktemp("run")))


def made_up_line(rng, n=60):
    x = rng.normal(100, 20, n)
    return [(f"r{i % 3}", f"u{i % 17}", float(v), float(3 + 0.2 * v + 5 * (i % 3) + rng.normal())) for i, v in enumerate(x)]


def test_regression_report_matches_numpy(spark):
    rows = made_up_line(np.random.default_rng(0))
    frame = spark.createDataFrame([*rows, ("r0", "u0", None, 1.0), ("r0", "u0", 1.0, None)], "region string, unit string, x double, y double")
    r = regression_report(frame, "y", "x").first()
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    e = y - intercept - slope * x
    sse, sst = (e**2).sum(), ((y - y.mean()) ** 2).sum()
    expected = [60, 2, intercept, slope, *np.quantile(e, [0, 0.25, 0.5, 0.75, 1]), np.sqrt(sse / 58), 58, 1 - sse / sst]
    assert list(r)[:12] == pytest.approx(expected, rel=1e-9)
    assert r.f == pytest.approx((sst - sse) / (sse / 58)) and 0 <= r.f_p_value < 1e-6
    flat = regression_report(frame.withColumn("x", F.lit(1.0)), "y", "x").first()
    assert flat.slope is None and flat.res_median is None and flat.f is None
    assert tuple(regression_report(frame.limit(0), "y", "x").first())[:3] == (0, 0, None)


def test_grouped_slope_matches_numpy_and_ignores_levels(spark):
    rows = made_up_line(np.random.default_rng(1))
    schema = "region string, unit string, x double, y double"
    r = grouped_slope_test(spark.createDataFrame(rows, schema), "y", "x", "region", "unit").first()
    region, unit = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    for g in set(region):
        x[region == g] -= x[region == g].mean()
        y[region == g] -= y[region == g].mean()
    b = (x * y).sum() / (x * x).sum()
    meat = sum((x * (y - b * x))[unit == u].sum() ** 2 for u in set(unit))
    error = np.sqrt(17 / 16 * 59 / 56 * meat) / (x * x).sum()
    assert (r.n_used, r.n_groups, r.n_units) == (60, 3, 17) and [r.slope, r.std_error, r.t] == pytest.approx([b, error, b / error])
    shifted = [(g, u, a, c + 1000 * (g == "r1")) for g, u, a, c in rows]
    assert list(grouped_slope_test(spark.createDataFrame(shifted, schema), "y", "x", "region", "unit").first()) == pytest.approx(list(r), rel=1e-6)
    assert grouped_slope_test(spark.createDataFrame(rows[:1], schema), "y", "x", "region", "unit").first().slope is None


def test_log_band_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = 10 ** rng.uniform(1, 3, 40)
    y = 40 - 3 * np.log10(x) + rng.normal(size=40)
    band = ols_log_band(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double"), "y", "x", 5).orderBy("point").collect()
    u = np.log10(x)
    slope, intercept = np.polyfit(u, y, 1)
    s2 = ((y - intercept - slope * u) ** 2).sum() / 38
    for r in band:
        g = np.log10(r.x)
        half = 2.024394 * np.sqrt(s2 * (1 / 40 + (g - u.mean()) ** 2 / ((u - u.mean()) ** 2).sum()))
        assert [r.fitted, r.ci_low, r.ci_high] == pytest.approx([intercept + slope * g, intercept + slope * g - half, intercept + slope * g + half], rel=1e-6)


def test_source_profile_counts_everything(spark):
    rows = [("a", "X", 1.0), ("A", "X", float("nan")), ("a", "Y", None), (None, None, 5.0)]
    got = {r.column_name: r for r in profile_source(spark.createDataFrame(rows, "e string, code string, value double"), "s", {"value": "code"}).collect()}
    assert set(got) == {"e", "code", "value X", "value Y", "value "}
    assert (got["e"].n_rows, got["e"].n_missing, got["e"].n_distinct, got["e"].min) == (4, 1, 2, None)
    assert (got["value X"].n_rows, got["value X"].n_missing, got["value X"].median, got["value X"].n_distinct) == (2, 1, 1.0, None)
    assert got["value Y"].mean is None and got["value Y"].type == "double"


def test_cuts_are_taken_within_the_chosen_entities(spark, study):
    groups = {r.entity_code: r for r in study.level_groups.collect()}
    upper = [c for c, r in groups.items() if r.grp == "high"]
    chosen = study.restricted_to(spark.createDataFrame([(c,) for c in upper], "entity_code string"))
    split = [r.grp for r in chosen.level_groups.collect()]
    assert len(split) == len(upper) and "low" in split
    everyone = study.restricted_to(study.panel.select("entity_code").distinct())
    assert everyone.welch().first() == study.welch().first()
    assert sorted(everyone.ols_fit().collect()) == sorted(study.ols_fit().collect())


def test_hypothesis_jobs_write_their_tables(spark, study):
    r = jobs.inequality_hypothesis_run(study, study.workspace).first()
    slope = study.ols_fit().where("term = 'slope'").first()
    assert (r.n, r.slope) == (slope.n, slope.estimate) and r.f_p_value == pytest.approx(slope.p_value)
    base = f"{study.workspace}/inequality_hypothesis"
    assert read_saved(spark, f"{base}/aligned_sample").count() == study.aligned.count() == r.n + r.n_dropped
    one = jobs.chosen_entities_run(study, study.workspace).first()
    kept = read_saved(spark, f"{study.workspace}/chosen_entities/panel")
    assert one.n_entities == kept.select("entity_code").distinct().count() <= one.n_chosen
    jobs.growth_hypothesis_run(study, study.workspace)
    growth = f"{study.workspace}/growth_hypothesis"
    assert read_saved(spark, f"{growth}/endpoint_growth").count() == study.growth.count()
    assert read_saved(spark, f"{growth}/growth_summary").count() == study.growth_summary().count()


def test_grouped_tests_cover_the_whole(spark, study):
    whole, parts = study.welch().first(), study.welch_by_region().collect()
    assert (sum(r.n_a for r in parts), sum(r.n_b for r in parts)) == (whole.n_a, whole.n_b)
    fit = study.ols_fit().first()
    assert sum(r.n_used for r in study.ols_by_region().collect()) == fit.n
    series = study.index_with_benchmark().collect()
    assert {r.series for r in series} >= {"benchmark"}
    assert all(r.idx == pytest.approx(100) for r in series if r.period == study.design.base_period and r.idx is not None)


@pytest.mark.parametrize("query", [queries.publish_result_tables, queries.study_analysis_run, queries.chart_datasets_refresh])
def test_published_tables_have_the_rows_they_report(spark, query):
    manifest = {r.table_name: r.n_rows for r in query(spark, data_dir(SCALE)).collect()}
    study = Study(spark, data_dir(SCALE))
    known = {**jobs.result_tables(study), "cohort_paths": study.cohort_paths()}
    checked = [n for n in ("labelled_panel", "ols_fit", "cohort_paths") if n in manifest]
    assert checked and all(manifest[n] == known[n].count() for n in checked)


def test_split_of_fifteen_countries(spark):
    """The country in the middle belongs to the high group."""
    rows = spark.createDataFrame([(c, 2023, v) for c, v in {**HIGH, **LOW}.items()], "entity_code string, period int, ind_pc double")
    groups = {r.entity_code: r.grp for r in cl.classify_by_level(rows, 2023, "ind_pc", keep=()).collect()}
    assert groups == {**dict.fromkeys(HIGH, "high"), **dict.fromkeys(LOW, "low")}


def test_study_by_release_equals_a_study_of_each_release(spark):
    root = data_dir(SCALE)
    got = {r.release_id: r for r in queries.study_by_release(spark, root).collect()}
    study = Study(spark, root, UP_TO_2010)
    assert set(got) == {r.release_id for r in study.raw.release_log.collect()}
    for release in (min(got), 120, max(got)):
        one = Study(spark, root, UP_TO_2010, panel=study.panel_as_of(release).checkpoint())
        growth, slope = one.welch().first(), one.ols_fit().where("term = 'slope'").first()
        r = got[release]
        assert (r.n_a, r.n_b, r.reject, r.n_used) == (growth.n_a, growth.n_b, growth.reject, slope.n)
        expected = [growth.mean_a, growth.mean_b, growth.t, growth.p_value, slope.estimate, slope.p_value]
        for a, b in zip([r.mean_a, r.mean_b, r.t, r.p_value, r.slope, r.slope_p_value], expected):
            assert a == b or a == pytest.approx(b, rel=1e-9)
