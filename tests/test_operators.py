import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.operators.classify import classify_by_change, classify_by_level
from panelwise.operators.describe import describe_measures, describe_pooled
from panelwise.operators.diagnostics import iqr_fences, missing_report, profile_table
from panelwise.operators.nearest import nearest_period_join
from panelwise.operators.smoothing import loess_decompose, loess_interpolated
from panelwise.operators.trajectories import endpoint_growth, index_to_base
from panelwise.sources.csv_io import read_csv, write_csv
from panelwise.sources.schemas import PANEL

PANEL_DDL = "entity_code string, entity_name string, period int, ind_pc double"


def test_level_split_median_goes_high_and_missing_dropped(spark):
    rows = [("A", "a", 2023, 1.0), ("B", "b", 2023, 2.0), ("C", "c", 2023, 2.0), ("D", "d", 2023, 3.0),
            ("E", "e", 2023, None), ("A", "a", 2022, 100.0)]
    df = spark.createDataFrame(rows, PANEL_DDL)
    got = {r.entity_code: r.grp for r in classify_by_level(df, 2023, "ind_pc").collect()}
    assert got == {"A": "low", "B": "high", "C": "high", "D": "high"}


def test_change_split_keeps_entity_with_one_endpoint(spark):
    rows = [("A", 1970, 100.0), ("A", 2023, 150.0), ("B", 1970, 100.0), ("B", 2023, 120.0),
            ("C", 1970, 100.0), ("C", 2023, 200.0), ("D", 2023, 300.0)]
    df = spark.createDataFrame(rows, "entity_code string, period int, ind_pc_idx double")
    got = {r.entity_code: r for r in classify_by_change(df, 1970, 2023, "ind_pc_idx").collect()}
    assert got["D"].grp is None and got["D"].change is None and got["D"].idx_end == 300.0
    assert (got["A"].grp, got["B"].grp, got["C"].grp) == ("high", "low", "high")


def test_describe_single_value_and_all_null_measure(spark):
    df = spark.createDataFrame([("A", 5.0, None), ("B", None, None)], "entity_code string, x double, z double")
    out = describe_measures(df, ["x", "z"]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.variable, r.n, r.mean, r.median, r.sd, r.min, r.max) == ("x", 1, 5.0, 5.0, None, 5.0, 5.0)


def test_describe_pooled_empty_is_one_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "gini double")
    r = describe_pooled(df, "gini").collect()
    assert len(r) == 1 and r[0].n == 0 and r[0].mean is None and r[0].median is None


def test_missing_report_rounds_half_to_even_and_counts_nan(spark):
    rows = [(float(i), 1.0) for i in range(15)] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.variable: r for r in missing_report(df, ["a", "b"]).collect()}
    assert got["a"].n_missing == 1 and got["a"].pct_missing == 6.2
    assert got["b"].n_missing == 1


def test_iqr_fences_strict_outside(spark):
    first = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 7.0]], "x double")
    r = iqr_fences(first, ["x"]).collect()[0]
    assert (r.q1, r.q3, r.upper, r.n_outliers) == (2.0, 4.0, 7.0, 0)
    second = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 8.0]], "x double")
    assert iqr_fences(second, ["x"]).collect()[0].n_outliers == 1


def test_profile_types_and_quartiles(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", None, 2.0), (None, 3, 4.0), ("c", 4, 10.0)],
                               "s string, i int, d double")
    got = {r.column_name: r for r in profile_table(df).collect()}
    assert got["s"].type == "string" and got["s"].n_missing == 1 and got["s"].min is None
    assert got["i"].type == "int" and got["i"].n_missing == 1 and got["i"].median == 3.0
    assert (got["d"].q1, got["d"].median, got["d"].q3, got["d"].n_rows) == (1.75, 3.0, 5.5, 4)


def _nearest(spark, targets, obs):
    t = spark.createDataFrame(targets, "entity_code string, ref_period int")
    o = spark.createDataFrame(obs, "entity_code string, period int, gini double").where(F.col("gini").isNotNull())
    return nearest_period_join(t, o, "entity_code", "ref_period", "period", ["gini"])


def test_nearest_tie_goes_earlier_and_unmatched_kept(spark):
    out = {(r.entity_code, r.ref_period): r for r in _nearest(
        spark, [("A", 10), ("B", 10), ("A", 3)], [("A", 9, 1.0), ("A", 11, 2.0), ("A", 10, None)]).collect()}
    assert (out[("A", 10)].matched_period, out[("A", 10)].gini, out[("A", 10)].distance) == (9, 1.0, 1)
    assert out[("B", 10)].matched_period is None and out[("B", 10)].gini is None
    assert out[("A", 3)].matched_period == 9 and out[("A", 3)].distance == 6


def test_nearest_matches_brute_force(spark):
    rng = random.Random(13)
    obs = [(e, p, float(rng.random())) for e in "ABCDE" for p in range(1970, 2024) if rng.random() < 0.2]
    targets = [(e, p) for e in "ABCDEF" for p in (1970, 1990, 2010, 2023, 1999)]
    got = {(r.entity_code, r.ref_period): (r.matched_period, r.gini) for r in _nearest(spark, targets, obs).collect()}
    for e, p in targets:
        cands = sorted((abs(q - p), q, g) for (f, q, g) in obs if f == e)
        expect = (cands[0][1], cands[0][2]) if cands else (None, None)
        assert got[(e, p)] == expect


def test_index_is_ratio_of_means_and_null_base(spark):
    rows = [("g", "a", 1970, 10.0), ("g", "a", 1980, 20.0), ("g", "b", 1970, 90.0), ("g", "b", 1980, 90.0),
            ("z", "c", 1970, 0.0), ("z", "c", 1980, 5.0), ("y", "d", 1980, 5.0)]
    df = spark.createDataFrame(rows, "grp string, entity_code string, period int, gdp_pc double")
    got = {(r.grp, r.period): r.idx for r in index_to_base(df, "grp", "period", "gdp_pc", 1970, "m").collect()}
    assert got[("g", 1970)] == 100.0 and got[("g", 1980)] == pytest.approx(110.0)
    assert got[("z", 1980)] is None and got[("y", 1980)] is None


def test_endpoint_growth_needs_both_endpoints(spark):
    panel = spark.createDataFrame(
        [("A", 1970, 10.0), ("A", 2023, 15.0), ("B", 2023, 5.0), ("C", 1970, 0.0), ("C", 2023, 1.0)],
        "entity_code string, period int, gdp_pc double")
    groups = spark.createDataFrame([("A", "high"), ("B", "low"), ("C", "low")], "entity_code string, grp string")
    out = endpoint_growth(panel, groups, 1970, 2023, "gdp_pc").collect()
    assert [(r.entity_code, r.growth_pct) for r in out] == [("A", 50.0)]


def _loess_numpy(x, y, span):
    n = len(x)
    q = int(np.floor(span * n + 1e-5))
    out = []
    for i in range(n):
        d = np.abs(x - x[i])
        if q < 1:
            out.append(None)
            continue
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else np.zeros(n)
        if (w > 0).sum() < 3:
            out.append(None)
            continue
        u = (x - x[i]) / h
        X = np.column_stack([np.ones(n), u, u * u])
        W = np.diag(w)
        beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ y)
        out.append(beta[0])
    return out


def test_loess_matches_numpy_on_gappy_series(spark):
    rng = random.Random(21)
    rows = []
    for e in ["A", "B", "C"]:
        years = sorted(rng.sample(range(1970, 2024), rng.randint(2, 40)))
        rows += [(e, yr, 100 + 3 * (yr - 1970) + rng.gauss(0, 10)) for yr in years]
    rows.append(("A", 1969, None))
    df = spark.createDataFrame(rows, "entity_code string, period int, gdp_pc double")
    got = {(r.entity_code, r.period): r.trend for r in loess_decompose(df, ["entity_code"], "period", "gdp_pc", 0.3).collect()}
    assert ("A", 1969) not in got
    for e in ["A", "B", "C"]:
        pts = sorted((p, v) for (f, p, v) in rows if f == e and v is not None)
        x = np.array([p for p, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        for (p, _), t in zip(pts, _loess_numpy(x, y, 0.3)):
            if t is None:
                assert got[(e, p)] is None
            else:
                assert got[(e, p)] == pytest.approx(t, rel=1e-9, abs=1e-7)


def test_loess_reproduces_quadratic(spark):
    rows = [("A", yr, 3.0 + 0.5 * (yr - 1970) - 0.02 * (yr - 1970) ** 2) for yr in range(1970, 2024)]
    df = spark.createDataFrame(rows, "entity_code string, period int, gdp_pc double")
    out = loess_decompose(df, ["entity_code"], "period", "gdp_pc").collect()
    assert len(out) == 54 and max(abs(r.residual) for r in out) < 1e-9


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up names exercising quoting, accents, blanks and a literal NA-like value.
    rows = [
        ("AAA", 'Name, with "quotes"', 1970, 1.0 / 3.0, None, 123456789012, 1e-300, "Región Ñ", "High ", None, 100.0),
        ("BBB", "Trailing  ", 1971, None, 42.5, None, float(2**53), "  lead", "Low", 0.1, None),
    ]
    df = spark.createDataFrame(rows, PANEL)
    path = f"{scratch}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, PANEL)
    assert back.schema == PANEL
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_panel_diff_labels_every_kind_of_change(spark):
    from panelwise.operators.panel import panel_diff

    schema = "entity_code string, period int, a double, b long"
    then = spark.createDataFrame(
        [("AAA", 2000, 1.0, 5), ("AAA", 2001, None, 5), ("AAA", 2002, 2.0, None), ("BBB", 2000, 3.0, 7),
         ("CCC", 2000, None, None)],
        schema,
    )
    now = spark.createDataFrame(
        [("AAA", 2000, 1.5, 5), ("AAA", 2001, 4.0, 5), ("AAA", 2002, None, None), ("DDD", 2000, 9.0, None),
         ("CCC", 2000, None, None)],
        schema,
    )
    got = {(r.entity_code, r.period, r.measure): (r.value_then, r.value_now, r.change, r.status)
           for r in panel_diff(then, now, ["a", "b"]).collect()}
    assert got == {
        ("AAA", 2000, "a"): (1.0, 1.5, 0.5, "revised"),
        ("AAA", 2001, "a"): (None, 4.0, None, "filled"),
        ("AAA", 2002, "a"): (2.0, None, None, "withdrawn"),
        ("BBB", 2000, "a"): (3.0, None, None, "dropped_row"),
        ("BBB", 2000, "b"): (7.0, None, None, "dropped_row"),
        ("DDD", 2000, "a"): (None, 9.0, None, "new_row"),
    }


def test_one_row_values_reach_every_row_and_empty_gives_null(spark):
    from panelwise.functions.columns import one_row_values

    rows = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, None)], "k int, x double")
    stats = one_row_values(rows.agg(F.avg("x").alias("m"), F.max("k").alias("top")))
    got = {r.k: (r.d, r.top) for r in rows.select("k", (F.col("x") - stats["m"]).alias("d"), stats["top"].alias("top")).collect()}
    assert got == {1: (-1.0, 3), 2: (1.0, 3), 3: (None, 3)}
    empty = one_row_values(rows.where(F.col("k") > 9).select("x"))
    assert rows.select(empty["x"].alias("e")).distinct().collect()[0].e is None
    with pytest.raises(Exception):
        rows.select(one_row_values(rows.select("x"))["x"].alias("e")).collect()


def _vertex_fit(x, y, v, q):
    d = np.abs(x - v)
    h = np.sort(d)[q - 1] if q else 0.0
    near = d < h
    if near.sum() < 3:
        return None
    w = (1 - (d[near] / h) ** 3) ** 3
    u = x[near] - v
    X = np.column_stack([np.ones(len(u)), u, u * u])
    beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], y[near] * np.sqrt(w), rcond=None)[0]
    return beta[0], beta[1]


def _interpolated_numpy(x, y):
    n, vertices = len(x), []

    def cut(inside, upper):
        if len(inside) > int(0.06 * n):
            v = inside[(len(inside) + 1) // 2 - 1]
            if v != upper:
                vertices.append(v)
                cut([p for p in inside if p <= v], v)
                cut([p for p in inside if p > v], upper)

    margin = 0.005 * (x[-1] - x[0])
    cut(list(x), x[-1] + margin)
    vertices = [x[0] - margin, *sorted(vertices), x[-1] + margin]
    fits = [_vertex_fit(x, y, v, int(0.3 * n + 1e-5)) for v in vertices]
    out = []
    for p in x:
        i = next(i for i in range(1, len(vertices)) if p <= vertices[i])
        if fits[i - 1] is None or fits[i] is None:
            out.append(None)
            continue
        (a, da), (b, db), w = fits[i - 1], fits[i], vertices[i] - vertices[i - 1]
        # The cubic through both values and slopes, from its four conditions.
        conditions = [[1, 0, 0, 0], [0, 1, 0, 0], [1, w, w * w, w**3], [0, 1, 2 * w, 3 * w * w]]
        out.append(np.polyval(np.linalg.solve(conditions, [a, da, b, db])[::-1], p - vertices[i - 1]))
    return out


def test_interpolated_loess_matches_numpy_at_every_length(spark):
    rng = random.Random(5)
    series = {f"n{n}": sorted(rng.sample(range(1900, 2024), n)) for n in [*range(1, 60), 100]}
    rows = [(e, yr, 100 + 3 * (yr - 1970) + rng.gauss(0, 10)) for e, years in series.items() for yr in years]
    df = spark.createDataFrame([*rows, ("n5", 1899, None)], "entity_code string, period int, gdp_pc double")
    out = loess_interpolated(df, ["entity_code"], "period", "gdp_pc").collect()
    got = {(r.entity_code, r.period): r.trend for r in out}
    assert len(out) == len(rows)
    for e in series:
        pts = [(p, v) for f, p, v in rows if f == e]
        x, y = np.array([p for p, _ in pts], dtype=float), np.array([v for _, v in pts])
        for (p, _), expected in zip(pts, _interpolated_numpy(x, y)):
            if expected is None:
                assert got[(e, p)] is None, (e, p)
            else:
                assert math.isclose(got[(e, p)], expected, rel_tol=1e-6), (e, p)


def test_interpolated_loess_keeps_a_quadratic(spark):
    df = spark.range(1970, 2024).select(F.lit("A").alias("e"), F.col("id").cast("int").alias("t"), F.pow(F.col("id") - 1980, F.lit(2)).alias("v"))
    assert max(abs(r.residual) for r in loess_interpolated(df, ["e"], "t", "v").collect()) < 1e-6
