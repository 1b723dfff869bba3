"""Welch, Shapiro-Wilk and least-squares inference for many groups at once.

Each test reduces its data with one grouped aggregation to sufficient
statistics (counts, means, variances, co-moments), so one job can run a test
for every group, window or scenario; p-values and critical values are then
column expressions on the small result.  Undefined statistics are NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    t_quantile,
    t_two_sided_p,
)
from panelwise.operators.ordering import exact_quantiles

# --------------------------------------------------------------------------
# Welch two-sample t test


def welch_test(
    df: DataFrame,
    value: str,
    group_col: str,
    levels: tuple[str, str],
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Welch's unequal-variance t test of mean(a) - mean(b), per ``by`` group.

    ``levels`` = (a, b) fixes the sign.  Returns t, df, p_value, ci_low,
    ci_high, mean_a, mean_b, n_a, n_b and reject (p < alpha); the test
    columns are NULL when a sample has fewer than two values or se = 0.
    """
    by = list(by)
    a, b = levels
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(value)
    is_a = ok & (F.col(group_col) == a)
    is_b = ok & (F.col(group_col) == b)
    stats = df.groupBy(*by).agg(
        F.count_if(is_a).cast("long").alias("n_a"),
        F.count_if(is_b).cast("long").alias("n_b"),
        F.avg(F.when(is_a, v)).alias("mean_a"),
        F.avg(F.when(is_b, v)).alias("mean_b"),
        F.var_samp(F.when(is_a, v)).alias("_va"),
        F.var_samp(F.when(is_b, v)).alias("_vb"),
    )
    return welch_from_moments(stats, by, alpha)


def welch_from_moments(stats: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Welch test columns from n_a, n_b, mean_a, mean_b, _va and _vb."""
    ra = F.col("_va") / F.col("n_a")
    rb = F.col("_vb") / F.col("n_b")
    se = F.sqrt(ra + rb)
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se > 0)
    diff = F.col("mean_a") - F.col("mean_b")
    t = F.when(valid, diff / se)
    dof = F.when(valid, (ra + rb) * (ra + rb) / (ra * ra / (F.col("n_a") - 1) + rb * rb / (F.col("n_b") - 1)))
    out = stats.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    crit = t_quantile(1.0 - alpha / 2.0, F.col("df"))
    out = out.withColumn("_half", crit * se)
    return out.select(
        *by,
        "t",
        "df",
        "p_value",
        F.when(valid, diff - F.col("_half")).alias("ci_low"),
        F.when(valid, diff + F.col("_half")).alias("ci_high"),
        "mean_a",
        "mean_b",
        "n_a",
        "n_b",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha)).alias("reject"),
    )


# --------------------------------------------------------------------------
# Shapiro-Wilk normality test (Royston 1992, 1995)

# Polynomial coefficients in u = 1/sqrt(n) correcting the largest weight, and
# the second largest weight for n > 5.
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transform of ln(1 - W): gamma, mean and log-sd for 4 <= n <= 11
# (polynomials in n) and for n >= 12 (polynomials in ln n).
_G = [-2.273, 0.459]
_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


# The approximation holds up to this many values.
LARGEST_SAMPLE = 5000


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Shapiro-Wilk W and its p-value per group (Royston's approximation).

    Only groups of up to 5000 values are ranked, since larger ones have no
    result; so ranks take one window of bounded size per group.  Each row gets its normal score m_i = Phi^-1((i - 3/8) / (n + 1/4)), and one
    grouped aggregation collects sum m_i^2, sum m_i x_i over the middle
    ranks, the two lowest and two highest values and the centred sum of
    squares.  W and p are NULL for n < 3, n > 5000 or constant values.
    """
    keys = list(by) or ["_all"]
    vals = df.select(*(by or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    small = sizes.where(F.col("_n") <= LARGEST_SAMPLE).alias("_s")
    same = [F.col(f"_v.{k}").eqNullSafe(F.col(f"_s.{k}")) for k in keys]
    ranked = vals.alias("_v").join(small, same).select("_v.*", "_n").withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys).orderBy("_x"))
    )
    i = F.col("_pos")
    n = F.col("_n")
    ranked = ranked.withColumn("_m", normal_quantile((i - 0.375) / (n + 0.25)))
    middle = (i > 2) & (i < n - 1)
    stats = ranked.groupBy(*keys).agg(
        F.sum(F.col("_m") * F.col("_m")).alias("_S"),
        F.sum(F.when(middle, F.col("_m") * F.col("_x"))).alias("_mx_mid"),
        F.max(F.when(i == 1, F.col("_x"))).alias("_x1"),
        F.max(F.when(i == 2, F.col("_x"))).alias("_x2"),
        F.max(F.when(i == n - 1, F.col("_x"))).alias("_xn1"),
        F.max(F.when(i == n, F.col("_x"))).alias("_xn"),
        F.max(F.when(i == n, F.col("_m"))).alias("_mn"),
        F.max(F.when(i == n - 1, F.col("_m"))).alias("_mn1"),
        F.var_pop("_x").alias("_varp"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
    )
    same = [F.col(f"_g.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    stats = sizes.alias("_g").join(stats.alias("_r"), same, "left").select("_g.*", *[f"_r.{c}" for c in stats.columns if c not in keys])
    return _shapiro_from_stats(stats.withColumnRenamed("_n", "n"), by)


def _shapiro_from_stats(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    n = F.col("n").cast("double")
    u = F.lit(1.0) / F.sqrt(n)
    S = F.col("_S")
    a_n = F.col("_mn") / F.sqrt(S) + _poly(_C1, u)
    a_n1 = F.col("_mn1") / F.sqrt(S) + _poly(_C2, u)
    big = n > 5
    phi = F.when(
        big,
        (S - 2 * F.col("_mn") ** 2 - 2 * F.col("_mn1") ** 2) / (1 - 2 * a_n**2 - 2 * a_n1**2),
    ).otherwise((S - 2 * F.col("_mn") ** 2) / (1 - 2 * a_n**2))
    # The second weight from each end is corrected only for n > 5; otherwise it
    # is m / sqrt(phi) like the middle ones.  For n = 3 the weights are exact.
    w_n1 = F.when(big, a_n1).otherwise(F.col("_mn1") / F.sqrt(phi))
    ax = (
        F.coalesce(F.col("_mx_mid"), F.lit(0.0)) / F.sqrt(phi)
        + a_n * (F.col("_xn") - F.col("_x1"))
        + w_n1 * (F.col("_xn1") - F.col("_x2"))
    )
    ax3 = F.lit(math.sqrt(0.5)) * (F.col("_xn") - F.col("_x1"))
    sst = F.col("_varp") * n
    valid = (n >= 3) & (n <= LARGEST_SAMPLE) & (F.col("_max") > F.col("_min"))
    w = F.when(n == 3, ax3 * ax3 / sst).otherwise(ax * ax / sst)
    w = F.when(valid, F.least(w, F.lit(1.0)))
    out = stats.withColumn("w", w)
    W = F.col("w")
    # n = 3: exact distribution.
    p3 = F.greatest(F.lit(6.0 / math.pi) * (F.asin(F.sqrt(W)) - F.lit(math.pi / 3.0)), F.lit(0.0))
    y = F.log1p(-W)
    gamma = _poly(_G, n)
    small_z = (-F.log(gamma - y) - _poly(_C3, n)) / F.exp(_poly(_C4, n))
    ln_n = F.log(n)
    large_z = (y - _poly(_C5, ln_n)) / F.exp(_poly(_C6, ln_n))
    p_small = F.when(y >= gamma, F.lit(1e-99)).otherwise(normal_upper_tail(small_z))
    p = F.when(n == 3, p3).when(n <= 11, p_small).otherwise(normal_upper_tail(large_z))
    out = out.withColumn("p_value", F.when(W.isNotNull(), F.when(W >= 1.0, F.lit(1.0)).otherwise(p)))
    return out.select(*by, F.col("n").cast("long").alias("n"), "w", "p_value")


# --------------------------------------------------------------------------
# Ordinary least squares with one regressor


def ols_moments(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: pairs used, means and centred co-moments of complete (x, y) pairs."""
    by = list(by)
    return df.groupBy(*by).agg(
        F.regr_count(y, x).cast("long").alias("n_used"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_avgy(y, x).alias("_my"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
    )


def ols_from_moments(m: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Slope, intercept and their inference from ``ols_moments`` columns.

    SSE = max(Syy - Sxy^2 / Sxx, 0) and s^2 = SSE / (n - 2).  With constant x
    every estimate is NULL; with n < 3 the standard errors, tests, intervals
    and adjusted R^2 are NULL.
    """
    by = list(by)
    n = F.col("n_used").cast("double")
    sxx, syy, sxy = F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    has_fit = (F.col("n_used") >= 1) & (sxx > 0)
    slope = F.when(has_fit, sxy / sxx)
    intercept = F.when(has_fit, F.col("_my") - slope * F.col("_mx"))
    sse = F.when(has_fit, F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)))
    r2 = F.when(has_fit & (syy > 0), F.lit(1.0) - sse / syy)
    infer = has_fit & (F.col("n_used") >= 3)
    s2 = F.when(infer, sse / (n - 2))
    out = m.select(
        *by,
        "n_used",
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        F.when(infer, F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - 2)).alias("adj_r2"),
        F.sqrt(s2 / sxx).alias("se_slope"),
        F.sqrt(s2 * (F.lit(1.0) / n + F.col("_mx") * F.col("_mx") / sxx)).alias("se_intercept"),
        F.when(infer, n - 2).alias("dof"),
        "_mx",
        "_sxx",
        s2.alias("_s2"),
    )
    out = out.withColumn("_crit", t_quantile(1.0 - alpha / 2.0, F.col("dof")))
    for term in ("slope", "intercept"):
        est, se = F.col(term), F.col(f"se_{term}")
        t = F.when(se > 0, est / se)
        out = out.withColumn(f"t_{term}", t)
        out = out.withColumn(f"p_{term}", t_two_sided_p(F.col(f"t_{term}"), F.col("dof")))
        out = out.withColumn(f"ci_low_{term}", est - F.col("_crit") * se)
        out = out.withColumn(f"ci_high_{term}", est + F.col("_crit") * se)
    return out


def ols_fit(df: DataFrame, y: str, x: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Two rows per group, term 'intercept' and 'slope', with tests and intervals."""
    by = list(by)
    fit = ols_from_moments(ols_moments(df, y, x, by), by, alpha)
    terms = []
    for term in ("intercept", "slope"):
        terms.append(
            fit.select(
                *by,
                F.lit(term).alias("term"),
                F.col("n_used").alias("n"),
                F.col(term).alias("estimate"),
                F.col(f"se_{term}").alias("std_error"),
                F.col(f"t_{term}").alias("t"),
                F.col(f"p_{term}").alias("p_value"),
                F.col(f"ci_low_{term}").alias("ci_low"),
                F.col(f"ci_high_{term}").alias("ci_high"),
                "r2",
                "adj_r2",
            )
        )
    return terms[0].unionByName(terms[1])


def ols_summary(df: DataFrame, y: str, x: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """One row per group: n_used, slope, intercept, r2 and the slope p-value."""
    by = list(by)
    fit = ols_from_moments(ols_moments(df, y, x, by), by, alpha)
    return fit.select(*by, "n_used", "slope", "intercept", "r2", F.col("p_slope").alias("p_value"))


def ols_residuals(
    df: DataFrame, y: str, x: str, key: Sequence[str], n_extreme: int = 3
) -> DataFrame:
    """Fitted values and residuals of the line, flagging the largest |residual|.

    The coefficients reach every row as one scalar subquery.  The
    ``n_extreme`` largest absolute residuals (ties by ``key`` ascending) come
    from a distributed top-k (per-partition limits, then a merge of at most
    partitions x k rows) and are joined back as a broadcast of k rows.
    """
    key = list(key)
    used = df.where(F.col(y).isNotNull() & F.col(x).isNotNull() & ~F.isnan(y) & ~F.isnan(x))
    coef = one_row_values(ols_from_moments(ols_moments(used, y, x), []).select("intercept", "slope"))
    fitted = used.withColumn("fitted", coef["intercept"] + coef["slope"] * F.col(x))
    fitted = fitted.withColumn("residual", F.col(y) - F.col("fitted"))
    order = [F.abs(F.col("residual")).desc_nulls_last(), *[F.col(k).asc() for k in key]]
    top = fitted.orderBy(*order).limit(n_extreme).select(*key, F.lit(True).alias("_top"))
    out = fitted.join(F.broadcast(top), on=key, how="left")
    return out.select(
        *key, x, y, "fitted", "residual", F.coalesce("_top", F.lit(False)).alias("is_extreme")
    )


def ols_log_band(
    df: DataFrame,
    y: str,
    x: str,
    points: int = 80,
    y_limits: tuple[float, float] | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Line of ``y`` on log10(``x``) with a confidence band for the mean.

    Fit rows need x > 0 (and y within ``y_limits`` when given).  The grid
    holds ``points`` values of u = log10(x) evenly spaced over the fitted
    range, ends included; no rows when the fit is undefined.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) > 0) & ~F.isnan(y))
    if y_limits is not None:
        rows = rows.where(F.col(y).between(y_limits[0], y_limits[1]))
    rows = rows.withColumn("_u", F.log10(x))
    m = rows.agg(
        F.regr_count(y, "_u").cast("long").alias("n_used"),
        F.regr_avgx(y, "_u").alias("_mx"),
        F.regr_avgy(y, "_u").alias("_my"),
        F.regr_sxx(y, "_u").alias("_sxx"),
        F.regr_syy(y, "_u").alias("_syy"),
        F.regr_sxy(y, "_u").alias("_sxy"),
        F.min("_u").alias("_umin"),
        F.max("_u").alias("_umax"),
    )
    fit = ols_from_moments(m, ["_umin", "_umax"], alpha).where((F.col("n_used") >= 3) & (F.col("_sxx") > 0))
    step = (F.col("_umax") - F.col("_umin")) / F.lit(float(points - 1))
    # The fit is at most one row; the grid is generated from it in place.
    band = fit.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    u = F.when(F.col("point") == points, F.col("_umax")).otherwise(
        F.col("_umin") + (F.col("point") - 1).cast("double") * step
    )
    band = band.withColumn("_g", u)
    fitted = F.col("intercept") + F.col("slope") * F.col("_g")
    se = F.sqrt(F.col("_s2") * (F.lit(1.0) / F.col("n_used") + (F.col("_g") - F.col("_mx")) ** 2 / F.col("_sxx")))
    band = band.withColumn("fitted", fitted).withColumn("_se", se)
    return band.select(
        "point",
        F.pow(F.lit(10.0), F.col("_g")).alias("x"),
        "fitted",
        (F.col("fitted") - F.col("_crit") * F.col("_se")).alias("ci_low"),
        (F.col("fitted") + F.col("_crit") * F.col("_se")).alias("ci_high"),
    )


# Below this share of the whole spread, what a unit leaves behind is summed again instead of subtracted.
LEAST_REMAINDER = 1e-6


def leave_one_out_ols(df: DataFrame, y: str, x: str, unit: str, alpha: float = 0.05) -> DataFrame:
    """Refit the line without each unit, for every unit at once.

    One aggregation gives each unit's count, means and centred co-moments,
    a second the totals; removing a unit from the totals inverts the
    pairwise combination of co-moments (Chan et al.).  The totals reach every
    unit's row as one scalar subquery.  Where a unit holds nearly all of the
    spread, subtracting would leave rounding errors, so the others are summed
    again; there are three such units at most.
    """
    used = df.where(F.col(y).isNotNull() & F.col(x).isNotNull() & ~F.isnan(y) & ~F.isnan(x))
    per = used.groupBy(unit).agg(
        F.count(F.lit(1)).cast("long").alias("_nb"),
        F.avg(x).alias("_mxb"),
        F.avg(y).alias("_myb"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("_sxxb"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_syyb"),
        (F.covar_pop(x, y) * F.count(F.lit(1))).alias("_sxyb"),
    )
    # Totals and the all-unit slope from one aggregation.
    tot = ols_from_moments(ols_moments(used, y, x), ["_my", "_syy", "_sxy"]).select(
        F.col("n_used").alias("_nt"),
        F.col("_mx").alias("_mxt"),
        F.col("_my").alias("_myt"),
        F.col("_sxx").alias("_sxxt"),
        F.col("_syy").alias("_syyt"),
        F.col("_sxy").alias("_sxyt"),
        F.col("slope").alias("_slope_all"),
    )
    j = per.select("*", *[v.alias(k) for k, v in one_row_values(tot).items()])
    na = F.col("_nt") - F.col("_nb")
    naf = na.cast("double")
    nb = F.col("_nb").cast("double")
    nt = F.col("_nt").cast("double")
    mxa = F.when(na > 0, (nt * F.col("_mxt") - nb * F.col("_mxb")) / naf)
    mya = F.when(na > 0, (nt * F.col("_myt") - nb * F.col("_myb")) / naf)
    dx = F.col("_mxb") - mxa
    dy = F.col("_myb") - mya
    c = naf * nb / nt
    m = j.select(
        unit,
        na.cast("long").alias("n_used"),
        mxa.alias("_mx"),
        mya.alias("_my"),
        F.when(na > 0, F.when(F.col("_sxxt") > 0, F.col("_sxxt") - F.col("_sxxb") - c * dx * dx).otherwise(0.0)).alias("_sxx"),
        F.when(na > 0, F.when(F.col("_syyt") > 0, F.col("_syyt") - F.col("_syyb") - c * dy * dy).otherwise(0.0)).alias("_syy"),
        F.when(na > 0, F.col("_sxyt") - F.col("_sxyb") - c * dx * dy).alias("_sxy"),
        "_slope_all",
        "_sxxt",
        "_syyt",
    )
    dominant = (F.col("n_used") > 0) & (
        (F.col("_sxx") < F.lit(LEAST_REMAINDER) * F.col("_sxxt")) | (F.col("_syy") < F.lit(LEAST_REMAINDER) * F.col("_syyt"))
    )
    left_out = m.where(dominant).select(F.col(unit).alias("_out"), "_slope_all")
    others = used.join(F.broadcast(left_out), F.col(unit) != F.col("_out"))
    again = ols_moments(others, y, x, ["_out", "_slope_all"]).withColumnRenamed("_out", unit)
    m = m.where(~F.coalesce(dominant, F.lit(False))).drop("_sxxt", "_syyt").unionByName(again)
    fit = ols_from_moments(m, [unit, "_slope_all"], alpha)
    return fit.select(
        unit,
        "n_used",
        "slope",
        "r2",
        F.col("p_slope").alias("p_value"),
        (F.col("slope") - F.col("_slope_all")).alias("slope_shift"),
    )


def regression_report(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row about the line of ``y`` on ``x``: residual quartiles, residual error, R^2 and the F test.

    Rows without either value are counted as dropped.  The F test of a line
    with one regressor is the slope's t test squared, so it has its p-value.
    """
    fit = ols_from_moments(ols_moments(df.where(F.col(y).isNotNull() & F.col(x).isNotNull()), y, x), [])
    line = one_row_values(fit.select("intercept", "slope"))
    residuals = df.select((F.col(y) - line["intercept"] - line["slope"] * F.col(x)).alias("_r"))
    ends = residuals.agg(F.min("_r").alias("res_min"), F.max("_r").alias("res_max"))
    quartiles = exact_quantiles(residuals, "_r", {"res_q1": 0.25, "res_median": 0.5, "res_q3": 0.75}).drop("n")
    around = {**one_row_values(ends), **one_row_values(quartiles)}
    rows = one_row_values(df.agg(F.count("*").alias("n")))["n"]
    s2 = F.col("_s2")
    return fit.select(
        F.col("n_used").alias("n"),
        (rows - F.col("n_used")).alias("n_dropped"),
        "intercept",
        "slope",
        *[around[c].alias(c) for c in ("res_min", "res_q1", "res_median", "res_q3", "res_max")],
        F.sqrt(s2).alias("residual_se"),
        F.col("dof").cast("long").alias("df"),
        "r2",
        "adj_r2",
        F.when(s2 > 0, F.col("slope") * F.col("slope") * F.col("_sxx") / s2).alias("f"),
        F.when(s2 > 0, F.col("p_slope")).alias("f_p_value"),
    )


def grouped_slope_test(df: DataFrame, y: str, x: str, group: str, unit: str, alpha: float = 0.05) -> DataFrame:
    """One row: the common slope of ``y`` on ``x`` within groups, with errors clustered by ``unit``.

    Both values are taken relative to their group's mean, so levels that differ
    between groups do not count; group means are sent to the rows, since the
    groups are few.
    """
    used = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    means = used.groupBy(group).agg(F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.min(x).alias("_low"), F.max(x).alias("_high"))
    same = F.col(f"_u.{group}").eqNullSafe(F.col(f"_g.{group}"))
    # A group of equal values has no spread, whatever the rounding of its mean.
    dx = F.when(F.col("_low") == F.col("_high"), 0.0).otherwise(F.col(x) - F.col("_mx"))
    centred = used.alias("_u").join(F.broadcast(means).alias("_g"), same).select(
        F.col(f"_u.{group}").alias("_group"), F.col(unit).alias("_unit"), dx.alias("_x"), (F.col(y) - F.col("_my")).alias("_y")
    )
    sums = one_row_values(centred.agg(F.sum(F.col("_x") * F.col("_y")).alias("xy"), F.sum(F.col("_x") * F.col("_x")).alias("xx")))
    slope = F.when(sums["xx"] > 0, sums["xy"] / sums["xx"])
    units = centred.groupBy("_unit").agg(F.sum(F.col("_x") * (F.col("_y") - slope * F.col("_x"))).alias("_s"), F.count(F.lit(1)).alias("_n"))
    groups = one_row_values(centred.agg(F.count_distinct("_group").alias("n")))["n"]
    total = units.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_used"), F.count(F.lit(1)).alias("_units"), F.sum(F.col("_s") * F.col("_s")).alias("_meat"))
    total = total.select("*", groups.alias("_groups"), slope.alias("slope"), sums["xx"].alias("_xx"))
    n, g, r = F.col("n_used"), F.col("_units"), F.col("_groups")
    valid = F.col("slope").isNotNull() & (g >= 2) & (n > r + 1)
    error = F.when(valid, F.sqrt(g / (g - 1) * (n - 1) / (n - r - 1) * F.col("_meat")) / F.col("_xx"))
    out = total.withColumn("std_error", error).withColumn("_df", F.when(valid, (g - 1).cast("double")))
    out = out.withColumn("t", F.when(F.col("std_error") > 0, F.col("slope") / F.col("std_error")))
    half = t_quantile(1.0 - alpha / 2.0, F.col("_df")) * F.col("std_error")
    return out.select(
        n.cast("long").alias("n_used"), r.cast("long").alias("n_groups"), g.cast("long").alias("n_units"), "slope", "std_error", "t",
        t_two_sided_p(F.col("t"), F.col("_df")).alias("p_value"), (F.col("slope") - half).alias("ci_low"), (F.col("slope") + half).alias("ci_high"),
    )
