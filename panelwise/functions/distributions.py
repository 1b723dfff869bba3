"""Distribution functions as Spark column expressions.

The special functions come from Apache Commons Math, which ships with Spark,
and are called through ``try_reflect`` so that they run inside the JVM next to
the data.  ``try_reflect`` returns NULL instead of failing on NULL or invalid
arguments, and returns a string, which is cast back to double here.

Only aggregated results (one row per test or fit) go through these functions,
so the reflective call cost is negligible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Newton steps for the Student t quantile; iterates approach the root from
# below and converge monotonically (the two-sided tail is convex in t > 0).
_T_QUANTILE_STEPS = 60


def _d(c: Column | float | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta function I_x(a, b)."""
    return _reflect(_BETA, "regularizedBeta", _d(x), _d(a), _d(b))


def log_gamma(x: Column) -> Column:
    return _reflect(_GAMMA, "logGamma", _d(x))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z)."""
    return F.lit(0.5) * _reflect(_ERF, "erfc", _d(-z / F.lit(math.sqrt(2.0))))


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z), accurate in the far upper tail."""
    return F.lit(0.5) * _reflect(_ERF, "erfc", _d(z / F.lit(math.sqrt(2.0))))


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal distribution function."""
    return F.lit(math.sqrt(2.0)) * _reflect(_ERF, "erfInv", _d(F.lit(2.0) * p - F.lit(1.0)))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t = _d(t)
    df = _d(df)
    x = df / (df + t * t)
    return F.when(df > 0, regularized_beta(x, df / 2.0, F.lit(0.5)))


def _t_density(t: Column, df: Column, log_norm: Column) -> Column:
    return F.exp(log_norm - (df + 1.0) / 2.0 * F.log1p(t * t / df))


def t_quantile(prob: float, df: Column) -> Column:
    """Quantile of Student's t at ``prob`` (> 0.5), e.g. 0.975 for a 95% interval.

    Solves two_sided_p(t) = 2 (1 - prob) by Newton's method started from the
    normal quantile, all inside one higher-order ``aggregate`` expression.
    """
    if not 0.5 < prob < 1.0:
        raise ValueError("prob must lie in (0.5, 1)")
    alpha = 2.0 * (1.0 - prob)
    df = _d(df)
    z = F.lit(math.sqrt(2.0)) * F.lit(_erfinv_py(2.0 * prob - 1.0))
    log_norm = (
        log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0) - 0.5 * F.log(df * F.lit(math.pi))
    )

    def step(t: Column, _i: Column) -> Column:
        p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
        return t + (p - F.lit(alpha)) / (F.lit(2.0) * _t_density(t, df, log_norm))

    root = F.aggregate(F.sequence(F.lit(1), F.lit(_T_QUANTILE_STEPS)), z.cast("double"), step)
    # Beyond 1e7 degrees of freedom the first Cornish-Fisher term is exact to
    # double precision, while the Newton iteration loses accuracy.
    z_c = z.cast("double")
    limit = z_c + (z_c * z_c * z_c + z_c) / (F.lit(4.0) * df)
    return F.when(df > 1e7, limit).when(df > 0, root)


def _erfinv_py(y: float) -> float:
    """Inverse error function for a Python constant (bisection on math.erf)."""
    lo, hi = -6.0, 6.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if math.erf(mid) < y:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
