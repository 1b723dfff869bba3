"""Models of single series: a drifting level with its uncertainty, and breaks in a growth path.

Spark gathers each unit's points into one row of arrays, since a series has at
most one point per period; NumPy then works on many series of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import nan_to_null, one_row_values

# A mean squared residual below this is a perfect fit but for rounding.
PERFECT = 1e-12
# Sums of squares within this share of each other are equal but for rounding.
EQUAL = 1e-9


def _series(rows: DataFrame, unit: str, period: str, value: str) -> DataFrame:
    points = F.array_sort(F.collect_list(F.struct(F.col(period).alias("at"), F.col(value).alias("value"))))
    return rows.groupBy(unit).agg(points.alias("_points")).select(unit, F.col("_points.at").alias("_at"), F.col("_points.value").alias("_values"))


def drift_and_noise(rows: DataFrame, value: str, unit: str, period: str) -> DataFrame:
    """One row: the yearly variance of the true level and the variance of an observation around it.

    Successive observations of a unit, d periods apart, differ by a square of
    ``drift`` * d + 2 * ``noise`` on average; both come from the least-squares
    line, or from the part of it that isn't negative.  NULL without any pair.
    """
    series = Window.partitionBy(unit).orderBy(period)
    change = F.col(value) - F.lag(value).over(series)
    pairs = rows.where(F.col(value).isNotNull()).select(
        (F.col(period) - F.lag(period).over(series)).cast("double").alias("_d"), (change * change).alias("_sq")
    ).where(F.col("_sq").isNotNull())
    line = pairs.agg(
        F.regr_slope("_sq", "_d").alias("slope"), F.regr_intercept("_sq", "_d").alias("intercept"), F.avg("_sq").alias("mean"),
        (F.sum(F.col("_d") * F.col("_sq")) / F.sum(F.col("_d") * F.col("_d"))).alias("through_origin"),
    )
    flat = F.col("slope").isNull() | F.isnan("slope") | (F.col("slope") < 0)
    return line.select(
        F.when(F.col("mean").isNull(), None).when(flat, 0.0).when(F.col("intercept") < 0, F.col("through_origin")).otherwise(F.col("slope")).alias("drift"),
        F.when(F.col("mean").isNull(), None).when(flat, F.col("mean") / 2).when(F.col("intercept") < 0, 0.0).otherwise(F.col("intercept") / 2).alias("noise"),
    )


def _join_estimates(a: np.ndarray, var_a: np.ndarray, b: np.ndarray, var_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best mix of two independent estimates; an infinite variance means no estimate, two exact ones are equal."""
    with np.errstate(invalid="ignore", divide="ignore"):
        share = np.where(np.isinf(var_a), 0.0, np.where(np.isinf(var_b), 1.0, var_b / (var_a + var_b)))
        share = np.where((var_a == 0) & (var_b == 0), 1.0, share)
        variance = np.where(np.isinf(var_a), var_b, var_a * share)
    return share * a + (1 - share) * b, variance


def _levels(values: np.ndarray, at: np.ndarray, drift: float, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Level and error variance at every point of many series (rows) from all their observations."""

    def sweep(columns: range, with_own: bool):
        level, variance = np.zeros(len(values)), np.full(len(values), np.inf)
        last = columns[0]
        found = np.zeros(values.shape), np.zeros(values.shape)
        for k in columns:
            variance = variance + drift * np.abs(at[:, k] - at[:, last])
            seen = ~np.isnan(values[:, k])
            mixed = _join_estimates(level, variance, np.where(seen, values[:, k], 0.0), np.where(seen, noise, np.inf))
            found[0][:, k], found[1][:, k] = mixed if with_own else (level, variance)
            level, variance = mixed
            last = k
        return found

    n = values.shape[1]
    return _join_estimates(*sweep(range(n), True), *sweep(range(n - 1, -1, -1), False))


def level_estimates(rows: DataFrame, value: str, unit: str = "entity_code", period: str = "period") -> DataFrame:
    """The true level of ``value`` at every row with its standard error, from all observations of the unit.

    The level moves by an independent step each period and is observed with an
    independent error; the variances of both are shared by all units.  The
    estimate is the linear unbiased one of least variance: what the earlier and
    the later observations tell is carried forward and backward and combined.
    Units without an observation get NULL, and all do if none has two.
    """
    rows = rows.select(unit, period, nan_to_null(value).alias(value))
    shared = one_row_values(drift_and_noise(rows, value, unit, period))
    series = _series(rows, unit, period, value).select("*", shared["drift"].alias("_drift"), shared["noise"].alias("_noise"))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sizes = batch["_at"].map(len).to_numpy()
            there = np.arange(sizes.max()) < sizes[:, None]
            values, at = np.full(there.shape, np.nan), np.zeros(there.shape)
            values[there] = np.concatenate(batch["_values"].to_list()).astype(float)
            at[there] = np.concatenate(batch["_at"].to_list())
            at = np.where(there, at, at.max(axis=1, keepdims=True))
            drift, noise = batch[["_drift", "_noise"]].iloc[0].astype(float)
            level, variance = _levels(values, at, drift, noise)
            unknown = np.isnan(values).all(axis=1, keepdims=True) | np.isnan(drift)
            level, error = (np.where(unknown, np.nan, x)[there] for x in (level, np.sqrt(variance)))
            yield pd.DataFrame({
                unit: np.repeat(batch[unit].to_numpy(), sizes), period: at[there].astype("int32"), value: values[there], "level": level, "std_error": error,
            })

    key = f"{unit} {rows.schema[unit].dataType.simpleString()}, {period} int"
    out = series.mapInPandas(estimate, f"{key}, {value} double, level double, std_error double")
    return out.select(unit, period, *[nan_to_null(c).alias(c) for c in (value, "level", "std_error")])


def _run_fits(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared residuals and slope of the line through points i to j - 1, for every i and j."""
    n = len(x)
    x, y = x - x.mean(), y - y.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)
    sx, sy, sxx, sxy, syy = sums[:, None, :] - sums[:, :, None]
    size = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    m = np.maximum(size, 1)
    sxx, sxy, syy = sxx - sx * sx / m, sxy - sx * sy / m, syy - sy * sy / m
    fits = (size >= least) & (size > 1)
    slope = np.divide(sxy, sxx, out=np.zeros_like(sxx), where=fits)
    return np.where(size >= least, np.maximum(syy - slope * sxy, 0.0), np.inf), slope


def path_runs(x: np.ndarray, y: np.ndarray, least: int) -> list[tuple[int, int, float]]:
    """Cut a series into runs with a line each; returns (first point, end, slope) of every run.

    Dynamic programming finds the least squared residuals for each number of
    runs; the number is chosen with a penalty of 3 ln n for each.  Of equal cuts
    the one with fewer runs wins, then the earlier first cut that differs.
    """
    n = len(x)
    most = max(1, n // least)
    cost, slope = _run_fits(x, y, least if most > 1 else 1)
    # rest[k][i]: least squared residuals of the points from i on, in k runs.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(most):
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    best, runs = np.inf, 1
    for k in range(1, most + 1):
        score = n * np.log(max(rest[k][0] / n, PERFECT)) + 3 * k * np.log(n)
        if score < best - EQUAL:
            best, runs = score, k
    allowed = max(rest[runs][0] * (1 + EQUAL), n * PERFECT)
    found, start = [], 0
    for left in range(runs - 1, -1, -1):
        whole = cost[start] + rest[left]
        end = int(np.argmax(whole <= max(allowed, whole.min())))
        allowed -= cost[start, end]
        found.append((start, end, slope[start, end]))
        start = end
    return found


def growth_breaks(rows: DataFrame, value: str, least: int = 8, unit: str = "entity_code", period: str = "period") -> DataFrame:
    """The runs of steady growth in each unit's series, with the yearly growth of each.

    Uses the points with a positive ``value``; a run has at least ``least`` of
    them, unless the series is too short to be cut.
    """
    logs = rows.where(nan_to_null(value) > 0).select(unit, period, F.log10(value).alias("_log"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (code, number, at[start], at[end - 1], end - start, (10.0**slope - 1) * 100 if end - start > 1 else None)
                for code, at, logs in zip(batch[unit], batch["_at"], batch["_values"])
                for number, (start, end, slope) in enumerate(path_runs(np.asarray(at, float), np.asarray(logs, float), least), 1)
            ]
            yield pd.DataFrame(found, columns=[unit, "segment", "start_period", "end_period", "n_points", "growth_pct"])

    key = f"{unit} {rows.schema[unit].dataType.simpleString()}"
    out = _series(logs, unit, period, "_log").mapInPandas(cut, f"{key}, segment int, start_period int, end_period int, n_points long, growth_pct double")
    return out.withColumn("growth_pct", nan_to_null("growth_pct"))
