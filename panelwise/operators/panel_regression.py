"""Regressions over a whole panel: several regressors with unit and period effects, and a line that resists extreme rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.columns import null_if_nan_or_null, one_row_values
from panelwise.functions.distributions import t_quantile, t_two_sided_p
from panelwise.operators.inference import ols_from_moments, ols_moments
from panelwise.operators.ordering import exact_quantiles

# What effects leave of a regressor is rounding below this share of its sum of squares.
ROUNDING = 1e-20
# Regressors whose correlation matrix has a smaller eigenvalue depend on each other.
DEPENDENT = 1e-12
# A fit with a smaller share of unexplained squares is perfect.
PERFECT = 1e-14


def two_way_slopes(rows: DataFrame, y: str, regressors: Sequence[str], unit: str = "entity_code", period: str = "period", alpha: float = 0.05) -> DataFrame:
    """Least squares of ``y`` on the regressors with an effect for every unit and every period, errors clustered by unit.

    One row per regressor.  Unit effects vanish by centring each unit's rows,
    which Spark gathers in one place (at most one row per period).  Period
    effects are few: their cross products, a matrix of the size of the number of
    periods, are summed over all units and solved once.  A second pass takes both
    effects out of the rows and leaves one small matrix per unit.  Without unique
    slopes all but the counts is NULL.
    """
    names = [*regressors, y]
    spark, k = rows.sparkSession, len(regressors)
    used = rows.where(~_any(null_if_nan_or_null(c) for c in names)).select(unit, period, *[F.col(c).cast("double") for c in names])
    series = used.groupBy(unit).agg(F.collect_list(F.struct(period, *names)).alias("_rows")).select(
        F.col(f"_rows.{period}").alias("_at"), *[F.col(f"_rows.{c}").alias(c) for c in names]
    )
    periods = np.array(sorted(r[0] for r in used.select(period).distinct().collect()))

    def centred(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at, *values in zip(batch["_at"], *(batch[c] for c in names)):
            values = np.column_stack(values)
            yield np.searchsorted(periods, at), values - values.mean(axis=0)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(periods), len(periods) + k + 1))
        for batch in batches:
            for at, values in centred(batch):
                total[at, at] += 1
                total[np.ix_(at, at)] -= 1 / len(at)
                total[at, len(periods):] += values
        yield pd.DataFrame({"_line": np.arange(len(periods)), "_sums": list(total)})

    lines = series.mapInPandas(products, "_line int, _sums array<double>").select("_line", F.posexplode("_sums").alias("_column", "_sum"))
    system = np.zeros((len(periods), len(periods) + k + 1))
    for line, column, total in lines.groupBy("_line", "_column").agg(F.sum("_sum")).collect():
        system[line, column] = total
    effects = np.linalg.pinv(system[:, : len(periods)], rcond=1e-12, hermitian=True) @ system[:, len(periods):] if len(periods) else system

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at, values in centred(batch):
                left = values - (effects[at] - effects[at].mean(axis=0))
                found.append((len(at), (left.T @ left).ravel()))
            yield pd.DataFrame(found, columns=["_n", "_products"])

    units = series.mapInPandas(remainders, "_n long, _products array<double>")
    cells = [(i, j) for i in range(k + 1) for j in range(k + 1)]
    product = {cell: F.col("_products")[i] for i, cell in enumerate(cells)}
    sums = units.agg(F.count("*"), F.sum("_n"), *[F.sum(product[cell]) for cell in cells]).first()
    groups, n = sums[0], sums[1] or 0
    squares = np.array(used.agg(*[F.sum(F.col(c) * F.col(c)) for c in names]).first(), dtype=float)
    both = np.array(sums[2:], dtype=float).reshape(k + 1, k + 1)
    unique = n > 0 and bool(np.all(np.diag(both)[:k] > ROUNDING * squares[:k]))
    if unique:
        scale = np.sqrt(np.diag(both)[:k])
        related = both[:k, :k] / np.outer(scale, scale)
        unique = np.linalg.eigvalsh(related)[0] > DEPENDENT
    schema = "term string, n_used long, n_entities long, estimate double, std_error double, _df double"
    if not unique:
        found = [(c, n, groups, None, None, None) for c in regressors]
    else:
        slopes = np.linalg.solve(related, both[:k, k] / scale) / scale
        unexplained = both[k, k] - slopes @ both[:k, k]
        scores = [product[i, k] - sum((product[i, j] * float(slopes[j]) for j in range(k)), F.lit(0.0)) for i in range(k)]
        scored = units.select(*[(s / float(scale[i])).alias(f"_s{i}") for i, s in enumerate(scores)])
        middle = scored.agg(*[F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")) for i in range(k) for j in range(k)]).first()
        inverse = np.linalg.inv(related)
        variance = np.diag(inverse @ np.array(middle, dtype=float).reshape(k, k) @ inverse) / scale**2
        if both[k, k] <= ROUNDING * squares[k] or unexplained <= PERFECT * both[k, k]:
            variance = np.zeros(k)
        errors = np.sqrt(variance * groups / (groups - 1)) if groups > 1 else [None] * k
        found = [
            (c, n, groups, float(b), None if e is None else float(e), float(groups - 1)) for c, b, e in zip(regressors, slopes, errors)
        ]
    out = spark.createDataFrame(found, schema).withColumn("t", F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error")))
    half = t_quantile(1.0 - alpha / 2.0, F.col("_df")) * F.col("std_error")
    return out.select(
        "term", "n_used", "n_entities", "estimate", "std_error", "t", t_two_sided_p(F.col("t"), F.col("_df")).alias("p_value"),
        (F.col("estimate") - half).alias("ci_low"), (F.col("estimate") + half).alias("ci_high"),
    )


def _any(conditions) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


# Makes the median deviation of a normal sample its standard deviation.
NORMAL_MEDIAN = 0.6745


def resistant_line(rows: DataFrame, y: str, x: str, bend: float = 1.345, reach: float = 2.5, steps: int = 100) -> DataFrame:
    """The line of ``y`` on ``x`` that no extreme row can pull, beside the least-squares slope.

    Residuals count squared up to ``bend`` robust deviations and linearly
    beyond; rows further than ``reach`` robust deviations from the median of
    ``x`` weigh less.  Each pass over the rows judges two lines: the exact one
    if no residual changed sides, and one from reweighted rows, which always
    improves.  The better one goes on, until the line settles.
    """
    used = rows.where(~_any(null_if_nan_or_null(c) for c in (x, y))).select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    plain = ols_from_moments(ols_moments(used, "_y", "_x"), []).select("n_used", "slope", "intercept").first()
    schema = "n long, intercept double, slope double, ols_slope double, n_reduced long"
    if plain["slope"] is None:
        return rows.sparkSession.createDataFrame([(plain["n_used"], None, None, None, None)], schema)
    residual = F.col("_y") - plain["intercept"] - plain["slope"] * F.col("_x")

    def median(value: Column) -> float:
        return exact_quantiles(used.select(value.alias("_m")), "_m", {"median": 0.5}).first()["median"]

    spread = median(F.abs(residual)) / NORMAL_MEDIAN
    size = used.agg(F.max(F.abs("_y"))).first()[0]
    if spread <= size * 1e-14:
        return rows.sparkSession.createDataFrame([(plain["n_used"], plain["intercept"], plain["slope"], plain["slope"], 0)], schema)
    middle = median(F.col("_x"))
    far = F.abs(F.col("_x") - middle)
    width = median(far) / NORMAL_MEDIAN
    weight = F.when(far > reach * width, reach * width / far).otherwise(1.0) if width > 0 else F.lit(1.0)
    c = bend * spread
    # Work around the median of x and the first line, so that sums stay small.
    points = used.select((F.col("_x") - middle).alias("_x"), residual.alias("_y"), weight.alias("_v"))

    def sums_at(lines: list[tuple[float, float]]) -> list:
        judged = []
        for a, b in lines:
            e = F.col("_y") - a - b * F.col("_x")
            inside, v = F.abs(e) <= c, F.col("_v")
            loss = v * F.when(inside, e * e / 2).otherwise(c * F.abs(e) - c * c / 2)
            fields = [F.sum(loss)]
            for w in (F.when(inside, v).otherwise(0.0), v * F.when(inside, 1.0).otherwise(c / F.abs(e))):
                fields += [F.sum(w), F.sum(w * F.col("_x")), F.sum(w * F.col("_x") * F.col("_x"))]
            pull = v * F.when(inside, e).otherwise(c * F.signum(e))
            judged.append(F.array(*fields, F.sum(pull), F.sum(pull * F.col("_x")), F.sum(F.when((v < 1) | ~inside, 1.0).otherwise(0.0))))
        return list(points.agg(*judged).first())

    line, best = (0.0, 0.0), None
    tried = [line]
    for _ in range(steps):
        judged = sums_at(tried)
        better = min(range(len(tried)), key=lambda i: judged[i][0])
        if best is not None and judged[better][0] >= best[0] * (1 - 1e-15):
            # As good but for rounding: the step from the exact equations is the more precise end.
            if judged[0][0] <= best[0] * (1 + 1e-12):
                line, best = tried[0], judged[0]
            break
        line, best = tried[better], judged[better]
        tried = []
        for w, wx, wxx in (best[1:4], best[4:7]):
            spread_x = w * wxx - wx * wx
            if spread_x > 1e-12 * w * wxx:
                tried.append((line[0] + (wxx * best[7] - wx * best[8]) / spread_x, line[1] + (w * best[8] - wx * best[7]) / spread_x))
    slope = plain["slope"] + line[1]
    intercept = plain["intercept"] + line[0] - line[1] * middle
    return rows.sparkSession.createDataFrame([(plain["n_used"], intercept, slope, plain["slope"], int(best[9]))], schema)
