"""LOESS trend and residual of many series at once.

For a series of n points and span s, q = floor(s * n + 1e-5).  At each point
x0 the bandwidth h is the distance to its q-th nearest point (itself
counted); points with |x - x0| < h get tricube weight (1 - |u|^3)^3 with
u = (x - x0) / h, and the weighted least-squares quadratic in u gives the
trend at x0 (its intercept).  There are no robustness iterations.

The q nearest points of x0 lie within q - 1 ranks of it, so each point only
needs the 2q - 1 points around it in rank order.  One sliding window frame
over the rank order collects them, the bandwidth is taken from their sorted
distances once per point, and the neighbours are exploded and summed in one
hash aggregation on the series partitioning the ranking already created;
the 3 x 3 normal equations are solved in column expressions.  A series is
processed in one task (panel series are bounded by the number of periods);
the cost per series is about 2 s n^2 neighbour rows, inherent in exact LOESS.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import safe_div


def _solve_intercept(s: list[Column], t: list[Column]) -> Column:
    s0, s1, s2, s3, s4 = s
    t0, t1, t2 = t
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    return F.when(det != 0, det0 / det)


def loess_decompose(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    span: float = 0.3,
    trend_col: str = "trend",
    residual_col: str = "residual",
) -> DataFrame:
    """Local quadratic LOESS per series: input points plus trend and residual.

    ``by`` identifies a series, ``x`` is its (numeric, unique per series)
    position and ``y`` the value; rows with a missing ``y`` are dropped.
    The trend is NULL where fewer than three distinct x carry weight or q < 1.
    """
    by = list(by)
    raw = df.where(F.col(y).isNotNull() & ~F.isnan(y) & F.col(x).isNotNull())
    pts = raw.select(*by, F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"))
    series = Window.partitionBy(*by)
    pts = pts.withColumn("_i", F.row_number().over(series.orderBy("_x")) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(series)
    )
    q = F.floor(F.lit(float(span)) * F.col("_n") + F.lit(1e-5)).cast("int")
    pts = pts.withColumn("_q", q)
    # The frame must be a literal: size it for the longest series.  The
    # lengths come from a hash aggregation with a map-side step (one small
    # job) rather than from the ranked rows, which would repeat their sort.
    n_max = raw.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("m")).collect()[0]["m"] or 0
    q_max = math.floor(float(span) * n_max + 1e-5)
    reach = max(int(q_max) - 1, 0)
    frame = series.orderBy("_i").rowsBetween(-reach, reach)
    pts = pts.withColumn(
        "_nb",
        F.collect_list(F.struct(F.col("_i").alias("i"), F.col("_x").cast("double").alias("x"), F.col("_y").alias("y"))).over(frame),
    )
    x0 = F.col("_x").cast("double")
    own = F.filter("_nb", lambda e: F.abs(e["i"] - F.col("_i")) <= F.col("_q") - 1)
    dists = F.sort_array(F.transform(own, lambda e: F.abs(e["x"] - x0)))
    pts = pts.withColumn("_h", F.when(F.col("_q") >= 1, F.element_at(dists, F.col("_q"))))
    weighted = F.filter(own, lambda e: F.abs(e["x"] - x0) < F.col("_h"))
    pts = pts.withColumn("_m", F.size(F.array_distinct(F.transform(weighted, lambda e: e["x"]))))
    # One row per point and neighbour with weight; a point without any keeps one row.
    copies = pts.select(*by, "_i", "_x", "_y", "_h", "_m", F.explode_outer(weighted).alias("_e"))
    u = (F.col("_e.x") - F.col("_x").cast("double")) / F.col("_h")
    copies = copies.withColumn("_u", u).withColumn("_w", F.pow(F.lit(1.0) - F.pow(F.abs("_u"), 3), 3))
    uu, w = F.col("_u"), F.col("_w")
    dy = F.col("_e.y") - F.col("_y")
    sums = [F.sum(w * F.pow(uu, k)).alias(f"_s{k}") for k in range(5)]
    sums += [F.sum(w * F.pow(uu, k) * dy).alias(f"_t{k}") for k in range(3)]
    grouped = copies.groupBy(*by, "_i", "_x", "_y").agg(F.max("_m").alias("_m"), *sums)
    s_cols = [F.col(f"_s{k}") for k in range(5)]
    t_cols = [F.col(f"_t{k}") for k in range(3)]
    fit_ok = (F.col("_m") >= 3) & F.col("_s0").isNotNull()
    trend = F.when(fit_ok, F.col("_y") + _solve_intercept(s_cols, t_cols))
    out = grouped.select(*by, F.col("_x").alias(x), F.col("_y").alias(y), trend.alias(trend_col))
    return out.withColumn(residual_col, F.col(y) - F.col(trend_col))


def _solve_slope(s: list[Column], t: list[Column]) -> Column:
    s0, s1, s2, s3, s4 = s
    t0, t1, t2 = t
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det1 = s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)
    return F.when(det != 0, det1 / det)


def _vertex_ranks(n: Column, share: float) -> Column:
    """Ranks (from 1) of the points at which a series of ``n`` points is cut into cells, ascending.

    A cell of more than floor(share * n) points is cut after its first half.
    The number of halvings that this takes does not depend on ``n``, unless the
    limit is 0; then every point is a vertex.
    """
    limit = F.floor(F.lit(share) * n + F.lit(1e-9)).cast("int")

    def halve(edges: Column, _: Column) -> Column:
        starts, ends = (F.slice(edges, first, F.size(edges) - 1) for first in (1, 2))
        cut = F.zip_with(
            starts, ends, lambda a, b: F.when(b - a > limit, F.array(F.floor((a + b + 1) / 2).cast("int"), b)).otherwise(F.array(b))
        )
        return F.concat(F.array(F.lit(0)), F.flatten(cut))

    halvings = F.sequence(F.lit(1), F.lit(math.ceil(math.log2(2 / share))))
    edges = F.aggregate(halvings, F.array(F.lit(0), n), halve)
    return F.when(limit == 0, F.sequence(F.lit(1), n)).otherwise(F.slice(edges, 2, F.size(edges) - 2))


def loess_interpolated(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    span: float = 0.3,
    cell: float = 0.2,
    trend_col: str = "trend",
    residual_col: str = "residual",
) -> DataFrame:
    """LOESS fitted at a few vertices per series and interpolated, as statistics packages do by default.

    The outer vertices lie 0.5% of the series' range outside it; between them, a
    cell of more than floor(span * cell * n) points is halved at one of its
    points.  Each vertex gets the value and slope of the local quadratic of
    ``loess_decompose``, and the trend between two vertices is the cubic with
    these values and slopes.  It is NULL where either vertex has fewer than
    three points with weight.  A series is one row of arrays until its vertices
    are fitted (its length is bounded by the number of periods), so the only
    shuffle is the one that gathers it.
    """
    by = list(by)
    rows = df.where(F.col(y).isNotNull() & ~F.isnan(y) & F.col(x).isNotNull())
    point = F.struct(F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    series = rows.groupBy(*by).agg(F.sort_array(F.collect_list(point)).alias("_points"))
    n = F.size("_points")
    low, high = F.get("_points", F.lit(0))["x"].cast("double"), F.get("_points", n - 1)["x"].cast("double")
    # Cell i starts at vertex i and holds the points after rank _ranks[i], up to rank _ranks[i + 1].
    series = series.withColumn("_ranks", F.concat(F.array(F.lit(0)), _vertex_ranks(n, span * cell), F.array(n)))
    vertices = series.select("*", F.posexplode("_ranks").alias("_i", "_rank"))
    margin = (high - low) * 0.005
    at = (
        F.when(F.col("_i") == 0, low - margin)
        .when(F.col("_i") == F.size("_ranks") - 1, high + margin)
        .otherwise(F.get("_points", F.col("_rank") - 1)["x"].cast("double"))
    )
    held = F.coalesce(F.get("_ranks", F.col("_i") + 1) - F.col("_rank"), F.lit(0))
    vertices = vertices.withColumn("_at", at).withColumn("_cell", F.slice("_points", F.col("_rank") + 1, held))

    def distance(p: Column) -> Column:
        return F.abs(p["x"].cast("double") - F.col("_at"))

    q = F.floor(F.lit(float(span)) * n + F.lit(1e-5)).cast("int")
    vertices = vertices.withColumn("_h", F.get(F.sort_array(F.transform("_points", distance)), q - 1))
    origin = F.get("_points", F.lit(0))["y"]
    near = F.transform(
        F.filter("_points", lambda p: distance(p) < F.col("_h")),
        lambda p: F.struct(
            ((p["x"].cast("double") - F.col("_at")) / F.col("_h")).alias("u"),
            F.pow(1.0 - F.pow(distance(p) / F.col("_h"), 3), 3).alias("w"),
            (p["y"] - origin).alias("y"),
        ),
    )
    vertices = vertices.withColumn("_near", near)

    def total(power: int, *factors: str) -> Column:
        names = ["w", *["u"] * power, *factors]
        return F.aggregate("_near", F.lit(0.0), lambda sum_, p: sum_ + reduce(mul, [p[name] for name in names]))

    s = {f"_s{k}": total(k) for k in range(5)}
    t = {f"_t{k}": total(k, "y") for k in range(3)}
    fits = vertices.withColumns({**s, **t})
    moments = [F.col(c) for c in s], [F.col(c) for c in t]
    enough = F.size("_near") >= 3
    fits = fits.select(
        *by, "_i", "_cell", "_at",
        F.when(enough, origin + _solve_intercept(*moments)).alias("_value"),
        F.when(enough, safe_div(_solve_slope(*moments), "_h")).alias("_slope"),
    )
    order = Window.partitionBy(*by).orderBy("_i")
    cells = fits.withColumns({f"_next{c}": F.lead(c).over(order) for c in ("_at", "_value", "_slope")})
    points = cells.select("*", F.explode("_cell").alias("_p"))
    width = F.col("_next_at") - F.col("_at")
    r = safe_div(F.col("_p.x").cast("double") - F.col("_at"), width)
    trend = (
        (1 + 2 * r) * (1 - r) * (1 - r) * F.col("_value")
        + r * (1 - r) * (1 - r) * width * F.col("_slope")
        + r * r * (3 - 2 * r) * F.col("_next_value")
        - r * r * (1 - r) * width * F.col("_next_slope")
    )
    out = points.select(*by, F.col("_p.x").alias(x), F.col("_p.y").alias(y), trend.alias(trend_col))
    return out.withColumn(residual_col, F.col(y) - F.col(trend_col))
