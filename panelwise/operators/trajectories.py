"""Indexed group trajectories and endpoint growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values, safe_div
from panelwise.operators.reshape import pivot_periods


def index_to_base(
    df: DataFrame, by: str, period: str, value: str, base: int, mean_col: str, index_col: str = "idx"
) -> DataFrame:
    """100 x group mean / the group's mean at ``base``: a ratio of means.

    The group means form a small table (groups x periods); the base mean is
    attached with a window over each group's rows of that table, so the
    base value needs no join.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    means = rows.groupBy(by, period).agg(F.avg(value).alias(mean_col))
    w = Window.partitionBy(by)
    base_mean = F.max(F.when(F.col(period) == base, F.col(mean_col))).over(w)
    return means.select(
        by, period, mean_col, (F.lit(100.0) * safe_div(F.col(mean_col), base_mean)).alias(index_col)
    )


def index_to_first(df: DataFrame, period: str, value: str, mean_col: str, index_col: str = "idx") -> DataFrame:
    """100 x mean per period / the mean at the earliest period with a mean."""
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    means = rows.groupBy(period).agg(F.avg(value).alias(mean_col))
    first = one_row_values(means.agg(F.min_by(mean_col, period).alias("_first")))["_first"]
    return means.select(period, mean_col, (F.lit(100.0) * safe_div(F.col(mean_col), first)).alias(index_col))


def index_milestones(indexed: DataFrame, by: str, periods: Sequence[int], index_col: str = "idx", prefix: str = "idx_") -> DataFrame:
    """One row per group, one column per milestone period."""
    return pivot_periods(indexed, by, "period", index_col, periods, prefix)


def endpoint_growth(
    panel: DataFrame,
    groups: DataFrame,
    start: int,
    end: int,
    value: str,
    entity: str = "entity_code",
    group_col: str = "grp",
) -> DataFrame:
    """Cumulative growth (end - start) / start x 100 of each classified entity.

    Entities need a non-null value at both endpoints and a non-zero start.
    """
    rows = panel.where(F.col("period").isin(start, end) & F.col(value).isNotNull() & ~F.isnan(value))
    wide = pivot_periods(rows, entity, "period", value, [start, end], "_v")
    s, e = F.col(f"_v{start}"), F.col(f"_v{end}")
    wide = wide.where(s.isNotNull() & e.isNotNull() & (s != 0)).select(
        entity, s.alias("gdp_start"), e.alias("gdp_end"), ((e - s) / s * 100.0).alias("growth_pct")
    )
    g = groups.where(F.col(group_col).isNotNull()).select(entity, group_col)
    return wide.join(g, on=entity, how="inner").select(entity, group_col, "gdp_start", "gdp_end", "growth_pct")


def growth_by_end_period(
    panel: DataFrame,
    groups: DataFrame,
    start: int,
    first_end: int,
    last_end: int,
    value: str,
    entity: str = "entity_code",
    group_col: str = "grp",
) -> DataFrame:
    """Growth from ``start`` to every end period in [first_end, last_end] at once.

    The start values (one row per entity) are joined to the end rows by
    entity, so every window shares one scan and one join.
    """
    ok = F.col(value).isNotNull() & ~F.isnan(value)
    starts = panel.where((F.col("period") == start) & ok & (F.col(value) != 0)).select(
        entity, F.col(value).alias("_start")
    )
    ends = panel.where(F.col("period").between(first_end, last_end) & ok).select(
        entity, F.col("period").alias("end_period"), F.col(value).alias("_end")
    )
    g = groups.where(F.col(group_col).isNotNull()).select(entity, group_col)
    rows = ends.join(starts, on=entity, how="inner").join(g, on=entity, how="inner")
    return rows.select(
        entity,
        "end_period",
        group_col,
        ((F.col("_end") - F.col("_start")) / F.col("_start") * 100.0).alias("growth_pct"),
    )
