"""Aligned inequality sample and the analyst's highlight cohorts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.nearest import nearest_period_join


def aligned_sample(
    panel: DataFrame,
    targets: DataFrame,
    sparse: str,
    covariates: list[str],
    groups: DataFrame | None = None,
    entity: str = "entity_code",
    group_col: str = "grp",
) -> DataFrame:
    """Nearest observation of ``sparse`` per target, with covariates of the matched period.

    The covariates travel in the match payload, so they come from the same
    panel row as the matched value, with no join back to the panel.
    """
    obs = panel.where(F.col(sparse).isNotNull() & ~F.isnan(sparse)).select(
        entity, "period", sparse, *covariates
    )
    matched = nearest_period_join(targets, obs, entity, "ref_period", "period", [sparse, *covariates])
    if groups is not None:
        matched = matched.join(groups.select(entity, group_col), on=entity, how="left")
    return matched


def highlight_cohorts(
    aligned: DataFrame,
    members: DataFrame,
    names: DataFrame,
    letters: Mapping[int, str],
    other: str = "other",
    entity: str = "entity_code",
) -> DataFrame:
    """Tag rows with cohort, highlight flag, display label and period letter.

    ``members`` holds (entity, cohort, display_name); ``names`` (entity,
    entity_name) gives the fallback label.  Both are entity dimensions and
    are left-joined by key.
    """
    m = members.select(entity, F.col("cohort").alias("_cohort"), "display_name")
    out = aligned.join(m, on=entity, how="left").join(names.select(entity, "entity_name"), on=entity, how="left")
    letter = None
    for period, code in letters.items():
        cond = F.col("ref_period") == period
        letter = F.when(cond, F.lit(code)) if letter is None else letter.when(cond, F.lit(code))
    return out.select(
        "*",
        F.coalesce(F.col("_cohort"), F.lit(other)).alias("cohort"),
        F.col("_cohort").isNotNull().alias("highlighted"),
        F.coalesce(F.col("display_name"), F.col("entity_name")).alias("label"),
        letter.alias("letter"),
    ).drop("_cohort", "display_name", "entity_name")


def cohort_paths(highlighted: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Mean path of each highlighted cohort through the reference periods."""
    rows = highlighted.where(F.col("highlighted"))
    aggs = [F.count(F.lit(1)).cast("long").alias("n")]
    aggs += [F.avg(src).alias(out) for out, src in measures.items()]
    return rows.groupBy("cohort", "ref_period").agg(*aggs)
