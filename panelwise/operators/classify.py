"""Split entities into a high and a low group at a median.

The cut is a whole-table statistic.  It is computed once as a one-row table
and reaches every row as a scalar subquery (``one_row_values``), which
avoids both a join and a window over all rows in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.operators.ordering import approx_quantiles, exact_quantiles
from panelwise.operators.reshape import pivot_periods

HIGH = "high"
LOW = "low"


def _label(value, cut, high: str, low: str):
    # NULL value or NULL cut gives a NULL label, never the low group.
    return F.when(value >= cut, F.lit(high)).when(value < cut, F.lit(low))


def median_cut(
    df: DataFrame, value: str, by: Sequence[str] = (), approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """The median of ``value`` per group (middle pair averaged), as column ``_cut``."""
    if approximate:
        q = approx_quantiles(df, value, {"_cut": 0.5}, by, accuracy)
    else:
        q = exact_quantiles(df, value, {"_cut": 0.5}, by)
    return q.select(*by, "_cut")


def classify_by_level(
    panel: DataFrame,
    period: int,
    value: str,
    entity: str = "entity_code",
    keep: Sequence[str] = ("entity_name",),
    labels: tuple[str, str] = (HIGH, LOW),
    group_col: str = "grp",
    approximate: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Label entities high when their ``value`` at ``period`` is at or above the median.

    Entities with a missing value at that period are dropped, not labelled;
    an entity exactly on the median is high.  With ``by``, each of its groups
    (few, since their medians are sent to all rows) is split at its own median.
    """
    rows = panel.where((F.col("period") == period) & F.col(value).isNotNull() & ~F.isnan(value))
    rows = rows.select(*by, entity, *keep, value)
    if by:
        cuts = median_cut(rows, value, by, approximate=approximate)
        labelled = rows.join(F.broadcast(cuts), list(by))
        return labelled.select(*by, entity, *keep, value, _label(F.col(value), F.col("_cut"), *labels).alias(group_col))
    cut = one_row_values(median_cut(rows, value, approximate=approximate))["_cut"]
    return rows.select(entity, *keep, value, _label(F.col(value), cut, *labels).alias(group_col))


def classify_by_change(
    panel: DataFrame,
    start: int,
    end: int,
    value: str,
    entity: str = "entity_code",
    labels: tuple[str, str] = (HIGH, LOW),
    group_col: str = "grp",
) -> DataFrame:
    """Label entities by the change of ``value`` from ``start`` to ``end``.

    Every entity with a row at either endpoint is kept; a missing endpoint
    gives a NULL change and a NULL label.
    """
    rows = panel.where(F.col("period").isin(start, end))
    wide = pivot_periods(rows, entity, "period", value, [start, end], "_v")
    change = F.col(f"_v{end}") - F.col(f"_v{start}")
    wide = wide.select(
        entity,
        F.col(f"_v{start}").alias("idx_start"),
        F.col(f"_v{end}").alias("idx_end"),
        change.alias("change"),
    )
    cut = one_row_values(median_cut(wide, "change"))["_cut"]
    return wide.select(
        entity, "idx_start", "idx_end", "change", _label(F.col("change"), cut, *labels).alias(group_col)
    )


def label_rows(df: DataFrame, groups: DataFrame, entity: str = "entity_code", group_col: str = "grp") -> DataFrame:
    """Attach each entity's group to every row; unclassified entities get NULL."""
    return df.join(groups.select(entity, group_col), on=entity, how="left")


def classify_every_period(
    panel: DataFrame,
    first_period: int,
    last_period: int,
    value: str,
    final_period: int,
    entity: str = "entity_code",
    labels: tuple[str, str] = (HIGH, LOW),
) -> DataFrame:
    """Apply the level split at every period and count how often each entity is high.

    One grouped median per period, sent to all rows (the window bounds the
    number of periods), then one aggregation per entity.
    """
    rows = panel.where(
        F.col("period").between(first_period, last_period) & F.col(value).isNotNull() & ~F.isnan(value)
    ).select(entity, "period", value)
    cuts = median_cut(rows, value, ["period"])
    labelled = rows.join(F.broadcast(cuts), on="period", how="inner").withColumn(
        "_grp", _label(F.col(value), F.col("_cut"), *labels)
    )
    out = labelled.groupBy(entity).agg(
        F.count(F.lit(1)).cast("long").alias("n_classified"),
        F.count_if(F.col("_grp") == labels[0]).cast("long").alias("n_high"),
        F.max(F.when(F.col("period") == final_period, F.col("_grp"))).alias("grp_final"),
    )
    return out.select(
        entity,
        "n_classified",
        "n_high",
        (F.col("n_high") / F.col("n_classified")).alias("share_high"),
        "grp_final",
    )
