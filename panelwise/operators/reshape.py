"""Long and wide forms of a panel, and scenario expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    variable_col: str = "variable",
    value_col: str = "value",
) -> DataFrame:
    """One row per input row and measure; NULL values are kept."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), variable_col, value_col)


def pivot_periods(
    df: DataFrame,
    entity: str,
    period: str,
    value: str,
    periods: Sequence[int],
    prefix: str,
) -> DataFrame:
    """One row per entity, one column per listed period.

    The period list is explicit, so no extra pass discovers pivot values;
    each column is a conditional max over the entity's (unique) rows, and
    the partial aggregation leaves one row per entity and task to shuffle.
    """
    aggs = [
        F.max(F.when(F.col(period) == p, F.col(value))).alias(f"{prefix}{p}") for p in periods
    ]
    return df.groupBy(entity).agg(*aggs)


def expand_scenarios(df: DataFrame, scenarios: Mapping[str, Column], scenario_col: str = "scenario") -> DataFrame:
    """Copy each row into every scenario whose condition it meets, in one pass.

    ``scenarios`` maps a scenario name to a boolean condition; a NULL
    condition does not admit the row.
    """
    names = F.array(
        *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in scenarios.items()]
    )
    return df.withColumn(scenario_col, F.explode(F.filter(names, lambda x: x.isNotNull())))
