"""What-if samples: statistics with and without chosen entities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators.reshape import expand_scenarios


def scenario_means(
    df: DataFrame,
    scenarios: Mapping[str, Column],
    by: Sequence[str],
    measures: Mapping[str, str],
    scenario_col: str = "scenario",
) -> DataFrame:
    """Row count and means of measures per scenario and group, in one pass.

    Rows are expanded into their scenarios (a Generate, not one scan per
    scenario) and aggregated once.  ``n`` counts rows, not usable values;
    groups are taken as given, not recomputed per scenario.  ``measures``
    maps an output column name to an input column.
    """
    rows = expand_scenarios(df, scenarios, scenario_col)
    aggs = [F.count(F.lit(1)).cast("long").alias("n")]
    aggs += [F.avg(F.nanvl(F.col(src).cast("double"), F.lit(None).cast("double"))).alias(out) for out, src in measures.items()]
    return rows.groupBy(scenario_col, *by).agg(*aggs)
