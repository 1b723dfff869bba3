"""Descriptive statistics of panel measures, per variable and group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.operators.ordering import exact_quantiles
from panelwise.operators.reshape import unpivot_measures

STAT_COLUMNS = ["n", "mean", "median", "sd", "min", "max"]


def describe_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, median, sample sd, min and max of ``value`` per group.

    NULL (and NaN) values are dropped; a group without values has no row.
    The moments come from one hash aggregation, the exact median from the
    distributed order-statistic selection, joined on the group key.
    """
    by = list(by)
    v = F.col(value)
    vals = df.select(*by, v.cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    moments = vals.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("sd"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    med = exact_quantiles(vals, "_x", {"median": 0.5}, by).drop("n")
    if by:
        out = moments.alias("m").join(
            med.alias("q"), on=[F.col(f"m.{c}").eqNullSafe(F.col(f"q.{c}")) for c in by], how="left"
        ).select(*[F.col(f"m.{c}") for c in by], "m.n", "m.mean", "q.median", "m.sd", "m.min", "m.max")
    else:
        median = one_row_values(med.select("median"))["median"]
        out = moments.select("n", "mean", median.alias("median"), "sd", "min", "max")
    return out


def describe_measures(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """describe_values for several measures at once, one row per group and variable."""
    long = unpivot_measures(df, list(by), list(measures))
    return describe_values(long, "value", [*by, "variable"])


def describe_pooled(df: DataFrame, value: str) -> DataFrame:
    """The six statistics over all rows: always one row, NULL statistics when empty."""
    vals = df.select(F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    moments = vals.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("sd"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    med = exact_quantiles(vals, "_x", {"median": 0.5}).select("median")
    return moments.withColumn("median", med.scalar()).select(*STAT_COLUMNS)
