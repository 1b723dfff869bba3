"""The second source: industrial output per head by entity and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.indicators import gathered


def clean_industry(industry_raw: DataFrame, first_period: int, last_period: int) -> DataFrame:
    """One row per (entity, year) inside the window, renamed to panel names.

    Rows that share (geocode, anio) are copies, so any aggregate of a copy
    group returns the copy's values.  Few rows have copies, so they are sent
    as they are: combining them where they are read would keep every row of a
    file in memory and spill once files are large.
    """
    rows = industry_raw.where(F.col("anio").between(first_period, last_period)).select(
        F.col("geocode").alias("entity_code"), F.col("anio").alias("period"), "gdp_indust_pc", "gdp_indust_pc_idx"
    )
    return gathered(rows).groupBy("entity_code", "period").agg(
        F.max("gdp_indust_pc").alias("ind_pc"),
        F.max("gdp_indust_pc_idx").alias("ind_pc_idx"),
    )


def key_check(industry_raw: DataFrame) -> DataFrame:
    """Entity-years delivered more than once, and whether the copies disagree.

    Two-level aggregation: first per distinct (key, values) combination, which
    treats NULL as equal to NULL, then per key.
    """
    combos = industry_raw.groupBy("geocode", "anio", "gdp_indust_pc", "gdp_indust_pc_idx").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_key = combos.groupBy("geocode", "anio").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_values"),
    )
    return per_key.where(F.col("n_rows") > 1).withColumn(
        "conflicting", F.col("n_distinct_values") > 1
    )
