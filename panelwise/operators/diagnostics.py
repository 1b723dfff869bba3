"""Data-quality diagnostics: missing values, outliers and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions.columns import nan_to_null, null_if_nan_or_null, round_half_even
from panelwise.operators.ordering import approx_quantiles, exact_quantiles
from panelwise.operators.reshape import unpivot_measures

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def missing_report(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Missing count (NULL or NaN) and percentage per column, optionally per group.

    One aggregation counts rows and every column's gaps together; the
    percentage is rounded to one decimal with exact halves to even.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(null_if_nan_or_null(F.col(c))).alias(c))
    wide = df.groupBy(*by).agg(*aggs)
    long = wide.unpivot([*by, "n_rows"], list(columns), "variable", "n_missing")
    pct = round_half_even(F.lit(100.0) * F.col("n_missing") / F.col("n_rows"), 1)
    return long.select(
        *by,
        "variable",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        pct.alias("pct_missing"),
    )


def iqr_fences(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    k: float = 1.5,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Interquartile-range fences and strict outlier counts per variable and group.

    Quartiles interpolate linearly between order statistics (exact), or come
    from a mergeable sketch when ``approximate``.  The fences (one row per
    group and variable) are joined back to the values to count outliers.
    """
    by = list(by)
    keys = [*by, "variable"]
    long = unpivot_measures(df, by, list(measures)).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    probs = {"q1": 0.25, "q3": 0.75}
    if approximate:
        q = approx_quantiles(long, "value", probs, keys, accuracy)
    else:
        q = exact_quantiles(long, "value", probs, keys)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *keys,
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )
    # One row per variable and group, whose number the study fixes: sent to the values, which stay where they are.
    flagged = long.join(F.broadcast(fences.select(*keys, "lower", "upper")), on=keys, how="inner")
    counts = flagged.groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .cast("long")
        .alias("n_outliers")
    )
    return fences.join(counts, on=keys, how="left").select(
        *keys, "q1", "q3", "iqr", "lower", "upper", F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing count, and for numeric columns min,
    quartiles, mean and max.

    Missing counts for every column come from one aggregation; numeric
    columns are unpivoted so that a single grouped aggregation and a single
    quantile selection cover all of them.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    types = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "_ord int, column_name string, type string",
    )
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f.name))
    wide = df.agg(*aggs)
    missing = wide.unpivot(["_n_rows"], [f.name for f in fields], "column_name", "n_missing")
    base = F.broadcast(types).join(missing, on="column_name", how="inner")
    if numeric:
        long = unpivot_measures(df, [], numeric, "column_name", "value").where(
            F.col("value").isNotNull()
        )
        moments = long.groupBy("column_name").agg(
            F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max")
        )
        q = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["column_name"]).drop("n")
        stats = moments.join(q, on="column_name", how="inner")
        base = base.join(stats, on="column_name", how="left")
    else:
        for c in ["min", "q1", "median", "mean", "q3", "max"]:
            base = base.withColumn(c, F.lit(None).cast("double"))
    return base.select(
        "column_name",
        "type",
        F.col("_n_rows").cast("long").alias("n_rows"),
        F.col("n_missing").cast("long").alias("n_missing"),
        *[F.col(c).cast("double").alias(c) for c in ["min", "q1", "median", "mean", "q3", "max"]],
    )


def profile_source(df: DataFrame, source: str, split: dict[str, str] | None = None) -> DataFrame:
    """One row per column of a raw table: type, rows, missing values, distinct texts and the spread of numbers.

    ``split`` maps a column to one whose values it is profiled by, each under a
    name of its own.  NaN counts as missing.  Distinct texts are counted exactly,
    after repeats have been combined where they are read.
    """
    split = split or {}
    described, types = [], []
    for f in df.schema.fields:
        column, text = F.col(f.name), isinstance(f.dataType, T.StringType)
        number = nan_to_null(column) if isinstance(f.dataType, NUMERIC_TYPES) else F.lit(None).cast("double")
        name = F.concat(F.lit(f"{f.name} "), F.coalesce(split[f.name], F.lit(""))) if f.name in split else F.lit(f.name)
        missing = number.isNull() if isinstance(f.dataType, NUMERIC_TYPES) else column.isNull()
        described.append(F.struct(
            F.lit(f.name).alias("field"), name.alias("column_name"), missing.alias("missing"), number.alias("number"),
            (column if text else F.lit(None).cast("string")).alias("text"),
        ))
        types.append((f.name, f.dataType.simpleString(), text, f.name in split))
    long = df.select(F.inline(F.array(*described)))
    key = ["field", "column_name"]
    counts = long.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.count_if("missing").alias("n_missing"),
        F.min("number").alias("min"), F.avg("number").alias("mean"), F.max("number").alias("max"),
    )
    texts = long.where("text is not null").groupBy("field", "text").agg(F.lit(1)).groupBy("field").agg(F.count("*").alias("n_texts"))
    quartiles = exact_quantiles(long, "number", {"q1": 0.25, "median": 0.5, "q3": 0.75}, key).drop("n")
    fields = df.sparkSession.createDataFrame(types, "field string, type string, is_text boolean, is_split boolean")
    joined = F.broadcast(fields).join(counts, "field", "left").join(texts, "field", "left").join(quartiles, key, "left")
    return joined.where("column_name is not null or not is_split").select(
        F.lit(source).alias("source"),
        F.coalesce("column_name", "field").alias("column_name"),
        "type",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_missing")],
        F.when(F.col("is_text"), F.coalesce("n_texts", F.lit(0))).cast("long").alias("n_distinct"),
        "min", "q1", "median", "mean", "q3", "max",
    )
