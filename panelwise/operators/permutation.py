"""Permutation test of a difference between two groups, for any number of units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.operators.inference import welch_test

# Regroupings drawn: the p-value has a standard error of at most 0.0036.
DRAWS = 20_000
# Regroupings drawn in one step, and units that are drawn from together.
DRAWS_AT_ONCE = 250
BLOCK = 2_000
# Statistics within this share of each other are equal but for rounding.
EQUAL = 1e-9


def permutation_test(rows: DataFrame, value: str, group: str, levels: tuple[str, str], unit: str, seed: int = 1) -> DataFrame:
    """Welch's t and the share of random regroupings of all units with an equal or larger |t|.

    Each regrouping gives the first label to as many units as have it.  Units
    are spread over blocks by their code.  For every regrouping it is drawn
    first how many such labels each block gets, then which of its units; the
    sums of the blocks add up to the statistic, so no task holds all units.  The
    draws depend on the seed and the codes alone, not on the order of rows.
    The actual grouping counts as one of the regroupings, so the p-value is never 0.
    """
    used = rows.where(F.col(group).isin(*levels) & F.col(value).isNotNull() & ~F.isnan(value))
    actual = welch_test(used, value, group, levels).select("t", "mean_a", "mean_b", "n_a", "n_b")
    centre = one_row_values(used.agg(F.avg(value).alias("mean"), F.count("*").alias("n")))
    blocks = F.ceil(centre["n"] / F.lit(BLOCK))
    known = actual.first().asDict()
    if known["t"] is None:
        return actual.withColumn("p_value", F.lit(None).cast("double"))
    units = used.select(F.pmod(F.xxhash64(unit), blocks).cast("int").alias("_block"), unit, (F.col(value) - centre["mean"]).alias("_v"))
    held = F.transform(F.array_sort(F.collect_list(F.struct(unit, "_v"))), lambda u: u["_v"])
    blocked = units.groupBy("_block").agg(held.alias("_values"))
    # One number for every two thousand units.
    sizes = {r["_block"]: r["n"] for r in units.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    names, counts = sorted(sizes), [sizes[b] for b in sorted(sizes)]

    def share_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for step in batch["id"]:
                labels = np.random.default_rng([seed, step]).multivariate_hypergeometric(counts, known["n_a"], DRAWS_AT_ONCE, method="marginals")
                yield pd.DataFrame({"_step": step, "_block": np.array(names, "int32"), "_labels": list(labels.T)})

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for step, block, labels, values in zip(batch["_step"], batch["_block"], batch["_labels"], batch["_values"]):
                order = np.random.default_rng([seed, step, block]).random((DRAWS_AT_ONCE, len(values))).argsort(axis=1)
                drawn = np.where(np.arange(len(values)) < np.asarray(labels)[:, None], np.asarray(values)[order], 0.0)
                numbers = step * DRAWS_AT_ONCE + np.arange(DRAWS_AT_ONCE)
                yield pd.DataFrame({"_draw": numbers, "_sum": drawn.sum(axis=1), "_squares": (drawn * drawn).sum(axis=1)})

    steps = rows.sparkSession.range(DRAWS // DRAWS_AT_ONCE)
    labels = steps.mapInPandas(share_out, "_step long, _block int, _labels array<long>")
    sums = labels.join(blocked, "_block").repartition("_step", "_block").mapInPandas(draw, "_draw long, _sum double, _squares double")
    regrouped = sums.groupBy("_draw").agg(F.sum("_sum").alias("_sum_a"), F.sum("_squares").alias("_squares_a"))
    whole = one_row_values(units.agg(F.sum("_v").alias("sum"), F.sum(F.col("_v") * F.col("_v")).alias("squares")))

    def error(total, squares, n):
        return F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1) / n

    n_a, n_b = known["n_a"], known["n_b"]
    sum_b = whole["sum"] - F.col("_sum_a")
    spread = F.sqrt(error(F.col("_sum_a"), F.col("_squares_a"), n_a) + error(sum_b, whole["squares"] - F.col("_squares_a"), n_b))
    # Written as a product, which also holds where both groups are constant.
    as_far = F.abs(F.col("_sum_a") / n_a - sum_b / n_b) >= abs(known["t"]) * (1 - EQUAL) * spread
    beyond = one_row_values(regrouped.select(as_far.alias("_as_far")).agg(F.count_if("_as_far").alias("n")))["n"]
    return actual.withColumn("p_value", (beyond + 1) / F.lit(DRAWS + 1))
