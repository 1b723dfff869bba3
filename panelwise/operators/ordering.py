"""Distributed positions and exact order statistics.

Sorting a whole table, or a whole group, inside one task does not scale.  The
operators here range-partition the rows on the sort key and sort inside each
partition; every partition counts its rows per group, and a small table of
running offsets (at most partitions + groups rows) turns places inside a
partition into places inside the group.  The same steps run at every size.

The sorted rows are read twice (for the counts and for the places), and range
bounds come from sampling, whose outcome depends on the order rows arrive in.
They are therefore checkpointed to the shared checkpoint folder once, so both
reads see the same partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.session import shared_dir

# Accuracy of the sketch that brackets exact quantiles: it is off by at most one in so many values.
SKETCH = 10_000


def running_counts(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: Column) -> DataFrame:
    """Add ``_before`` and ``_n``: the weight that sorts before each row in its group, and the group's whole weight.

    Rows that are equal in ``by`` and ``order`` count in no particular order.
    """
    by = list(by)
    keys = [F.col(c).asc() for c in by] + list(order)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(df.sparkSession)
    ranged = df.withColumn("_w", weight.cast("long")).repartitionByRange(partitions, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", *by).agg(F.sum("_w").alias("_of_part")).select(
        F.col("_part"), *by, F.coalesce(F.sum("_of_part").over(earlier), F.lit(0)).alias("_offset"), F.sum("_of_part").over(group).alias("_n")
    )
    within = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.withColumn("_within", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    on = [F.col(f"_r.{c}").eqNullSafe(F.col(f"_o.{c}")) for c in ["_part", *by]]
    joined = counted.alias("_r").join(offsets.alias("_o"), on)
    return joined.select(*[F.col(f"_r.{c}") for c in [*df.columns, "_w"]], (F.col("_offset") + F.col("_within")).alias("_before"), "_n")


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1..N in ``order``, without sorting the table in one task."""
    return running_counts(df, [], order, F.lit(1)).withColumn(position_col, F.col("_before") + 1).drop("_w", "_before", "_n")


def bracketed_counts(vals: DataFrame, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """Counts of the values ``_v`` near the quantiles ``probs`` of each group, and of all others between them.

    ``_at`` orders the counts ``_w`` and tells which are of several values;
    ``_low`` and ``_high`` are the ends of those, ``_n`` the size of the group.
    The sketches, one row per group, are sent to the values, so that these stay
    where they are and no task gets all values of a group.
    """
    # The sketch is off by n / SKETCH places at most.  A quantile may also need the value next to its bracket.
    edges = [min(1.0, max(0.0, p + side * 3 / SKETCH)) for p in probs for side in (-1, 1)]
    sketch = vals.groupBy(*by).agg(F.count("*").alias("_n"), F.percentile_approx("_v", edges, SKETCH).alias("_edges"))
    if by:
        bracketed = vals.alias("_r").join(F.broadcast(sketch).alias("_s"), [F.col(f"_r.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in by])
        bracketed = bracketed.select(*[F.col(f"_r.{c}") for c in by], "_v", "_n", "_edges")
    else:
        whole = one_row_values(sketch)
        bracketed = vals.select("_v", whole["_n"].alias("_n"), whole["_edges"].alias("_edges"))

    edge = [F.col("_edges")[i] for i in range(len(edges))]
    inside = reduce(Column.__or__, [F.col("_v").between(low, high) for low, high in zip(edge[::2], edge[1::2], strict=True)])
    # A value between brackets stands right after the nearest edge below it.
    below = F.array_max(F.array(*(F.when(high < F.col("_v"), high) for high in edge[1::2])))
    at = F.struct(F.when(inside, F.col("_v")).otherwise(F.coalesce(below, F.lit(float("-inf")))).alias("v"), (~inside).alias("between"))
    return bracketed.withColumn("_at", at).groupBy(*by, "_at").agg(
        F.count("*").alias("_w"), F.first("_n").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
    )


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``value`` per group, by linear interpolation.

    For probability p over the n non-null values sorted ascending, the
    quantile is x[lo] + (h - lo) * (x[lo + 1] - x[lo]) with h = p * (n - 1)
    and lo = floor(h), positions counted from 0 (the "type 7" definition,
    which averages the middle pair for the median).  Returns one row per
    group with at least one value: the ``by`` columns, ``n`` and one column
    per entry of ``probs``.

    A sketch first brackets the place of every quantile between two values.
    Then each value within a bracket is counted, and all values between two
    brackets are counted together, with the lowest and the highest of them, so
    that only some ten-thousandths of a group are sorted to find the exact places.
    """
    by = list(by)
    for name, p in probs.items():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {name}={p} outside [0, 1]")
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counted = bracketed_counts(vals, list(probs.values()), by)
    order = Window.partitionBy(*by).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.withColumn("_before", F.coalesce(F.sum("_w").over(order), F.lit(0)))

    def found(position: Column) -> Column:
        place = position - F.col("_before")
        there = F.when(~F.col("_at.between") | (place == 0), F.col("_low")).when(place == F.col("_w") - 1, F.col("_high"))
        return F.max(F.when(place.between(0, F.col("_w") - 1), there))

    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        aggs += [found(F.floor(h)).alias(f"_{name}_lo"), found(F.ceil(h)).alias(f"_{name}_hi"), F.max(h - F.floor(h)).alias(f"_{name}_part")]

    def known(column: str) -> Column:
        return F.coalesce(column, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))

    quantiles = [(known(f"_{q}_lo") + F.col(f"_{q}_part") * (known(f"_{q}_hi") - known(f"_{q}_lo"))).alias(q) for q in probs]
    return ranked.groupBy(*by).agg(*aggs).where("n > 0").select(*by, "n", *quantiles)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (``percentile_approx``).

    The rank error is at most n / ``accuracy``; each returned value is one
    of the data values.  Memory per group is bounded by the sketch size, so
    this suits groups too large for the exact selection's extra passes.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    names = list(probs)
    agg = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(probs[k]) for k in names], accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
