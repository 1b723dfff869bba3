"""Comparisons between entities: matched pairs, leads and lags, and income gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import nan_to_null
from panelwise.operators.ordering import running_counts

# A series whose deviation is below this is constant but for rounding.
CONSTANT = 1e-12


def matched_pairs(growth: DataFrame, within: str, levels: tuple[str, str], unit: str = "entity_code") -> DataFrame:
    """Each unit of the first level with the unit of the second that started nearest by ratio, in the same ``within``.

    The nearest start lies right below or right above in order, so two windows
    over the ordered starts find it without pairing the units.  Of equally near
    ones the smallest code is taken.
    """
    high, low = levels
    started = growth.where(F.col("gdp_start") > 0)
    candidate = F.min(F.struct(F.col(unit).alias("code"), F.col("gdp_start").alias("start"), F.col("growth_pct").alias("growth")))
    offers = started.where(F.col("grp") == low).groupBy(within, "gdp_start").agg(candidate.alias("_offer"))
    seekers = started.where(F.col("grp") == high).select(unit, within, "gdp_start", "growth_pct")
    both = seekers.unionByName(offers, allowMissingColumns=True)
    order = Window.partitionBy(within).orderBy("gdp_start")
    below = F.last("_offer", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("_offer", ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    placed = both.withColumn("_below", below).withColumn("_above", above).where(F.col(unit).isNotNull())

    def ranked(offer: str) -> Column:
        start = F.col(f"{offer}.start")
        ratio = F.greatest(start, "gdp_start") / F.least(start, "gdp_start")
        return F.when(F.col(offer).isNotNull(), F.struct(ratio.alias("ratio"), F.col(f"{offer}.code").alias("code"), F.col(offer).alias("offer")))

    match = placed.withColumn("_match", F.least(ranked("_below"), ranked("_above")).getField("offer"))
    return match.select(
        unit,
        within,
        F.col("_match.code").alias("match_code"),
        (F.col("_match.start") / F.col("gdp_start")).alias("start_ratio"),
        "growth_pct",
        F.col("_match.growth").alias("match_growth_pct"),
        (F.col("growth_pct") - F.col("_match.growth")).alias("difference"),
    )


def lead_lag(panel: DataFrame, leader: str, follower: str, reach: int, unit: str = "entity_code", period: str = "period") -> DataFrame:
    """Correlation within units between the growth of ``leader`` and that of ``follower`` up to ``reach`` periods later or earlier.

    One row per lag; a positive lag means that ``follower`` grows later.  A
    growth rate needs positive values in two successive periods.  All lags are
    looked up in windows over one ordering of each unit.
    """
    series = Window.partitionBy(unit).orderBy(period)
    follows = F.lag(period).over(series) == F.col(period) - 1

    def rate(value: str) -> Column:
        now = nan_to_null(value)
        before = F.lag(now).over(series)
        return F.when(follows & (now > 0) & (before > 0), F.log(now / before))

    rates = panel.select(unit, period, rate(leader).alias("_x"), rate(follower).alias("_y"))
    whole = Window.partitionBy(unit)
    rates = rates.select(unit, period, *[(F.col(c) - F.avg(c).over(whole)).alias(c) for c in ("_x", "_y")])
    lags = range(-reach, reach + 1)
    later = [F.struct(F.lit(k).alias("lag"), F.max("_y").over(series.rangeBetween(k, k)).alias("y")) for k in lags]
    pairs = rates.withColumn("_later", F.array(*later)).where(F.col("_x").isNotNull()).select(unit, "_x", F.inline("_later")).where(F.col("y").isNotNull())
    varied = (F.stddev_pop("_x") > CONSTANT) & (F.stddev_pop("y") > CONSTANT)
    found = pairs.groupBy("lag").agg(
        F.count("*").alias("n_pairs"), F.count_distinct(unit).alias("n_entities"), F.when(varied, F.corr("_x", "y")).alias("correlation")
    )
    every = panel.sparkSession.range(-reach, reach + 1).select(F.col("id").cast("int").alias("lag"))
    return every.join(found, "lag", "left").select(
        "lag", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), F.coalesce("n_entities", F.lit(0)).alias("n_entities"), "correlation"
    )


def income_gap(rows: DataFrame, income: str, population: str, group: str, levels: tuple[str, str], period: str = "period") -> DataFrame:
    """Population-weighted Gini and Theil inequality of ``income`` per period, and its parts between and within groups.

    Rows outside both ``levels`` form a third group.  Equal incomes of a period
    are added up first; their places come from distributed running sums, so no
    task sorts a whole period.
    """
    used = rows.where((nan_to_null(income) > 0) & (F.col(population) > 0))
    people = F.col(population)
    equal = used.groupBy(period, income).agg(
        F.count("*").alias("_entities"),
        F.sum(people).alias("_people"),
        *[F.coalesce(F.sum(F.when(F.col(group) == level, people)), F.lit(0)).alias(f"_people{i}") for i, level in enumerate(levels)],
    )
    equal = equal.withColumn("_people2", F.col("_people") - F.col("_people0") - F.col("_people1"))
    placed = running_counts(equal, [period], [F.col(income).asc()], F.col("_people"))
    y, held = F.col(income), F.col("_people") * F.col(income)
    sums = placed.groupBy(period).agg(
        F.sum("_entities").alias("n_entities"),
        F.sum("_people").alias("population"),
        F.sum(held).alias("_held"),
        F.sum(held * F.log(y)).alias("_logs"),
        F.sum(held * (2 * F.col("_before") + F.col("_people") - F.col("_n"))).alias("_apart"),
        *[F.sum(f"_people{i}").alias(f"_people{i}") for i in range(3)],
        *[F.sum(F.col(f"_people{i}") * y).alias(f"_held{i}") for i in range(3)],
    )
    mean = F.col("_held") / F.col("population")
    between = F.lit(0.0)
    for i in range(3):
        share = F.col(f"_held{i}") / F.col("_held")
        between += F.when(F.col(f"_people{i}") > 0, share * F.log(F.col(f"_held{i}") / F.col(f"_people{i}") / mean)).otherwise(0.0)
    out = sums.withColumn("theil", F.col("_logs") / F.col("_held") - F.log(mean)).withColumn("theil_between", between)
    return out.select(
        period,
        "n_entities",
        "population",
        mean.alias("mean_gdp_pc"),
        (100 * F.col("_apart") / F.col("population") / F.col("_held")).alias("gini"),
        "theil",
        "theil_between",
        (F.col("theil") - F.col("theil_between")).alias("theil_within"),
    )
