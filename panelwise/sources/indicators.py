"""The current indicator store and the checks on indicator deliveries.

Indicator deliveries arrive in releases; a cell (entity, indicator, period)
is restated by later releases, some rows arrive late and some twice.  The
current value of a cell is decided by a total order on its deliveries, so it
does not depend on row order or arrival order:

1. the highest ``release_id``,
2. then the latest ``loaded_at``,
3. then the largest value, with NULL (and NaN, which is treated as NULL)
   ranking lowest.

A winner with a NULL value is a withdrawn figure and stays NULL.  Because the
winner is a maximum under a total order, merging is associative, commutative
and idempotent: a store can be updated batch by batch, release by release or
from a stream, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.columns import nan_to_null, one_row_values

CELL_KEY = ["entity_code", "indicator_code", "period"]

# The eight indicator codes delivered to the landing area.
INDICATOR_CODES = [
    "EC.GDP.PCK",
    "SO.INEQ.GN",
    "DM.POP.TOT",
    "TR.SVC.EXP",
    "EN.CO2.PCP",
    "ED.SCH.YRS",
    "HL.LIF.EXP",
    "LB.UNE.RAT",
]

# The four study indicators and their panel column names, in panel order.
STUDY_INDICATORS = {
    "EC.GDP.PCK": "gdp_pc",
    "SO.INEQ.GN": "gini",
    "DM.POP.TOT": "population",
    "TR.SVC.EXP": "svc_exports",
}

# Quarantine reasons, in the order they are tested.
REASON_NULL_CODE = "null_code"
REASON_UNKNOWN_RELEASE = "unknown_release"
REASON_NAN_VALUE = "nan_value"
REASON_NEGATIVE_VALUE = "negative_value"


def _winner_struct(value: Column) -> Column:
    """Ordering struct of a delivery: max() over it picks the current row."""
    return F.struct(
        F.col("release_id").alias("release_id"),
        F.col("loaded_at").alias("loaded_at"),
        value.alias("value"),
    )


def deliveries(indicator_raw: DataFrame) -> DataFrame:
    """Rows that may enter the store: non-null code, NaN turned into NULL."""
    return indicator_raw.where(F.col("entity_code").isNotNull()).select(
        *CELL_KEY,
        nan_to_null("value").alias("value"),
        "release_id",
        "loaded_at",
    )


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` with those of an entity and period, whatever their indicator, in one place.

    Most cells are delivered once or twice, so combining rows before they are
    sent saves little and costs a sort of all rows read by a task, however many
    these are.  Sent as they are, they are sorted once, in parts that Spark
    sizes.  Later steps by cell, or by entity and period, need no further shuffle.
    """
    return rows.repartition("entity_code", "period")


def reduce_to_current(rows: DataFrame, count_col: str | None = "n_deliveries") -> DataFrame:
    """Reduce delivery rows to one current row per cell.

    ``rows`` holds the cell key, value, release_id, loaded_at and, when it is
    itself a store, a ``count_col`` column whose values are summed; rows
    without it count one each.

    The result is ordered by indicator within each part, so that readers of a
    few indicators skip most of a stored copy.
    """
    has_count = count_col is not None and count_col in rows.columns
    aggs = [F.max(_winner_struct(F.col("value"))).alias("_w")]
    if count_col is not None:
        n = F.sum(count_col) if has_count else F.count(F.lit(1))
        aggs.append(n.cast("long").alias(count_col))
    out = gathered(rows).groupBy("indicator_code", "entity_code", "period").agg(*aggs)
    cols = [
        *CELL_KEY,
        F.col("_w.value").alias("value"),
        F.col("_w.release_id").alias("release_id"),
        F.col("_w.loaded_at").alias("loaded_at"),
    ]
    if count_col is not None:
        cols.append(count_col)
    return out.select(*cols)


def current_values(indicator_raw: DataFrame, max_release: int | None = None) -> DataFrame:
    """The current store: one row per cell with its winning delivery.

    With ``max_release`` only deliveries of releases up to that id count,
    which rebuilds the store as it stood at that release.
    """
    rows = deliveries(indicator_raw)
    if max_release is not None:
        rows = rows.where(F.col("release_id") <= F.lit(max_release))
    return reduce_to_current(rows, "n_deliveries")


def without_releases(indicator_raw: DataFrame, releases: Collection[int]) -> DataFrame:
    """The deliveries of all other releases."""
    release = F.col("release_id")
    return indicator_raw.where(release.isNull() | ~release.isin(*releases)) if releases else indicator_raw


def figures_of_release(before: DataFrame, after: DataFrame, release: int) -> DataFrame:
    """What each current figure of ``release`` becomes once the release is withdrawn.

    ``before`` and ``after`` are the store with and without it.  A cell that no
    other release delivered is gone (``removed``); one that falls back to a
    missing figure stays, with a NULL value.
    """
    old = before.where(F.col("release_id") == release).select(*CELL_KEY, F.col("value").alias("old_value"))
    new = after.select(*CELL_KEY, F.col("value").alias("new_value"), F.col("release_id").alias("new_release_id"))
    return old.join(new, CELL_KEY, "left").withColumn("removed", F.col("new_release_id").isNull())


def release_figures(indicator_raw: DataFrame) -> DataFrame:
    """The winning delivery ``_w`` of every cell and release."""
    rows = gathered(deliveries(indicator_raw))
    return rows.groupBy(*CELL_KEY, "release_id").agg(F.max(_winner_struct(F.col("value"))).alias("_w"))


def values_at_releases(indicator_raw: DataFrame, release_log: DataFrame) -> DataFrame:
    """The current store as it stood at every release of the log, in column ``as_of``.

    A cell's figures are first reduced to one per release that delivered it.
    Each of them holds until the next such release, so it is repeated for the
    logged releases of that span only, and no release needs a pass of its own.
    """
    figures = release_figures(indicator_raw)
    following = F.lead("release_id").over(Window.partitionBy(*CELL_KEY).orderBy("release_id"))
    logged = one_row_values(release_log.agg(F.collect_set("release_id").alias("ids")))["ids"]
    spans = figures.withColumn("_until", following).withColumn("_logged", logged)
    holds = F.filter("_logged", lambda r: (r >= F.col("release_id")) & (F.col("_until").isNull() | (r < F.col("_until"))))
    return spans.select(F.explode(holds).alias("as_of"), *CELL_KEY, F.col("_w.value").alias("value"))


def merge_into_store(store: DataFrame, incoming: DataFrame, count_col: str | None) -> DataFrame:
    """Upsert ``incoming`` delivery rows into a store by the winner rule."""
    cols = [*CELL_KEY, "value", "release_id", "loaded_at"]
    if count_col is not None:
        if count_col not in incoming.columns:
            incoming = incoming.withColumn(count_col, F.lit(1).cast("long"))
        cols.append(count_col)
    return reduce_to_current(store.select(*cols).unionByName(incoming.select(*cols)), count_col)


def quarantine(indicator_raw: DataFrame, release_log: DataFrame) -> DataFrame:
    """Bad delivery rows, each with the first reason that applies.

    Every input row is either returned here or passes; exact repeats are
    reported once per copy.  The release check is a left join against the
    release log, which the planner broadcasts from its size statistics.
    """
    known = release_log.select("release_id").distinct().withColumn("_known", F.lit(True))
    tagged = indicator_raw.join(known, on="release_id", how="left")
    value = F.col("value")
    reason = (
        F.when(F.col("entity_code").isNull(), F.lit(REASON_NULL_CODE))
        .when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_RELEASE))
        .when(F.isnan(value), F.lit(REASON_NAN_VALUE))
        .when(value < 0, F.lit(REASON_NEGATIVE_VALUE))
    )
    return (
        tagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "entity_code",
            "indicator_code",
            "period",
            nan_to_null("value").alias("value"),
            "release_id",
            "loaded_at",
            "reason",
        )
    )


def wide_pivot(store: DataFrame, indicators: dict[str, str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per (entity, period), and per ``by``, with a current row of a study indicator.

    The store has one row per cell, so each conditional max picks the single
    current value of its indicator (NULL when absent or withdrawn).
    """
    indicators = indicators or STUDY_INDICATORS
    codes = list(indicators)
    rows = store.where(F.col("indicator_code").isin(codes))
    aggs = []
    for code, name in indicators.items():
        v = F.max(F.when(F.col("indicator_code") == code, F.col("value")))
        if name == "population":
            v = F.round(v, 0).cast("long")
        aggs.append(v.alias(name))
    return rows.groupBy(*by, "entity_code", "period").agg(*aggs)


def revision_history(indicator_raw: DataFrame) -> DataFrame:
    """How each cell was revised: releases, first and current figure.

    The rows are reduced in two steps: first to the winner of each (cell,
    release), then per cell over at most one row per release.  The first
    figure is the winner of the lowest release, the current figure the winner
    of the highest.  Counting releases needs no set of release ids.
    """
    per_release = release_figures(indicator_raw)
    agg = per_release.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_releases"),
        F.min("release_id").alias("first_release"),
        F.max("release_id").alias("last_release"),
        F.min("_w").alias("_first"),
        F.max("_w").alias("_last"),
    )
    first_v = F.col("_first.value")
    last_v = F.col("_last.value")
    change = last_v - first_v
    return agg.where(F.col("n_releases") >= 2).select(
        *CELL_KEY,
        "n_releases",
        "first_release",
        "last_release",
        first_v.alias("first_value"),
        last_v.alias("last_value"),
        change.alias("abs_change"),
        F.when(first_v != 0, F.lit(100.0) * change / F.abs(first_v)).alias("pct_change"),
    )


def late_arrivals(indicator_raw: DataFrame, release_log: DataFrame) -> DataFrame:
    """Per release: deliveries, late deliveries and the largest delay in days.

    A row is late when it was loaded at or after the publication of the next
    release (in release id order).  The release log is a small dimension:
    the delivery rows are joined to it and aggregated per release, so only
    one partial row per release and task crosses the network.
    """
    releases = release_log.select("release_id", "released_at", "label")
    nxt = Window.orderBy("release_id")
    releases = releases.withColumn("_next_at", F.lead("released_at").over(nxt))
    rows = indicator_raw.select("release_id", "loaded_at").join(
        releases.select("release_id", "released_at", "_next_at"), on="release_id", how="inner"
    )
    delay_days = F.timestamp_diff("MICROSECOND", F.col("released_at"), F.col("loaded_at")) / F.lit(
        86_400_000_000.0
    )
    per_release = rows.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_next_at").isNotNull() & (F.col("loaded_at") >= F.col("_next_at"))).alias(
            "n_late"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )
    return releases.join(per_release, on="release_id", how="left").select(
        "release_id",
        "label",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        F.col("max_delay_days").cast("double").alias("max_delay_days"),
    )


# Effect of a release on a cell, against the cell's figure before that release.
IMPACT_NEW = "new"
IMPACT_REVISED = "revised"
IMPACT_UNCHANGED = "unchanged"
IMPACT_FILLED = "filled"
IMPACT_WITHDRAWN = "withdrawn"


def release_cell_changes(indicator_raw: DataFrame) -> DataFrame:
    """One row per cell and release that delivered it, with the figure before.

    Within a release the winner rule picks the release's figure; the figure
    before is that of the latest earlier release delivering the cell, i.e.
    the cell's current value just before the release.
    """
    per = release_figures(indicator_raw)
    w = Window.partitionBy(*CELL_KEY).orderBy("release_id")
    value = F.col("_w.value")
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    status = (
        F.when(first, F.lit(IMPACT_NEW))
        .when(prev.isNull() & value.isNull(), F.lit(IMPACT_UNCHANGED))
        .when(prev.isNull(), F.lit(IMPACT_FILLED))
        .when(value.isNull(), F.lit(IMPACT_WITHDRAWN))
        .when(value == prev, F.lit(IMPACT_UNCHANGED))
        .otherwise(F.lit(IMPACT_REVISED))
    )
    return per.select(
        *CELL_KEY, "release_id", prev.alias("value_before"), value.alias("value"), status.alias("status")
    )


def release_impact(indicator_raw: DataFrame, release_log: DataFrame) -> DataFrame:
    """Per release: cells delivered and how many were new, revised, unchanged, filled or withdrawn.

    ``mean_abs_pct_revision`` averages |value - before| / |before| x 100 over
    the revised cells with a non-zero figure before.  Every release of the
    log gets a row (zeros when it delivered nothing); releases missing from
    the log keep their row with a NULL label.
    """
    changes = release_cell_changes(indicator_raw)
    status = F.col("status")
    before = F.col("value_before")
    pct = F.when(
        (status == IMPACT_REVISED) & (before != 0),
        F.lit(100.0) * F.abs(F.col("value") - before) / F.abs(before),
    )
    counts = [(f"n_{s}", F.count_if(status == s)) for s in
              (IMPACT_NEW, IMPACT_REVISED, IMPACT_UNCHANGED, IMPACT_FILLED, IMPACT_WITHDRAWN)]
    per_release = changes.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("n_cells"), *[c.alias(n) for n, c in counts], F.avg(pct).alias("mean_abs_pct_revision")
    )
    log = release_log.select("release_id", "label")
    out = log.join(per_release, on="release_id", how="full")
    return out.select(
        "release_id",
        "label",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ["n_cells", *[n for n, _ in counts]]],
        F.col("mean_abs_pct_revision").cast("double").alias("mean_abs_pct_revision"),
    )


def inventory(store: DataFrame) -> DataFrame:
    """Coverage of each indicator in the store: cells, entities, periods, gaps.

    Aggregated in two levels (indicator and entity, then indicator) so the
    distinct entity count needs no per-indicator set of entities.
    """
    per_entity = store.groupBy("indicator_code", "entity_code").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.count_if(F.col("value").isNull()).alias("_missing"),
        F.min("period").alias("_first"),
        F.max("period").alias("_last"),
    )
    out = per_entity.groupBy("indicator_code").agg(
        F.sum("_cells").cast("long").alias("n_cells"),
        F.count(F.lit(1)).cast("long").alias("n_entities"),
        F.min("_first").alias("first_period"),
        F.max("_last").alias("last_period"),
        F.sum("_missing").cast("long").alias("n_missing"),
    )
    return out.withColumn(
        "pct_missing", F.lit(100.0) * F.col("n_missing") / F.col("n_cells")
    )


def name_variants(indicator_raw: DataFrame, country_meta: DataFrame) -> DataFrame:
    """Entity codes whose delivered names disagree with each other or with the attributes."""
    names = (
        indicator_raw.where(F.col("entity_code").isNotNull())
        .groupBy("entity_code", "entity_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    meta = country_meta.select("entity_code", F.col("name").alias("_meta_name"))
    joined = names.join(meta, on="entity_code", how="left")
    out = joined.groupBy("entity_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_names"),
        F.max(F.col("_meta_name").isNotNull()).alias("_in_meta"),
        F.bool_and(F.col("entity_name") == F.col("_meta_name")).alias("_all_match"),
    )
    matches = F.when(F.col("_in_meta"), F.col("_all_match"))
    return out.select("entity_code", "n_names", matches.alias("matches_meta")).where(
        (F.col("n_names") > 1) | (F.col("matches_meta") == F.lit(False))
    )
