"""Assemble the entity-period panel and check its coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.sources.schemas import PANEL

PANEL_KEY = ["entity_code", "period"]
PANEL_COLUMNS = [f.name for f in PANEL.fields]

AGGREGATES_REGION = "Aggregates"


def panel_entities(country_meta: DataFrame, exclude_region: str = AGGREGATES_REGION) -> DataFrame:
    """Entity attributes of the units of study (aggregates excluded)."""
    return country_meta.where(F.col("region") != exclude_region).select(
        "entity_code",
        F.col("name").alias("entity_name"),
        "region",
        "income_level",
    )


def build_panel(
    primary: DataFrame,
    entities: DataFrame,
    secondary: DataFrame,
    first_period: int,
    last_period: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join the second source onto the primary rows of the study entities.

    ``primary`` is one row per (entity_code, period), and per ``by`` where it
    holds several states of the data, with the primary measures, ``entities`` one row per entity with its attributes and
    ``secondary`` one row per (entity_code, period).  The primary decides
    which rows exist; the window filter reaches both Parquet scans.
    """
    rows = primary.where(F.col("period").between(first_period, last_period))
    rows = rows.join(entities, on="entity_code", how="inner")
    sec = secondary.where(F.col("period").between(first_period, last_period))
    out = rows.join(sec, on=PANEL_KEY, how="left")
    return out.select(*by, *PANEL_COLUMNS)


def assert_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise when ``key`` repeats in ``df`` (one distributed aggregation)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key {list(key)} repeats, e.g. {dup[0].asDict()}")


def source_match(
    primary_rows: DataFrame, secondary_rows: DataFrame, key: str = "entity_code"
) -> DataFrame:
    """Which entities each source covers, from per-source (entity, period) rows."""
    p = primary_rows.groupBy(key).agg(F.count_distinct("period").alias("n_primary_years"))
    s = secondary_rows.groupBy(key).agg(F.count_distinct("period").alias("n_secondary_years"))
    j = p.withColumn("_p", F.lit(True)).join(s.withColumn("_s", F.lit(True)), on=key, how="full")
    in_p = F.coalesce(F.col("_p"), F.lit(False))
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    status = F.when(in_p & in_s, "both").when(in_p, "primary_only").otherwise("secondary_only")
    return j.select(
        key,
        in_p.alias("in_primary"),
        in_s.alias("in_secondary"),
        status.alias("status"),
        F.coalesce("n_primary_years", F.lit(0)).cast("long").alias("n_primary_years"),
        F.coalesce("n_secondary_years", F.lit(0)).cast("long").alias("n_secondary_years"),
    )


def coverage(panel: DataFrame, secondary_col: str = "ind_pc") -> DataFrame:
    """Rows, entities, periods and entities having the second source at all."""
    per_entity = panel.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col(secondary_col).isNotNull()).alias("_has"),
    )
    ent = per_entity.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_entities"),
        F.count_if(F.col("_has")).cast("long").alias("n_entities_with_secondary"),
    )
    periods = panel.select("period").distinct().agg(F.count(F.lit(1)).cast("long").alias("n_periods"))
    return ent.select(
        "*", one_row_values(periods)["n_periods"].alias("n_periods")
    ).select(
        "n_rows",
        "n_entities",
        "n_periods",
        "n_entities_with_secondary",
        (F.col("n_entities") - F.col("n_entities_with_secondary")).alias("n_entities_without_secondary"),
    )


def attribute_combinations(panel: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct attribute combinations with how many entities hold each."""
    per_entity = panel.groupBy(*attrs, "entity_code").agg(F.count(F.lit(1)).alias("_r"))
    return per_entity.groupBy(*attrs).agg(F.count(F.lit(1)).cast("long").alias("n_entities"))


def entity_period_grid(
    panel: DataFrame, periods: Sequence[int], period_col: str = "ref_period", entity: str = "entity_code"
) -> DataFrame:
    """Every panel entity crossed with every reference period.

    The period list is a parameter of known, small length; each entity row
    is expanded by it in place, so the entity side stays distributed and
    no join is needed.
    """
    refs = F.array(*[F.lit(int(p)) for p in periods]).cast("array<int>")
    entities = panel.select(entity).distinct()
    return entities.select(entity, F.explode(refs).alias(period_col))


def value_at(panel: DataFrame, entity: str, period: int, value: str) -> DataFrame:
    """One series' value at one period: a filtered projection, pushed to the scan."""
    return panel.where((F.col("entity_code") == entity) & (F.col("period") == period)).select(
        "entity_code", "period", value
    )


# Change labels of a panel value between two builds, in the order they are tested.
DIFF_NEW_ROW = "new_row"
DIFF_DROPPED_ROW = "dropped_row"
DIFF_FILLED = "filled"
DIFF_WITHDRAWN = "withdrawn"
DIFF_REVISED = "revised"


def panel_diff(
    then: DataFrame, now: DataFrame, measures: Sequence[str], key: Sequence[str] = tuple(PANEL_KEY)
) -> DataFrame:
    """Every panel value that differs between two builds of the panel, in long form.

    One row per (key, measure) whose value is not the same in ``then`` and
    ``now`` (NULL equals NULL), with both values as doubles, the change and
    a status: ``new_row`` or ``dropped_row`` when the row exists in one
    build only, else ``filled`` (NULL before), ``withdrawn`` (NULL now) or
    ``revised``.  One full outer join on the key; the measures are unpivoted
    in place.
    """
    key = list(key)
    t = then.select(*key, F.lit(True).alias("_in_then"), *[F.col(m).cast("double").alias(f"_t_{m}") for m in measures])
    n = now.select(*key, F.lit(True).alias("_in_now"), *[F.col(m).cast("double").alias(f"_n_{m}") for m in measures])
    cells = t.join(n, on=key, how="full")
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"_t_{m}").alias("value_then"), F.col(f"_n_{m}").alias("value_now"))
            for m in measures
        ]
    )
    long = cells.select(*key, "_in_then", "_in_now", F.explode(pairs).alias("_c")).select(
        *key, "_in_then", "_in_now", "_c.measure", "_c.value_then", "_c.value_now"
    )
    then_v, now_v = F.col("value_then"), F.col("value_now")
    status = (
        F.when(F.col("_in_then").isNull(), F.lit(DIFF_NEW_ROW))
        .when(F.col("_in_now").isNull(), F.lit(DIFF_DROPPED_ROW))
        .when(then_v.isNull(), F.lit(DIFF_FILLED))
        .when(now_v.isNull(), F.lit(DIFF_WITHDRAWN))
        .otherwise(F.lit(DIFF_REVISED))
    )
    return long.where(~then_v.eqNullSafe(now_v)).select(
        *key, "measure", "value_then", "value_now", (now_v - then_v).alias("change"), status.alias("status")
    )
