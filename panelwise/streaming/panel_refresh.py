"""Keep the study panel current while indicator deliveries stream in.

Each run updates the indicator store with the deliveries that have landed (see
``upsert``) and then rebuilds only the panel rows of the (entity, period) cells
they touched: those rows are computed from the new store, the second source and
the entity attributes, and replace the earlier ones in the next step of the panel.
A run stopped in between leaves these deliveries in place for the next, so
restarts neither lose nor repeat updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.panel import PANEL_COLUMNS, PANEL_KEY, build_panel
from panelwise.sources import indicators as ind
from panelwise.sources.schemas import PANEL
from panelwise.sources.tables import last_step, read_saved, save_step, saved, step_path
from panelwise.streaming.upsert import deliveries_since, run_store_stream


def refresh_panel_rows(
    spark: SparkSession,
    batch: DataFrame,
    store: DataFrame,
    batch_id: int,
    panel_root: str,
    entities: DataFrame,
    secondary: DataFrame,
    first_period: int,
    last_period: int,
    made: list[int],
) -> None:
    """Write the panel with the cells of ``batch`` as they are in ``store``; ``made`` as for ``save_step``."""
    if not saved(spark, step_path(panel_root, batch_id)):
        touched = (
            batch.where(F.col("entity_code").isNotNull() & F.col("indicator_code").isin(list(ind.STUDY_INDICATORS)))
            .select("entity_code", "period")
            .distinct()
        )
        last = last_step(spark, panel_root)
        # The first panel has all rows of the store.
        cells = store if last is None else store.join(touched, PANEL_KEY, "left_semi")
        fresh = build_panel(ind.wide_pivot(cells), entities, secondary, first_period, last_period)
        if last is not None:
            kept = read_saved(spark, step_path(panel_root, last), PANEL).join(touched, PANEL_KEY, "left_anti")
            fresh = kept.select(*PANEL_COLUMNS).unionByName(fresh.select(*PANEL_COLUMNS))
        save_step(fresh.select(*PANEL_COLUMNS), panel_root, batch_id, made)


def run_panel_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    panel_root: str,
    checkpoint: str,
    entities: DataFrame,
    secondary: DataFrame,
    first_period: int,
    last_period: int,
    files_per_batch: int = 1,
) -> DataFrame:
    """Drain the landing folder, update store and panel, and return the panel."""

    def on_merge(store: DataFrame, step: int) -> None:
        landed = deliveries_since(spark, store_root, last_step(spark, panel_root))
        refresh_panel_rows(spark, landed, store, step, panel_root, entities, secondary, first_period, last_period, [])

    run_store_stream(spark, landing, store_root, checkpoint, files_per_batch, on_merge)
    return read_latest_panel(spark, panel_root)


def read_latest_panel(spark: SparkSession, panel_root: str) -> DataFrame:
    last = last_step(spark, panel_root)
    if last is None:
        raise FileNotFoundError(f"no panel under {panel_root}")
    return read_saved(spark, step_path(panel_root, last), PANEL)
