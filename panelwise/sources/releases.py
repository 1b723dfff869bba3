"""Apply indicator releases one at a time to a stored current table.

Each release is reduced to its own figures, one row per cell, and these are saved
beside the table as plain Parquet, so a stopped run resumes with the next release.
At the end of a run the table takes up the figures of all releases saved since it
was last written, and becomes a step named after the last of them.  A release thus
costs as much as it delivers, not as much as the whole table holds.  Rows that land
after their release was applied are merged by the next run.  Because the winner
rule is a maximum under a total order, re-applying a release, or a late row that
loses, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.sources import indicators as ind
from panelwise.sources.current_store import landed_since
from panelwise.sources.raw import RawTables
from panelwise.sources.schemas import STORE
from panelwise.sources.tables import last_step, read_saved, remove_own_folder, save_table, saved, saved_since, step_path

STORE_COLUMNS = [f.name for f in STORE.fields if f.name != "n_deliveries"]


def take_up_figures(spark: SparkSession, store_root: str) -> DataFrame:
    """Merge the releases saved beside the store since it was last written, if any, and return the store."""
    last, figures = last_step(spark, store_root), f"{store_root}/_staging"
    store = spark.createDataFrame([], STORE) if last is None else read_saved(spark, step_path(store_root, last), STORE)
    store, new = store.select(*STORE_COLUMNS), saved_since(spark, figures, last)
    if not new:
        return store
    merged = ind.merge_into_store(store, spark.read.schema(STORE).parquet(*new), None)
    path = step_path(store_root, last_step(spark, figures))
    save_table(merged, path)
    return read_saved(spark, path, STORE).select(*STORE_COLUMNS)


def apply_releases(
    spark: SparkSession,
    indicator_raw: DataFrame,
    release_log: DataFrame,
    store_root: str,
    until_release: int | None = None,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Merge every not yet applied release, in ascending release id, and return the store.

    Releases are those of the log and those that the deliveries name.
    ``landed`` holds the deliveries that have landed since the last run; those
    of releases applied by then are merged as late rows.  Without it, late rows
    are those loaded no earlier than the newest load time in the store.
    ``until_release`` stops after that release (used to resume in steps).

    The pending deliveries are first written once, partitioned by release, so
    that each release reads only its own; they are removed at the end.
    """
    # A stopped run may have left releases that are applied but not yet in the store.
    store = take_up_figures(spark, store_root)
    rows = ind.deliveries(indicator_raw)
    named = release_log.select("release_id").unionAll(rows.select("release_id")).where("release_id is not null").distinct()
    last = last_step(spark, store_root)
    pending = [r for r in sorted(int(r.release_id) for r in named.collect()) if (last is None or r > last) and (until_release is None or r <= until_release)]
    if last is not None:
        if landed is not None:
            late = ind.deliveries(landed).where(F.col("release_id") <= last)
        else:
            # Compared in Spark, where both times are without zone.
            late = rows.where((F.col("release_id") <= last) & (F.col("loaded_at") >= store.agg(F.max("loaded_at")).scalar()))
        if not late.isEmpty():
            save_table(ind.merge_into_store(store, late, None), step_path(store_root, last))
            store = read_saved(spark, step_path(store_root, last), STORE).select(*STORE_COLUMNS)
    if not pending:
        return store
    staged = f"{store_root}/_staging/run-{uuid.uuid4().hex[:12]}"
    rows.where(F.col("release_id").isin(pending)).write.partitionBy("release_id").parquet(staged)
    source, made = spark.read.schema(rows.schema).parquet(staged), []
    for release in pending:
        made.append(step_path(f"{store_root}/_staging", release))
        save_table(ind.reduce_to_current(source.where(F.col("release_id") == release), None), made[-1])
    store = take_up_figures(spark, store_root)
    for folder in [staged, *made]:
        remove_own_folder(spark, folder)
    return store


def merge_landed_releases(raw: RawTables, release_log: DataFrame, root: str) -> DataFrame:
    """Apply the releases of a landing area to the store kept for it under ``root``.

    The store goes on as long as delivery files are only added: new files bring
    new releases and late rows.  Where a merged file was changed or removed, a
    new store starts, since its rows could not be taken back out.
    """
    spark, files = raw.spark, f"{root}/files"
    now = raw.files("indicator_raw")
    ledger = read_saved(spark, files) if saved(spark, files) else None
    landed = landed_since(raw, now, ledger) if ledger is not None else None
    if landed is None:
        store_root = f"{root}/store-{uuid.uuid4().hex[:12]}"
        # Noted at once: a stopped first run goes on with the next release.
        save_table(now.withColumn("store", F.lit(store_root)), files)
        return apply_releases(spark, raw.indicator_raw, release_log, store_root)
    store_root = ledger.first()["store"]
    out = apply_releases(spark, raw.indicator_raw, release_log, store_root, landed=landed)
    if not landed.isEmpty():
        # Noted after the merge: a stopped run merges its late rows again, which changes nothing.
        save_table(now.withColumn("store", F.lit(store_root)), files)
    return out
