"""The stored current values of a landing area, which every later job reads.

The store remembers the delivery files it has merged.  A run merges the files
that have landed since, each exactly once, so ``n_deliveries`` stays exact.  If
a merged file was changed or removed, the store starts anew, since its rows
could not be taken back out.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources import indicators as ind
from panelwise.sources.raw import RawTables
from panelwise.sources.schemas import STORE
from panelwise.sources.tables import FILE_COLUMNS, read_saved, read_table, save_table, saved


def landed_since(raw: RawTables, now: DataFrame, merged: DataFrame) -> DataFrame | None:
    """Deliveries in the files ``now`` that are not in ``merged``; None if one of those files was changed or removed.

    Only the new files are read.
    """
    known, listed = (files.select(*FILE_COLUMNS, F.lit(True).alias(name)) for files, name in ((merged, "_known"), (now, "_listed")))
    changes = known.join(listed, FILE_COLUMNS, "full").where("_known is null or _listed is null").select("path", "_listed").collect()
    if any(r._listed is None for r in changes):
        return None
    return raw.read("indicator_raw", [r.path for r in changes]) if changes else raw.indicator_raw.limit(0)


def current_store(raw: RawTables, root: str, withdraw: Collection[int] = ()) -> DataFrame:
    """Bring the store under ``root`` up to date with the landed deliveries and return it.

    The releases in ``withdraw`` are taken out of the store for good: their
    deliveries no longer count, neither those merged before nor those that land
    later.  That needs one pass over all deliveries; naming them again does nothing.

    The list of merged files is written last and names the version of the
    values it belongs to and the withdrawn releases; a run stopped before that
    leaves the store as it was and is repeated by the next.
    """
    spark, values, files = raw.spark, f"{root}/values", f"{root}/files"
    # A listing is fixed when it is opened: files that land from here on wait for the next run.
    now = raw.files("indicator_raw")
    store, withdrawn = None, set(withdraw)
    ledger = read_saved(spark, files) if saved(spark, files) else None
    entry = ledger.first() if ledger is not None else None
    if entry is not None:
        # Ledgers written before anything could be withdrawn lack the column.
        earlier = set(entry.asDict().get("withdrawn") or ())
        rows = landed_since(raw, now, ledger)
        if rows is not None and withdrawn <= earlier:
            store = read_table(spark, entry["version"], STORE)
            if rows.isEmpty():
                return store.select(*STORE.fieldNames())
        withdrawn |= earlier
    if store is None:
        rows = raw.read("indicator_raw", [r.path for r in now.select("path").collect()])
        store = ind.current_values(ind.without_releases(rows, withdrawn))
    else:
        store = ind.merge_into_store(store, ind.deliveries(ind.without_releases(rows, withdrawn)), "n_deliveries")
    save_table(store, values)
    merged = now.withColumn("version", F.lit(saved(spark, values)))
    save_table(merged.withColumn("withdrawn", F.array(*map(F.lit, sorted(withdrawn))).cast("array<bigint>")), files)
    return read_saved(spark, values, STORE).select(*STORE.fieldNames())
