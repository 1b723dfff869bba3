"""What happens as deliveries land, are changed, or a job stops half way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelwise.sources import indicators as ind
from panelwise.sources import releases
from panelwise.sources.current_store import current_store, landed_since
from panelwise.sources.csv_io import read_csv, write_csv
from panelwise.sources.raw import RawTables
from panelwise.sources.releases import apply_releases, merge_landed_releases
from panelwise.sources.schemas import INDICATOR_RAW
from panelwise.sources.tables import last_step, list_subfolders, read_saved, save_table, table_complete
from panelwise.streaming import panel_refresh

T0 = dt.datetime(2020, 1, 1)


def land(spark, root, rows):
    """Add made-up deliveries (entity, value, release, hour) as one more file."""
    full = [(e, e, "X", 2000, v, r, T0 + dt.timedelta(hours=h), None) for e, v, r, h in rows]
    spark.createDataFrame(full, INDICATOR_RAW).coalesce(1).write.mode("append").parquet(f"{root}/indicator_raw.parquet")
    return RawTables(spark, root)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_store_merges_each_file_once(spark, scratch):
    store = f"{scratch}/store"
    raw = land(spark, scratch, [("AAA", 1.0, 1, 0), ("AAA", 1.0, 1, 0), ("BBB", 2.0, 1, 0)])
    first = current_store(raw, store)
    before = rows_of(first)
    assert rows_of(current_store(raw, store)) == before
    raw = land(spark, scratch, [("AAA", 5.0, 2, 1), ("CCC", 9.0, 1, 1)])
    merged = rows_of(current_store(raw, store))
    assert merged == rows_of(ind.current_values(raw.indicator_raw)) and {r[0]: r[-1] for r in merged} == {"AAA": 3, "BBB": 1, "CCC": 1}
    assert rows_of(first) == before  # a result read earlier stays readable


def test_store_starts_anew_when_a_merged_file_goes(spark, scratch):
    store = f"{scratch}/store"
    current_store(land(spark, f"{scratch}/a", [("AAA", 1.0, 1, 0)]), store)
    other = land(spark, f"{scratch}/b", [("BBB", 2.0, 1, 0)])
    assert [r[0] for r in rows_of(current_store(other, store))] == ["BBB"]


def test_withdrawn_release_stays_out(spark, scratch):
    store = f"{scratch}/store"
    raw = land(spark, scratch, [("AAA", 1.0, 1, 0), ("AAA", 7.0, 2, 1), ("BBB", 8.0, 2, 1), ("CCC", None, 1, 0), ("CCC", 9.0, 2, 1)])
    before = current_store(raw, store)
    after = current_store(raw, store, withdraw=[2])
    changed = {r.entity_code: tuple(r)[3:] for r in ind.figures_of_release(before, after, 2).collect()}
    assert changed == {"AAA": (7.0, 1.0, 1, False), "BBB": (8.0, None, None, True), "CCC": (9.0, None, 1, False)}
    # Neither another withdrawal, nor a later merge, nor late rows of the release change that.
    assert rows_of(current_store(raw, store, withdraw=[2])) == rows_of(after)
    raw = land(spark, scratch, [("AAA", 6.0, 2, 5), ("DDD", 3.0, 3, 5)])
    expected = rows_of(ind.current_values(raw.indicator_raw.where("release_id <> 2")))
    assert rows_of(current_store(raw, store)) == expected and len(expected) == 3


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Lima"])
def test_late_rows_are_merged_in_any_zone(spark, scratch, zone):
    log = spark.createDataFrame([(1,), (2,)], "release_id long")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = land(spark, scratch, [("AAA", 1.0, 1, 0), ("AAA", 2.0, 2, 5)])
        apply_releases(spark, raw.indicator_raw, log, f"{scratch}/store")
        # One row three hours late, one with the newest load time seen so far.
        raw = land(spark, scratch, [("BBB", 3.0, 1, 8), ("CCC", 4.0, 1, 5)])
        out = apply_releases(spark, raw.indicator_raw, log, f"{scratch}/store")
        assert rows_of(out) == rows_of(ind.current_values(raw.indicator_raw).drop("n_deliveries"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_release_store_goes_on_with_new_files(spark, scratch):
    log = spark.createDataFrame([(1,), (2,)], "release_id long")
    root = f"{scratch}/releases"
    raw = land(spark, scratch, [("AAA", 1.0, 1, 9), ("AAA", 7.0, 3, 9)])  # the log does not know release 3
    first = merge_landed_releases(raw, log, root)
    assert rows_of(first) == rows_of(ind.current_values(raw.indicator_raw).drop("n_deliveries")) and dict(first.dtypes)["release_id"] == "bigint"
    folder = read_saved(spark, f"{root}/files").first()["store"]
    assert last_step(spark, folder) == 3 and list_subfolders(spark, folder) == ["_staging", "step=3"]
    merge_landed_releases(raw, log, root)
    assert list_subfolders(spark, f"{folder}/step=3") == ["n=1"]  # nothing was written
    raw = land(spark, scratch, [("BBB", 2.0, 1, 0), ("AAA", 8.0, 4, 10)])  # loaded before the newest row seen
    assert rows_of(merge_landed_releases(raw, log, root)) == rows_of(ind.current_values(raw.indicator_raw).drop("n_deliveries"))
    assert read_saved(spark, f"{root}/files").first()["store"] == folder
    assert last_step(spark, folder) == 4


def test_a_stopped_rewrite_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    save_table(spark.range(3), path)
    old = read_saved(spark, path)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        save_table(broken, path)
    assert read_saved(spark, path).count() == 3
    save_table(spark.range(5), path)
    assert read_saved(spark, path).count() == 5 and old.count() == 3


def test_only_new_files_are_read(spark, scratch):
    raw = land(spark, scratch, [("AAA", 1.0, 1, 0)])
    save_table(raw.files("indicator_raw"), f"{scratch}/files")
    ledger = read_saved(spark, f"{scratch}/files")
    assert landed_since(raw, raw.files("indicator_raw"), ledger).isEmpty()
    raw = land(spark, scratch, [("BBB", 2.0, 1, 0)])
    new = landed_since(raw, raw.files("indicator_raw"), ledger)
    assert len(new.inputFiles()) == 1 and [r.entity_code for r in new.collect()] == ["BBB"]
    assert landed_since(raw, ledger.limit(0), ledger) is None


def test_an_export_replaces_the_one_before(spark, scratch):
    path, rows = f"{scratch}/csv", spark.createDataFrame([("a", 1), (" b ,", None)], "t string, n int")
    write_csv(rows, path)
    with pytest.raises(Exception, match="a text reads NA"):
        write_csv(spark.createDataFrame([("NA", 1)], "t string, n int"), path)
    assert rows_of(read_csv(spark, path, rows.schema)) == rows_of(rows)
    write_csv(rows.limit(1), path)
    write_csv(rows.where("n is null"), path)
    assert rows_of(read_csv(spark, path, rows.schema)) == [(" b ,", None)]
    whole = [name for name in list_subfolders(spark, path) if table_complete(spark, f"{path}/{name}")]
    assert len(whole) == 1


def test_releases_are_merged_into_the_store_once_a_run(spark, scratch, monkeypatch):
    log, store = spark.createDataFrame([(r,) for r in range(1, 5)], "release_id long"), f"{scratch}/store"
    raw = land(spark, scratch, [("AAA", float(r), r, r) for r in range(1, 5)] + [("BBB", 1.0, 2, 2)]).indicator_raw
    save, written = save_table, []

    def stops_at_the_third(df, path, *rest):
        if path.endswith("step=3"):
            raise InterruptedError
        save(df, path, *rest)

    with monkeypatch.context() as stopped:
        stopped.setattr(releases, "save_table", stops_at_the_third)
        with pytest.raises(InterruptedError):
            apply_releases(spark, raw, log, store)
    monkeypatch.setattr(releases, "save_table", lambda df, path, *rest: written.append(path.removeprefix(store)) or save(df, path, *rest))
    assert rows_of(apply_releases(spark, raw.where("release_id <> 2"), log, store)) == rows_of(ind.current_values(raw).drop("n_deliveries"))
    # What the stopped run had applied is taken up, then the other two releases together.
    assert written == ["/step=2", "/_staging/step=3", "/_staging/step=4", "/step=4"]


def test_a_stream_refreshes_its_panel_once_a_run(spark, scratch, monkeypatch):
    entities = spark.createDataFrame([(e, e, "R", "I") for e in ("AAA", "BBB")], "entity_code string, entity_name string, region string, income_level string")
    industry = spark.createDataFrame([], "entity_code string, period int, ind_pc double, ind_pc_idx double")
    steps, save = [], panel_refresh.save_step
    monkeypatch.setattr(panel_refresh, "save_step", lambda df, root, step, *rest: steps.append(step) or save(df, root, step, *rest))

    def deliver(number, *rows):
        gdp = land(spark, f"{scratch}/{number}", rows).indicator_raw.withColumn("indicator_code", F.lit("EC.GDP.PCK"))
        gdp.coalesce(1).write.mode("append").parquet(f"{scratch}/gdp")

    def panel():
        out = panel_refresh.run_panel_stream(spark, f"{scratch}/gdp", f"{scratch}/store", f"{scratch}/panel", f"{scratch}/checkpoint", entities, industry, 1970, 2023)
        return {r.entity_code: r.gdp_pc for r in out.collect()}

    deliver(0, ("AAA", 1.0, 1, 0))
    deliver(1, ("BBB", 2.0, 1, 0))
    assert panel() == {"AAA": 1.0, "BBB": 2.0} and steps == [1]
    deliver(2, ("AAA", 5.0, 2, 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(panel_refresh, "refresh_panel_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            panel()
    assert panel() == {"AAA": 5.0, "BBB": 2.0} and steps == [1, 2]
