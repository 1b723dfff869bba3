import datetime as dt
import math

from pyspark.sql import functions as F

from panelwise.sources import indicators as ind
from panelwise.sources.releases import apply_releases
from panelwise.sources.schemas import INDICATOR_RAW, RELEASE_LOG

T0 = dt.datetime(2020, 1, 1)


def raw(spark, rows):
    full = [
        (e, "Name", c, p, v, r, T0 + dt.timedelta(days=d), None) for (e, c, p, v, r, d) in rows
    ]
    return spark.createDataFrame(full, INDICATOR_RAW)


def releases(spark, ids):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(days=30 * k), f"r{i}", "scheduled", None) for k, i in enumerate(ids)], RELEASE_LOG
    )


# Made-up deliveries covering each rule of the winner order.
ROWS = [
    # (entity, code, period, value, release, day)
    ("AAA", "X", 2000, 1.0, 1, 0),
    ("AAA", "X", 2000, 2.0, 2, 1),
    ("AAA", "X", 2000, 9.0, 1, 50),      # late row of an older release: loses
    ("AAA", "X", 2001, float("nan"), 2, 1),  # NaN winner becomes NULL
    ("AAA", "X", 2001, 5.0, 1, 0),
    ("AAA", "X", 2002, None, 3, 2),        # withdrawn figure stays NULL
    ("AAA", "X", 2002, 4.0, 2, 1),
    ("AAA", "X", 2003, 3.0, 2, 1),         # tie on release and load: largest value
    ("AAA", "X", 2003, 7.0, 2, 1),
    ("AAA", "X", 2003, None, 2, 1),
    ("AAA", "X", 2003, 7.0, 2, 1),         # exact repeat
    (None, "X", 2003, 1.0, 2, 1),          # no code: not in the store
    ("aaa", "X", 2000, 1.0, 1, 0),         # codes compare exactly
]


def test_winner_rule(spark):
    got = {(r.entity_code, r.period): r for r in ind.current_values(raw(spark, ROWS)).collect()}
    assert got[("AAA", 2000)].value == 2.0 and got[("AAA", 2000)].n_deliveries == 3
    assert got[("AAA", 2001)].value is None and got[("AAA", 2001)].release_id == 2
    assert got[("AAA", 2002)].value is None and got[("AAA", 2002)].release_id == 3
    assert got[("AAA", 2003)].value == 7.0 and got[("AAA", 2003)].n_deliveries == 4
    assert ("aaa", 2000) in got and len(got) == 5


def test_winner_independent_of_order_and_merge_is_idempotent(spark):
    a = ind.current_values(raw(spark, ROWS)).collect()
    b = ind.current_values(raw(spark, list(reversed(ROWS))).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    store = ind.current_values(raw(spark, ROWS[:6]))
    merged = ind.merge_into_store(store, ind.deliveries(raw(spark, ROWS[6:])), "n_deliveries")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, a))
    again = ind.merge_into_store(merged, ind.deliveries(raw(spark, ROWS[6:])).limit(0), "n_deliveries")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, a))


def test_quarantine_reasons_in_order(spark):
    rows = [
        (None, "X", 2000, float("nan"), 9, 0),
        ("AAA", "X", 2000, -1.0, 9, 0),
        ("AAA", "X", 2000, float("nan"), 1, 0),
        ("AAA", "X", 2000, -1.0, 1, 0),
        ("AAA", "X", 2000, -1.0, 1, 0),
        ("AAA", "X", 2000, None, 1, 0),
        ("AAA", "X", 2000, 3.0, 1, 0),
    ]
    q = ind.quarantine(raw(spark, rows), releases(spark, [1, 2])).collect()
    reasons = sorted(r.reason for r in q)
    assert reasons == ["nan_value", "negative_value", "negative_value", "null_code", "unknown_release"]
    assert all(r.value is None or not math.isnan(r.value) for r in q)


def test_release_merge_resumes_and_takes_late_rows(spark, scratch):
    rows = [r for r in ROWS if r[0] is not None]
    df = raw(spark, rows)
    log = releases(spark, [1, 2, 3])
    root = f"{scratch}/store"
    apply_releases(spark, df.where(F.col("loaded_at") < T0 + dt.timedelta(days=10)), log, root, until_release=2)
    out = apply_releases(spark, df, log, root)
    expect = ind.current_values(df).drop("n_deliveries")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expect.collect()))
    rerun = apply_releases(spark, df, log, root)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, expect.collect()))


def test_release_merge_takes_late_rows_without_new_release(spark, scratch):
    rows = [r for r in ROWS if r[0] is not None]
    df = raw(spark, rows)
    log = releases(spark, [1, 2, 3])
    root = f"{scratch}/store"
    early = df.where(F.col("loaded_at") < T0 + dt.timedelta(days=10))
    apply_releases(spark, early, log, root)
    # A late row of release 2 arrives after every release was applied.
    late_row = raw(spark, [("AAA", "X", 2000, 8.0, 2, 60)])
    out = apply_releases(spark, early.unionByName(late_row), log, root)
    got = {(r.entity_code, r.period): r.value for r in out.collect()}
    assert got[("AAA", 2000)] == 8.0
    expect = ind.current_values(early.unionByName(late_row)).drop("n_deliveries")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expect.collect()))


def test_revision_history(spark):
    out = {(r.period): r for r in ind.revision_history(raw(spark, ROWS)).collect()}
    r = out[2000]
    assert (r.n_releases, r.first_release, r.last_release) == (2, 1, 2)
    assert r.first_value == 9.0 and r.last_value == 2.0
    assert abs(r.pct_change - 100 * (2.0 - 9.0) / 9.0) < 1e-12
    assert 2003 not in out


def test_release_impact_labels_each_cell(spark):
    # Made-up deliveries: one cell per kind of effect, with a repeat and a NaN.
    rows = [
        ("AAA", "X", 2000, 1.0, 1, 0),
        ("AAA", "X", 2000, 1.5, 2, 1),           # revised by 50%
        ("AAA", "X", 2001, 2.0, 1, 0),
        ("AAA", "X", 2001, 2.0, 2, 1),           # unchanged restatement
        ("AAA", "X", 2001, 2.0, 2, 1),           # exact repeat of it
        ("AAA", "X", 2002, None, 1, 0),
        ("AAA", "X", 2002, 3.0, 2, 1),           # filled
        ("AAA", "X", 2003, 4.0, 1, 0),
        ("AAA", "X", 2003, float("nan"), 2, 1),  # withdrawn (NaN counts as missing)
        ("AAA", "X", 2004, 5.0, 2, 1),           # new in release 2
    ]
    got = {(r.period, r.release_id): r.status for r in ind.release_cell_changes(raw(spark, rows)).collect()}
    assert got == {
        (2000, 1): "new", (2000, 2): "revised",
        (2001, 1): "new", (2001, 2): "unchanged",
        (2002, 1): "new", (2002, 2): "filled",
        (2003, 1): "new", (2003, 2): "withdrawn",
        (2004, 2): "new",
    }
    report = {r.release_id: r for r in ind.release_impact(raw(spark, rows), releases(spark, [1, 2, 3])).collect()}
    r2 = report[2]
    assert (r2.n_cells, r2.n_new, r2.n_revised, r2.n_unchanged, r2.n_filled, r2.n_withdrawn) == (5, 1, 1, 1, 1, 1)
    assert abs(r2.mean_abs_pct_revision - 50.0) < 1e-12
    assert report[3].n_cells == 0 and report[3].mean_abs_pct_revision is None
