import random

import numpy as np
from pyspark.sql import functions as F

from panelwise.operators.ordering import approx_quantiles, bracketed_counts, exact_quantiles, with_positions



def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    r = exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()[0]
    assert (r.n, r.q1, r.med, r.q3) == (4, 1.75, 3.0, 5.5)


def test_grouped_quantiles_match_numpy_after_repartition(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        n = rng.randint(1, 60)
        # repeated values are deliberate: ties must not change the result
        rows += [(g, float(rng.choice([1, 2, 2, 3, rng.random() * 100]))) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, "v", {"p10": 0.1, "med": 0.5, "p90": 0.9}, ["g"]).collect()}
    for g in ["a", "b", "c"]:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        for name, p in [("p10", 0.1), ("med", 0.5), ("p90", 0.9)]:
            assert abs(getattr(got[g], name) - np.quantile(vals, p)) < 1e-9


def test_group_without_values_has_no_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, v double")
    got = exact_quantiles(df, "v", {"med": 0.5}, ["g"]).collect()
    assert [r.g for r in got] == ["a"]


def test_positions_are_a_permutation_in_order(spark):
    rows = [(i % 7, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(6)
    out = with_positions(df, [F.col("v").asc(), F.col("k").desc()]).collect()
    pos = sorted(r.position for r in out)
    assert pos == list(range(1, 201))
    ordered = [(r.v, -r.k) for r in sorted(out, key=lambda r: r.position)]
    assert ordered == sorted(ordered)


def test_a_value_that_holds_most_rows(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id").cast("double")).otherwise(5.0).alias("v"), (F.col("id") % 2).alias("g"))
    vals = [float(i) if i % 10 == 0 else 5.0 for i in range(20_000)]
    r = exact_quantiles(df, "v", {"p5": 0.05, "med": 0.5, "p95": 0.95}).first()
    assert (r.n, r.p5, r.med, r.p95) == (20_000, *np.quantile(vals, [0.05, 0.5, 0.95]))
    even = {r.g: r.med for r in exact_quantiles(df, "v", {"med": 0.85}, ["g"]).collect()}
    assert even == {g: np.quantile(vals[g::2], 0.85) for g in (0, 1)}


def test_ranking_sorts_no_table_in_one_task(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    for out in (with_positions(df, [F.col("v").asc()]), exact_quantiles(df, "v", {"med": 0.5})):
        lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
        gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        assert all("keys=[_part" in child or "keys=[_at" in child or "partial_" in child for child in gathered), gathered


def test_approx_quantiles_within_rank_error(spark):
    vals = [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = approx_quantiles(df, "v", {"q1": 0.25, "q3": 0.75}).collect()[0]
    assert abs(r.q1 - 250) <= 1 and abs(r.q3 - 750) <= 1


def test_a_large_group_is_narrowed_to_its_brackets(spark):
    # Ranks far beyond the accuracy of the sketch, with a value that many rows share.
    df = spark.range(0, 400_000, 1, 8).select(F.when(F.col("id") % 5 == 0, -1.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double")).alias("v"))
    vals = np.array([r.v for r in df.collect()])
    probs = {"lo": 0.0, "a": 0.1, "b": 0.25000001, "c": 0.5, "d": 0.9999, "hi": 1.0}
    # Only what is counted near the quantiles is sorted.
    assert bracketed_counts(df.withColumnRenamed("v", "_v"), list(probs.values()), []).count() < 0.005 * len(vals)
    r = exact_quantiles(df, "v", probs).first()
    assert np.allclose([r[k] for k in probs], np.quantile(vals, list(probs.values())), rtol=1e-12)


def test_values_are_not_moved_to_a_task_for_each_group(spark):
    values = spark.range(100).selectExpr("id % 3 as g", "double(id) as _v")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = bracketed_counts(values, [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
