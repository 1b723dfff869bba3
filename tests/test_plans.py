"""Physical-plan checks: no Python row UDFs, no single-partition exchange
over data rows, filters and column pruning reaching the Parquet scan."""

import pytest

from compare import data_dir
from panelwise.plans.study import Study
from panelwise.sources import indicators as ind


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, data_dir("sf0.001"), materialize=False)


@pytest.mark.parametrize(
    "name",
    ["panel", "nearest_fill", "loess", "revision_history", "quarantine", "missing_by_entity", "leave_one_out"],
)
def test_no_python_udf_and_no_single_partition(study, name):
    df = getattr(study, name)
    df = df() if callable(df) else df
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A single-partition exchange may only gather per-partition rows: the
    # partial results of a global aggregate or the per-partition offsets of
    # the distributed ranking, never data rows.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            per_partition = ("partial_" in child) or ("keys=[_part" in child) or ("HashAggregate(keys=[]" in child)
            assert per_partition, child


def test_panel_scan_prunes_and_pushes(spark, study):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(study.panel_from(study.store))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "footnote" not in plan
    assert "In(indicator_code" in plan
    assert "GreaterThanOrEqual(period,1970)" in plan


@pytest.mark.parametrize("name", ["outliers", "outliers_by_region", "classification_stability"])
def test_values_are_not_shuffled_on_few_keys(spark, study, name):
    """With broadcasting by size switched off, fences and cuts still go to the values."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(study, name)())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    merges = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert not [m for m in merges if "LeftOuter" not in m and m.split("SortMergeJoin")[1].startswith((" [variable", " [region", " [period"))]


def test_deliveries_are_sorted_once_after_one_shuffle(study):
    """Nothing is sorted where deliveries are read, and what builds on the current values shuffles them no more."""
    raw = study.raw.indicator_raw
    for df in (ind.current_values(raw), ind.wide_pivot(ind.current_values(raw)), ind.revision_history(raw)):
        before, shuffle, after = _plan(df).partition("Exchange hashpartitioning(")
        assert shuffle and "Exchange" not in after
        assert "Sort" in before and "Sort" not in after


def test_figures_repeated_for_every_release_are_not_shuffled(study):
    states = ind.values_at_releases(study.raw.indicator_raw, study.raw.release_log)
    plan = _plan(ind.wide_pivot(states, by=["as_of"])).split("Subqueries")[0]
    assert plan.count("Exchange hashpartitioning(") == 1


def test_industry_rows_are_not_held_where_they_are_read(study):
    """Copies of the second source are combined after its only shuffle, not for each file."""
    combined, shuffle, read = _plan(study.industry()).partition("Exchange hashpartitioning(")
    assert shuffle and "HashAggregate" in combined
    assert "Aggregate" not in read and "Exchange" not in read
