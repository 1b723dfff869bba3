"""Named study queries over a landing area, each a function of (spark, root).

``root`` is the folder holding the landed raw tables (``<name>.parquet``).
Queries that must write tables (the store, the panel, exports, published
results) write them under the session's shared workspace for that landing
area and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.plans import jobs
from panelwise.plans.design import UP_TO_2010
from panelwise.plans.study import Study
from panelwise.session import workspace
from panelwise.sources import indicators as ind
from panelwise.sources.current_store import current_store
from panelwise.sources.raw import RawTables
from panelwise.sources.releases import merge_landed_releases


def _study(spark: SparkSession, root: str) -> Study:
    return Study(spark, root, workspace=workspace(spark, root))


def _ws(spark: SparkSession, root: str) -> str:
    return workspace(spark, root)


# Ingest and the current store


def current_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every (entity, indicator, period) cell, written as the store."""
    return _study(spark, root).store


def quarantine_indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows that cannot enter the store, each with its reason."""
    return jobs.write_quarantine(_study(spark, root), _ws(spark, root))


def incremental_release_merge(spark: SparkSession, root: str) -> DataFrame:
    """The store after applying every release in order; resumes after a stop."""
    raw = RawTables(spark, root)
    return merge_landed_releases(raw, raw.release_log, f"{_ws(spark, root)}/release_store")


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).revision_history()


def release_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per release, how many cells it added, revised, left unchanged, filled or withdrew."""
    return _study(spark, root).release_impact()


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).late_arrivals()


def indicator_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).inventory()


def indicator_wide_pivot(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).wide()


def industry_clean(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).industry()


def secondary_key_check(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).secondary_key_check()


def source_match_report(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).source_match()


def entity_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).name_variants()


def build_country_panel(spark: SparkSession, root: str) -> DataFrame:
    """The country-year panel, written after the store, with its key checked."""
    return _study(spark, root).panel


def raw_to_panel_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest: quarantine, store, secondary key check and panel tables."""
    return jobs.ingest_run(_study(spark, root), _ws(spark, root))


def panel_as_of_release(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).panel_as_of()


def panel_as_of_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Which panel values changed since the study's past release, and how."""
    return _study(spark, root).panel_release_diff()


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return jobs.csv_round_trip(_study(spark, root), _ws(spark, root))


# Panel shapes and checks


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).coverage()


def region_income_levels(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).region_income_levels()


def profile_panel(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).profile()


def unpivot_measures(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).unpivot()


def pivot_periods(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).gdp_milestones()


def entity_period_grid(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).grid()


def series_value_at(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).series_value_at()


# Groups


def classify_by_level(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).level_groups


def approx_classify_by_level(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).approx_level_groups()


def classify_by_change(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).change_groups()


def labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_labelled_panel(_study(spark, root), _ws(spark, root))


def classification_stability(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).classification_stability()


# Descriptions and diagnostics


def describe_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).describe_snapshot()


def describe_by_group(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).describe_by_group()


def describe_pooled(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).describe_pooled()


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).missing()


def missing_by_entity_report(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).missing_by_entity()


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).outliers()


def approx_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).outliers(approximate=True)


def outliers_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).outliers_by_region()


def scenario_means(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).scenario_means()


def expand_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).scenario_rows()


# Trajectories and growth


def index_to_base(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).index_to_base()


def index_milestones(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).index_milestones()


def index_with_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).index_with_benchmark()


def endpoint_growth(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).growth


def growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).growth_summary()


def growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).growth_ranking()


def loess_decompose(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).loess()


def trend_decompose_all_series(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).loess_all_series()


def residual_volatility(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).residual_volatility()


# Tests and regressions


def welch_test(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).welch()


def shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).shapiro()


def growth_hypothesis_test(spark: SparkSession, root: str) -> DataFrame:
    """Growth test end to end, writing groups, growth, summary and the test row."""
    return jobs.growth_hypothesis_run(_study(spark, root), _ws(spark, root))


def welch_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).welch_by_region()


def welch_by_window(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).welch_by_window()


def nearest_period_join(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).nearest()


def nearest_fill_sparse(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).nearest_fill()


def aligned_sample(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).aligned


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).ols_fit()


def ols_residuals(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).ols_residuals()


def ols_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).ols_scenarios()


def ols_log_band(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).ols_log_band()


def leave_one_entity_out_ols(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).leave_one_out()


def ols_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).ols_by_region().select(
        "region", "n_used", "slope", "intercept", "r2", "p_value"
    )


def highlight_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).highlighted()


def cohort_paths(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).cohort_paths()


# Whole jobs


def study_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Every analysis table written; returns the manifest of tables and rows."""
    return jobs.analysis_run(_study(spark, root), _ws(spark, root))


def chart_datasets_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every chart dataset written together; returns the manifest."""
    return jobs.chart_run(_study(spark, root), _ws(spark, root))


def publish_result_tables(spark: SparkSession, root: str) -> DataFrame:
    """The study's named result tables published; returns (table_name, n_rows)."""
    study = _study(spark, root)
    tables = jobs.result_tables(study)
    out = f"{_ws(spark, root)}/published"
    return jobs.publish_tables(spark, tables, out, jobs.PUBLISHED, rewrite_all=True).select(
        "table_name", F.col("n_rows").cast("long").alias("n_rows")
    )


def raw_source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Types, missing values, distinct texts and distributions of the raw sources."""
    return _study(spark, root).source_profile()


def inequality_hypothesis_test(spark: SparkSession, root: str) -> DataFrame:
    """The Gini regression end to end, with residual error and F test."""
    return jobs.inequality_hypothesis_run(_study(spark, root), _ws(spark, root))


def region_adjusted_inequality_test(spark: SparkSession, root: str) -> DataFrame:
    """The Gini slope within regions, with errors clustered by entity."""
    return _study(spark, root).region_adjusted_slope()


def chosen_entities_study(spark: SparkSession, root: str) -> DataFrame:
    """Growth test and Gini regression on the entities of the cohort list alone."""
    return jobs.chosen_entities_run(_study(spark, root), _ws(spark, root))


def withdraw_release(spark: SparkSession, root: str) -> DataFrame:
    """Every current figure that reverts or disappears once the faulty release is taken back.

    The store without the release is kept beside the current one, which other
    jobs go on reading.
    """
    study = _study(spark, root)
    release = study.design.faulty_release
    corrected = current_store(study.raw, f"{_ws(spark, root)}/corrected_store", withdraw=[release])
    return ind.figures_of_release(study.store, corrected, release)


def study_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Growth test and Gini regression on the data of every past release."""
    return Study(spark, root, UP_TO_2010).by_release()


def loess_decompose_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Trend of GDP per head fitted at a few vertices and interpolated between them."""
    return _study(spark, root).loess_interpolated()


def growth_path_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Years in which an entity's growth path broke, and its yearly growth between them."""
    return _study(spark, root).growth_breaks()


def gini_level_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Gini of every entity and year with its uncertainty, estimated from all its observations."""
    return _study(spark, root).gini_levels()


def industry_growth_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whether industrial growth comes before general growth or follows it."""
    return _study(spark, root).industry_lead_lag()


def income_gap_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Population-weighted inequality between entities per year, between and within the industrial groups."""
    return _study(spark, root).income_gap()


def growth_permutation_test(spark: SparkSession, root: str) -> DataFrame:
    """The growth difference judged against regroupings of all entities, without assuming normal growth."""
    return _study(spark, root).growth_permutation()


def growth_matched_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each high-group entity beside that of a low-group one of its region that started about equally rich."""
    return _study(spark, root).growth_pairs()


def panel_inequality_test(spark: SparkSession, root: str) -> DataFrame:
    """Gini on industry, income and service exports over every observed year, with entity and year effects."""
    return _study(spark, root).panel_slopes()


def resistant_inequality_line(spark: SparkSession, root: str) -> DataFrame:
    """The Gini regression so fitted that no extreme entity can pull the line."""
    return _study(spark, root).resistant_line()


def industry_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Second-source entities with unknown codes, matched by name to panel entities without the source."""
    return _study(spark, root).industry_names()
