"""Whole jobs that write their tables: ingest, analysis, charts and publishing.

Every job writes its tables under a workspace folder on the shared file
system, each as a new version that counts once Spark has committed it (see
``sources.tables``), so a job stopped half way leaves the earlier tables in
place and can be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.plans.study import Study
from panelwise.sources.csv_io import read_csv, write_csv
from panelwise.sources.schemas import PANEL
from panelwise.sources.tables import read_saved, save_table, saved


def _path(workspace: str, name: str) -> str:
    return f"{workspace.rstrip('/')}/{name}"


def write_quarantine(study: Study, workspace: str) -> DataFrame:
    path = _path(workspace, "quarantine")
    save_table(study.quarantine(), path)
    return read_saved(study.spark, path)


def ingest_run(study: Study, workspace: str) -> DataFrame:
    """Validate deliveries, quarantine bad rows, merge new ones into the store, build the panel.

    Side tables: ``quarantine``, ``current_store``, ``secondary_key_check``
    and ``panel``.  The landed files are read with declared schemas.
    """
    write_quarantine(study, workspace)
    save_table(study.secondary_key_check(), _path(workspace, "secondary_key_check"))
    return study.panel


def write_labelled_panel(study: Study, workspace: str) -> DataFrame:
    path = _path(workspace, "labelled_panel")
    save_table(study.labelled, path)
    return read_saved(study.spark, path)


def growth_hypothesis_run(study: Study, workspace: str) -> DataFrame:
    """Classify, compute growth, test; write the groups, growth, summary and test row."""
    base = _path(workspace, "growth_hypothesis")
    save_table(study.level_groups, f"{base}/classify_by_level")
    groups = read_saved(study.spark, f"{base}/classify_by_level")
    save_table(study.growth, f"{base}/endpoint_growth")
    growth = read_saved(study.spark, f"{base}/endpoint_growth")
    done = Study(study.spark, study.raw.root, study.design, materialize=False, store=study.store, panel=study.panel)
    done.__dict__["level_groups"] = groups
    done.__dict__["growth"] = growth
    save_table(done.growth_summary(), f"{base}/growth_summary")
    save_table(done.growth_hypothesis(), f"{base}/test")
    return read_saved(study.spark, f"{base}/test")


def inequality_hypothesis_run(study: Study, workspace: str) -> DataFrame:
    """Match, fit and report the Gini regression; write each step's table and the report."""
    base = _path(workspace, "inequality_hypothesis")
    save_table(study.nearest(), f"{base}/nearest_period_join")
    save_table(study.aligned, f"{base}/aligned_sample")
    save_table(study.ols_fit(), f"{base}/ols_fit")
    save_table(study.ols_scenarios(), f"{base}/ols_scenarios")
    save_table(study.inequality_report(), f"{base}/summary")
    return read_saved(study.spark, f"{base}/summary")


def chosen_entities_run(study: Study, workspace: str) -> DataFrame:
    """Both hypotheses judged within the analyst's chosen entities; writes the tables they rest on."""
    base = _path(workspace, "chosen_entities")
    codes = study.raw.cohort_members.select("entity_code").where("entity_code is not null").distinct()
    chosen = study.restricted_to(codes)
    save_table(chosen.panel, f"{base}/panel")
    save_table(chosen.level_groups, f"{base}/classify_by_level")
    save_table(chosen.growth, f"{base}/endpoint_growth")
    save_table(chosen.aligned, f"{base}/aligned_sample")
    panel = read_saved(study.spark, f"{base}/panel", PANEL)
    listed = one_row_values(codes.agg(F.count("*").alias("n_chosen")))
    present = one_row_values(panel.agg(F.count_distinct("entity_code").alias("n_entities")))
    slope = one_row_values(chosen.ols_fit().where("term = 'slope'").select("n", "estimate", "r2", "p_value"))
    growth = chosen.welch()
    columns = ["n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "ci_low", "ci_high", "reject"]
    return growth.select(
        listed["n_chosen"].alias("n_chosen"), present["n_entities"].alias("n_entities"), *columns,
        slope["n"].alias("n_used"), slope["estimate"].alias("slope"), slope["r2"].alias("r2"), slope["p_value"].alias("slope_p_value"),
    )


def csv_round_trip(study: Study, workspace: str) -> DataFrame:
    path = _path(workspace, "exports/panel_csv")
    write_csv(study.panel, path)
    return read_csv(study.spark, path, PANEL)


# Result tables of the study, published under these names for later sessions.
PUBLISHED = [
    "build_country_panel",
    "classify_by_level",
    "labelled_panel",
    "describe_snapshot",
    "describe_by_group",
    "describe_pooled",
    "missing_report",
    "iqr_outliers",
    "scenario_means",
    "index_milestones",
    "residual_volatility",
    "growth_summary",
    "welch_test",
    "aligned_sample",
    "ols_fit",
    "ols_scenarios",
]


def result_tables(study: Study) -> dict[str, DataFrame]:
    """The study's named result tables (lazy)."""
    return {
        "build_country_panel": study.panel,
        "classify_by_level": study.level_groups,
        "labelled_panel": study.labelled,
        "describe_snapshot": study.describe_snapshot(),
        "describe_by_group": study.describe_by_group(),
        "describe_pooled": study.describe_pooled(),
        "missing_report": study.missing(),
        "iqr_outliers": study.outliers(),
        "scenario_means": study.scenario_means(),
        "index_milestones": study.index_milestones(),
        "residual_volatility": study.residual_volatility(),
        "growth_summary": study.growth_summary(),
        "welch_test": study.welch(),
        "aligned_sample": study.aligned,
        "ols_fit": study.ols_fit(),
        "ols_scenarios": study.ols_scenarios(),
    }


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, names: list[str], rewrite_all: bool = False
) -> DataFrame:
    """Write each named table under ``root`` and return a (table_name, n_rows) manifest.

    A table already complete from an earlier run is kept unless
    ``rewrite_all``; row counts are read from the written tables.
    """
    manifest = []
    for name in names:
        path = _path(root, name)
        if rewrite_all or not saved(spark, path):
            save_table(tables[name], path)
        manifest.append((name, read_saved(spark, path).count()))
    return spark.createDataFrame(manifest, "table_name string, n_rows bigint")


def analysis_run(study: Study, workspace: str) -> DataFrame:
    """Every description, diagnostic, trajectory, test and regression table.

    Writes each result under ``analysis/<name>`` and returns the manifest.
    """
    tables = {
        **result_tables(study),
        "classify_by_change": study.change_groups(),
        "expand_scenarios": study.scenario_rows(),
        "index_to_base": study.index_to_base(),
        "endpoint_growth": study.growth,
        "loess_decompose": study.loess(),
        "shapiro_wilk": study.shapiro(),
        "ols_residuals": study.ols_residuals(),
        "leave_one_entity_out_ols": study.leave_one_out(),
        "welch_by_region": study.welch_by_region(),
        "ols_by_region": study.ols_by_region(),
        "growth_ranking": study.growth_ranking(),
        "outliers_by_region": study.outliers_by_region(),
        "missing_by_entity_report": study.missing_by_entity(),
    }
    return publish_tables(study.spark, tables, _path(workspace, "analysis"), list(tables), rewrite_all=True)


def chart_run(study: Study, workspace: str) -> DataFrame:
    """Chart datasets: trajectories with benchmark, tagged points, cohort paths, band."""
    tables = {
        "index_with_benchmark": study.index_with_benchmark(),
        "highlight_cohorts": study.highlighted(),
        "cohort_paths": study.cohort_paths(),
        "ols_log_band": study.ols_log_band(),
    }
    return publish_tables(study.spark, tables, _path(workspace, "charts"), list(tables), rewrite_all=True)
