"""The industrialisation study as lazily derived DataFrames.

A ``Study`` reads one landing area and derives every result table from it:
the current indicator store, the panel, group splits, descriptions,
diagnostics, trajectories, the aligned inequality sample and the tests.  Each
property is a lazy DataFrame built once per ``Study``; with ``materialize``
the panel and the results many branches share (the level groups, endpoint
growth and the aligned sample) are checkpointed to the shared checkpoint
folder on first use, which cuts their lineage and lets every later branch
read them instead of recomputing the shuffles that built them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.columns import one_row_values
from panelwise.operators import classify as cl
from panelwise.operators import describe as ds
from panelwise.operators import diagnostics as dg
from panelwise.operators import inference as inf
from panelwise.operators import trajectories as tr
from panelwise.operators import comparisons as cmp
from panelwise.operators.cohorts import aligned_sample, cohort_paths, highlight_cohorts
from panelwise.operators.name_match import match_names
from panelwise.operators.nearest import nearest_period_join
from panelwise.operators.ordering import with_positions
from panelwise.operators.panel import (
    PANEL_KEY,
    assert_unique_key,
    attribute_combinations,
    build_panel,
    coverage,
    entity_period_grid,
    panel_diff,
    panel_entities,
    source_match,
    value_at,
)
from panelwise.operators.panel_regression import resistant_line, two_way_slopes
from panelwise.operators.permutation import permutation_test
from panelwise.operators.reshape import expand_scenarios, pivot_periods, unpivot_measures
from panelwise.operators.scenarios import scenario_means
from panelwise.operators.series_models import growth_breaks, level_estimates
from panelwise.operators.smoothing import loess_decompose, loess_interpolated
from panelwise.plans.design import StudyDesign
from panelwise.session import shared_dir
from panelwise.sources import indicators as ind
from panelwise.sources.current_store import current_store
from panelwise.sources.industry import clean_industry, key_check
from panelwise.sources.raw import RawTables
from panelwise.sources.schemas import PANEL
from panelwise.sources.tables import files_fingerprint, read_saved, save_table, saved

ENTITY = "entity_code"


class Study:
    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        design: StudyDesign | None = None,
        materialize: bool = True,
        store: DataFrame | None = None,
        panel: DataFrame | None = None,
        workspace: str | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, raw_root)
        self.design = design or StudyDesign()
        self.materialize = materialize
        self.workspace = workspace
        self._store = store
        self._panel = panel

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    # ------------------------------------------------------------------
    # Ingest

    @cached_property
    def store(self) -> DataFrame:
        """Current value of every (entity, indicator, period) cell; with a workspace, the written store."""
        if self._store is not None:
            return self._store
        if self.workspace is not None:
            return current_store(self.raw, f"{self.workspace.rstrip('/')}/current_store")
        return ind.current_values(self.raw.indicator_raw)

    def quarantine(self) -> DataFrame:
        return ind.quarantine(self.raw.indicator_raw, self.raw.release_log)

    def wide(self) -> DataFrame:
        return ind.wide_pivot(self.store)

    def industry(self) -> DataFrame:
        d = self.design
        return clean_industry(self.raw.industry_raw, d.first_period, d.last_period)

    def entities(self) -> DataFrame:
        return panel_entities(self.raw.country_meta)

    def panel_from(self, store: DataFrame) -> DataFrame:
        d = self.design
        return build_panel(ind.wide_pivot(store), self.entities(), self.industry(), d.first_period, d.last_period)

    @cached_property
    def panel(self) -> DataFrame:
        """The panel; with a workspace, the saved copy for the current inputs.

        The saved panel sits under a fingerprint of the input files, so
        every job of a session, and later sessions, read it instead of
        rebuilding it, and changed inputs lead to a fresh build.
        """
        if self._panel is not None:
            return self._panel
        if self.workspace is None:
            return self._keep(self.panel_from(self.store))
        fp = files_fingerprint(self.raw.files("indicator_raw", "industry_raw", "country_meta"))
        path = f"{self.workspace.rstrip('/')}/panel/{fp}-{self.design.first_period}-{self.design.last_period}"
        if not saved(self.spark, path):
            built = self.panel_from(self.store)
            # Both sources have one row per key, so only an entity with several attribute rows can repeat.
            if not self.entities().groupBy(ENTITY).count().where("count > 1").isEmpty():
                assert_unique_key(built, PANEL_KEY)
            save_table(built, path)
        return read_saved(self.spark, path, PANEL)

    def panel_as_of(self, release: int | None = None) -> DataFrame:
        release = self.design.as_of_release if release is None else release
        store = ind.current_values(self.raw.indicator_raw, max_release=release)
        return self.panel_from(store)

    def by_release(self) -> DataFrame:
        """Both hypotheses judged on the data of every logged release, one row per release.

        All releases go through each step together, keyed by release and
        entity.  Only cells that the two tests use are restated per release:
        Gini values, and all study indicators at the two ends of the growth.
        """
        d = self.design
        ends = F.col("period").isin(d.growth_start, d.growth_end, d.classify_period)
        gini = F.col("indicator_code") == "SO.INEQ.GN"
        used = F.col("indicator_code").isin(*ind.STUDY_INDICATORS) & (gini | ends) & F.col("period").between(d.first_period, d.last_period)
        states = ind.values_at_releases(self.raw.indicator_raw.where(used), self.raw.release_log)
        wide = ind.wide_pivot(states, by=["as_of"])
        panel = build_panel(wide, self.entities(), self.industry(), d.first_period, d.last_period, by=["as_of"])
        # Every release repeats these rows, so only what the tests read is kept.
        panel = self._keep(panel.select("as_of", ENTITY, "period", "gdp_pc", "gini", "ind_pc", "ind_pc_idx"))
        panel = panel.withColumn("unit", F.struct("as_of", ENTITY))
        groups = cl.classify_by_level(panel, d.classify_period, "ind_pc", "unit", keep=(), labels=(d.high, d.low), by=["as_of"])
        growth = tr.endpoint_growth(panel, groups, d.growth_start, d.growth_end, "gdp_pc", "unit")
        welch = inf.welch_test(growth.withColumn("as_of", F.col("unit.as_of")), "growth_pct", "grp", (d.high, d.low), ["as_of"], d.alpha)
        observed = panel.where(F.col("gini").isNotNull())
        grid = entity_period_grid(observed, d.ref_periods, entity="unit")
        aligned = aligned_sample(observed, grid, "gini", ["ind_pc_idx"], entity="unit").withColumn("as_of", F.col("unit.as_of"))
        line = inf.ols_summary(aligned, "gini", "ind_pc_idx", ["as_of"], d.alpha)
        line = line.select("as_of", "n_used", "slope", F.col("p_value").alias("slope_p_value"))
        releases = self.raw.release_log.select("release_id", "label", F.col("release_id").alias("as_of"))
        count = {c: F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_used")}
        return releases.join(welch, "as_of", "left").join(line, "as_of", "left").select(
            "release_id", "label", count["n_a"], count["n_b"], "mean_a", "mean_b", "t", "p_value", "reject",
            count["n_used"], "slope", "slope_p_value",
        )

    def panel_release_diff(self, release: int | None = None) -> DataFrame:
        """Panel values that differ between the panel as of ``release`` and now."""
        return panel_diff(self.panel_as_of(release), self.panel, list(ind.STUDY_INDICATORS.values()))

    def secondary_key_check(self) -> DataFrame:
        return key_check(self.raw.industry_raw)

    def revision_history(self) -> DataFrame:
        return ind.revision_history(self.raw.indicator_raw)

    def release_impact(self) -> DataFrame:
        return ind.release_impact(self.raw.indicator_raw, self.raw.release_log)

    def late_arrivals(self) -> DataFrame:
        return ind.late_arrivals(self.raw.indicator_raw, self.raw.release_log)

    def inventory(self) -> DataFrame:
        return ind.inventory(self.store)

    def name_variants(self) -> DataFrame:
        return ind.name_variants(self.raw.indicator_raw, self.raw.country_meta)

    def source_match(self) -> DataFrame:
        d = self.design
        primary = (
            self.wide()
            .where(F.col("period").between(d.first_period, d.last_period))
            .join(self.entities().select(ENTITY), on=ENTITY, how="inner")
            .select(ENTITY, "period")
        )
        return source_match(primary, self.industry().select(ENTITY, "period"))

    def industry_names(self) -> DataFrame:
        """Entities of the second source without a panel code, each with the likeliest panel entity that lacks the source."""
        d = self.design
        status = self.source_match()
        latest = self.raw.industry_raw.where(F.col("anio").between(d.first_period, d.last_period)).groupBy(F.col("geocode").alias(ENTITY)).agg(
            F.max_by("geoname", "anio").alias("name")
        )
        unknown = latest.join(status.where(F.col("status") == "secondary_only"), ENTITY, "left_semi")
        open_codes = self.entities().select(ENTITY, F.col("entity_name").alias("name")).join(
            status.where(F.col("status") == "primary_only"), ENTITY, "left_semi"
        )
        matched = self._keep(match_names(unknown, open_codes, ENTITY, "name"))
        delivered = self.industry().select(ENTITY, "period").join(matched.select(ENTITY, "matched_code"), ENTITY)
        wanted = self.panel.select(F.col(ENTITY).alias("matched_code"), "period")
        fillable = delivered.join(wanted, ["matched_code", "period"]).groupBy(ENTITY).agg(F.count("*").alias("n_fillable"))
        return matched.join(fillable, ENTITY, "left").withColumn("n_fillable", F.coalesce("n_fillable", F.lit(0)))

    # ------------------------------------------------------------------
    # Panel checks and shapes

    def coverage(self) -> DataFrame:
        return coverage(self.panel)

    def region_income_levels(self) -> DataFrame:
        return attribute_combinations(self.panel, ["region", "income_level"])

    def restricted_to(self, codes: DataFrame) -> Study:
        """The same study on the panel rows of the entities in ``codes`` alone, so that cuts are taken within them."""
        kept = self.panel.join(codes.select(ENTITY), ENTITY, "left_semi")
        return Study(self.spark, self.raw.root, self.design, self.materialize, panel=kept)

    def source_profile(self) -> DataFrame:
        """Profile of the raw sources before any cleaning; delivered values are profiled by indicator."""
        raw = self.raw
        out = dg.profile_source(raw.indicator_raw, "indicator_raw", {"value": "indicator_code"})
        for name in ("industry_raw", "country_meta"):
            out = out.unionByName(dg.profile_source(raw.read(name), name))
        return out

    def profile(self) -> DataFrame:
        return dg.profile_table(self.panel)

    def unpivot(self) -> DataFrame:
        return unpivot_measures(self.panel, [ENTITY, "period"], ["gdp_pc", "gini", "ind_pc"])

    def gdp_milestones(self) -> DataFrame:
        out = pivot_periods(self.panel, ENTITY, "period", "gdp_pc", self.design.milestones, "gdp_")
        return out

    def grid(self) -> DataFrame:
        return entity_period_grid(self.panel, self.design.ref_periods)

    def series_value_at(self) -> DataFrame:
        d = self.design
        return value_at(self.panel, d.lookup_entity, d.lookup_period, "gdp_pc")

    # ------------------------------------------------------------------
    # Groups

    @cached_property
    def level_groups(self) -> DataFrame:
        d = self.design
        return self._keep(cl.classify_by_level(self.panel, d.classify_period, "ind_pc", labels=(d.high, d.low)))

    def approx_level_groups(self) -> DataFrame:
        d = self.design
        out = cl.classify_by_level(
            self.panel, d.classify_period, "ind_pc", keep=(), labels=(d.high, d.low), approximate=True
        )
        return out

    def change_groups(self) -> DataFrame:
        d = self.design
        return cl.classify_by_change(self.panel, d.change_start, d.change_end, "ind_pc_idx", labels=(d.high, d.low))

    @cached_property
    def labelled(self) -> DataFrame:
        return cl.label_rows(self.panel, self.level_groups)

    def classification_stability(self) -> DataFrame:
        d = self.design
        out = cl.classify_every_period(
            self.panel, d.first_period, d.last_period, "ind_pc", d.classify_period, labels=(d.high, d.low)
        )
        return out.withColumnRenamed("grp_final", "grp_2023")

    # ------------------------------------------------------------------
    # Descriptions and diagnostics

    def _snapshot(self) -> DataFrame:
        return self.labelled.where(F.col("period") == self.design.classify_period)

    def describe_snapshot(self) -> DataFrame:
        rows = self.panel.where(F.col("period") == self.design.classify_period)
        return ds.describe_measures(rows, self.design.study_measures)

    def describe_by_group(self) -> DataFrame:
        rows = self._snapshot().where(F.col("grp").isNotNull())
        return ds.describe_measures(rows, self.design.study_measures, ["grp"])

    def describe_pooled(self) -> DataFrame:
        return ds.describe_pooled(self.panel, "gini")

    def missing(self) -> DataFrame:
        return dg.missing_report(self.panel, self.design.missing_measures).select(
            "variable", "n_missing", "pct_missing"
        )

    def missing_by_entity(self) -> DataFrame:
        return dg.missing_report(self.panel, self.design.missing_measures, [ENTITY])

    def outliers(self, approximate: bool = False) -> DataFrame:
        return dg.iqr_fences(self.panel, self.design.study_measures, approximate=approximate)

    def outliers_by_region(self) -> DataFrame:
        return dg.iqr_fences(self.panel, self.design.study_measures, by=["region"])

    def _scenarios(self):
        d = self.design
        return {d.scenario_all: F.lit(True), d.scenario_without: F.col(ENTITY) != d.excluded_entity}

    def scenario_rows(self) -> DataFrame:
        rows = self._snapshot().where(F.col("grp").isNotNull())
        out = expand_scenarios(rows, self._scenarios())
        return out.select("scenario", ENTITY, "grp", "ind_pc", "gini")

    def scenario_means(self) -> DataFrame:
        rows = self._snapshot().where(F.col("grp").isNotNull())
        measures = {"mean_gdp_pc": "gdp_pc", "mean_ind_pc": "ind_pc", "mean_gini": "gini"}
        return scenario_means(rows, self._scenarios(), ["grp"], measures)

    # ------------------------------------------------------------------
    # Trajectories and growth

    def index_to_base(self) -> DataFrame:
        return tr.index_to_base(self.labelled, "grp", "period", "gdp_pc", self.design.base_period, "mean_gdp_pc")

    def index_milestones(self) -> DataFrame:
        return tr.index_milestones(self.index_to_base(), "grp", self.design.milestones)

    def index_with_benchmark(self) -> DataFrame:
        d = self.design
        groups = self.change_groups().where(F.col("grp").isNotNull()).select(ENTITY, "grp")
        rows = self.panel.join(groups, on=ENTITY, how="inner")
        grouped = tr.index_to_base(rows, "grp", "period", "gdp_pc", d.base_period, "mean_gdp_pc")
        grouped = grouped.withColumnRenamed("grp", "series")
        bench = tr.index_to_first(self.panel, "period", "gdp_pc", "mean_gdp_pc").withColumn(
            "series", F.lit("benchmark")
        )
        return grouped.unionByName(bench).select("series", "period", "mean_gdp_pc", "idx")

    @cached_property
    def growth(self) -> DataFrame:
        d = self.design
        return self._keep(tr.endpoint_growth(self.panel, self.level_groups, d.growth_start, d.growth_end, "gdp_pc"))

    def growth_summary(self) -> DataFrame:
        return ds.describe_values(self.growth, "growth_pct", ["grp"])

    def growth_ranking(self) -> DataFrame:
        rows = self.level_groups.select(ENTITY, "grp").join(
            self.growth.select(ENTITY, "growth_pct"), on=ENTITY, how="left"
        )
        order = [F.col("grp").asc(), F.col("growth_pct").asc_nulls_last(), F.col(ENTITY).asc()]
        return with_positions(rows, order).select("position", ENTITY, "grp", "growth_pct")

    def loess(self) -> DataFrame:
        return loess_decompose(self.panel, [ENTITY], "period", "gdp_pc", self.design.span)

    def loess_interpolated(self) -> DataFrame:
        return loess_interpolated(self.panel, [ENTITY], "period", "gdp_pc", self.design.span)

    def loess_all_series(self) -> DataFrame:
        long = unpivot_measures(self.panel, [ENTITY, "period"], list(self.design.study_measures))
        out = loess_decompose(long, [ENTITY, "variable"], "period", "value", self.design.span)
        return out.select(ENTITY, "variable", "period", "value", "trend", "residual")

    def residual_volatility(self) -> DataFrame:
        dec = self.loess().where(F.col("residual").isNotNull())
        vol = dec.groupBy(ENTITY).agg(
            F.count(F.lit(1)).cast("long").alias("n_points"),
            F.avg(F.abs("residual")).alias("mean_abs_residual"),
        )
        vol = vol.join(self.level_groups.select(ENTITY, "grp"), on=ENTITY, how="left")
        return vol.select(ENTITY, "grp", "n_points", "mean_abs_residual")

    def growth_breaks(self) -> DataFrame:
        return growth_breaks(self.panel, "gdp_pc", self.design.shortest_run)

    def gini_levels(self) -> DataFrame:
        return level_estimates(self.panel, "gini")

    def industry_lead_lag(self) -> DataFrame:
        return cmp.lead_lag(self.panel, "ind_pc", "gdp_pc", self.design.longest_lag)

    def income_gap(self) -> DataFrame:
        d = self.design
        return cmp.income_gap(self.labelled, "gdp_pc", "population", "grp", (d.high, d.low))

    # ------------------------------------------------------------------
    # Growth hypothesis

    def welch(self) -> DataFrame:
        d = self.design
        return inf.welch_test(self.growth, "growth_pct", "grp", (d.high, d.low), alpha=d.alpha)

    def shapiro(self) -> DataFrame:
        return inf.shapiro_wilk(self.growth, "growth_pct", ["grp"])

    def growth_hypothesis(self) -> DataFrame:
        d = self.design
        sw = self.shapiro()
        normal = sw.agg(
            F.max(F.when(F.col("grp") == d.high, F.col("p_value"))).alias("p_normal_a"),
            F.max(F.when(F.col("grp") == d.low, F.col("p_value"))).alias("p_normal_b"),
        )
        return self.welch().select("*", *[v.alias(k) for k, v in one_row_values(normal).items()])

    def growth_permutation(self) -> DataFrame:
        d = self.design
        return permutation_test(self.growth, "growth_pct", "grp", (d.high, d.low), ENTITY)

    def growth_pairs(self) -> DataFrame:
        d = self.design
        return cmp.matched_pairs(self.growth.join(self.entities().select(ENTITY, "region"), ENTITY), "region", (d.high, d.low))

    def welch_by_region(self) -> DataFrame:
        d = self.design
        regions = self.entities().select(ENTITY, "region")
        rows = self.growth.join(regions, on=ENTITY, how="inner")
        out = inf.welch_test(rows, "growth_pct", "grp", (d.high, d.low), by=["region"], alpha=d.alpha)
        return out.select("region", "n_a", "n_b", "t", "df", "p_value", "reject")

    def welch_by_window(self) -> DataFrame:
        d = self.design
        rows = tr.growth_by_end_period(
            self.panel, self.level_groups, d.growth_start, d.window_first_end, d.growth_end, "gdp_pc"
        )
        out = inf.welch_test(rows, "growth_pct", "grp", (d.high, d.low), by=["end_period"], alpha=d.alpha)
        # Every end year gets a row, also one without any growth value.
        ends = self.spark.range(d.window_first_end, d.growth_end + 1).select(
            F.col("id").cast("int").alias("end_period")
        )
        out = ends.join(out, on="end_period", how="left")
        return out.select(
            "end_period",
            F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
            "t",
            "df",
            "p_value",
            "reject",
        )

    # ------------------------------------------------------------------
    # Inequality sample and regression

    def nearest(self) -> DataFrame:
        obs = self.panel.where(F.col("gini").isNotNull()).select(ENTITY, "period", "gini")
        return nearest_period_join(self.grid(), obs, ENTITY, "ref_period", "period", ["gini"])

    def nearest_fill(self) -> DataFrame:
        obs = self.panel.where(F.col("gini").isNotNull()).select(ENTITY, "period", "gini")
        targets = self.panel.select(ENTITY, "period")
        out = nearest_period_join(targets, obs, ENTITY, "period", "period", ["gini"], matched_col="matched_period")
        return out.select(ENTITY, "period", "matched_period", "distance", F.col("gini").alias("gini_filled"))

    @cached_property
    def aligned(self) -> DataFrame:
        out = aligned_sample(self.panel, self.grid(), "gini", ["ind_pc_idx"], self.level_groups)
        return self._keep(out.select(ENTITY, "ref_period", "matched_period", "gini", "ind_pc_idx", "grp"))

    def _fit_rows(self) -> DataFrame:
        return self.aligned.where(F.col("gini").isNotNull() & F.col("ind_pc_idx").isNotNull())

    def ols_fit(self) -> DataFrame:
        return inf.ols_fit(self._fit_rows(), "gini", "ind_pc_idx", alpha=self.design.alpha)

    def inequality_report(self) -> DataFrame:
        return inf.regression_report(self.aligned, "gini", "ind_pc_idx")

    def region_adjusted_slope(self) -> DataFrame:
        rows = self._fit_rows().join(self.entities().select(ENTITY, "region"), ENTITY)
        out = inf.grouped_slope_test(rows, "gini", "ind_pc_idx", "region", ENTITY, self.design.alpha)
        return out.withColumnsRenamed({"n_groups": "n_regions", "n_units": "n_entities"})

    def panel_slopes(self) -> DataFrame:
        """Slopes of Gini over every observed year, with entity and year effects."""
        peopled = self.panel.where(F.col("population") > 0).withColumn("svc_per_head", F.col("svc_exports") / F.col("population"))
        return two_way_slopes(peopled, "gini", ["ind_pc_idx", "gdp_pc", "svc_per_head"], alpha=self.design.alpha)

    def resistant_line(self) -> DataFrame:
        return resistant_line(self._fit_rows(), "gini", "ind_pc_idx")

    def ols_residuals(self) -> DataFrame:
        return inf.ols_residuals(self._fit_rows(), "gini", "ind_pc_idx", [ENTITY, "ref_period"])

    def ols_scenarios(self) -> DataFrame:
        rows = expand_scenarios(self.aligned, self._scenarios())
        counts = rows.groupBy("scenario").agg(F.count(F.lit(1)).cast("long").alias("n"))
        fit = inf.ols_summary(rows, "gini", "ind_pc_idx", by=["scenario"], alpha=self.design.alpha)
        # Every scenario gets a row, also an empty one.
        names = self.spark.createDataFrame([(n,) for n in self._scenarios()], "scenario string")
        out = names.join(counts, on="scenario", how="left").join(fit, on="scenario", how="left")
        return out.select(
            "scenario",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used"),
            "slope",
            "r2",
            "p_value",
        )

    def ols_log_band(self) -> DataFrame:
        d = self.design
        return inf.ols_log_band(self.aligned, "gini", "ind_pc_idx", d.band_points, d.band_y_limits, d.alpha)

    def leave_one_out(self) -> DataFrame:
        return inf.leave_one_out_ols(self._fit_rows(), "gini", "ind_pc_idx", ENTITY, self.design.alpha)

    def ols_by_region(self) -> DataFrame:
        regions = self.entities().select(ENTITY, "region")
        rows = self._fit_rows().join(regions, on=ENTITY, how="inner")
        return inf.ols_summary(rows, "gini", "ind_pc_idx", by=["region"], alpha=self.design.alpha)

    def highlighted(self) -> DataFrame:
        d = self.design
        names = self.entities().select(ENTITY, "entity_name")
        out = highlight_cohorts(self.aligned, self.raw.cohort_members, names, d.letters, d.other_cohort)
        return out.select(
            ENTITY, "ref_period", "gini", "ind_pc_idx", "grp", "cohort", "highlighted", "label", "letter"
        )

    def cohort_paths(self) -> DataFrame:
        return cohort_paths(self.highlighted(), {"mean_ind_pc_idx": "ind_pc_idx", "mean_gini": "gini"})
