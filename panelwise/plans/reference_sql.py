"""Reference SQL of the study queries, for checking the Spark jobs.

Each constant states, in plain SQL over the landed tables (registered as
views named after them), what one query returns.  The SQL is written
independently of the DataFrame code: it ranks deliveries with window
functions and takes medians with ``quantile_cont`` where the jobs use
aggregations and distributed selection.  Tests run it with DuckDB and compare.
"""

from __future__ import annotations

# Shared definitions: the current store, the wide pivot, the second source and the panel.
PANEL_CTES = """
store AS (
  SELECT entity_code, indicator_code, period, value, release_id, loaded_at, n_deliveries FROM (
    SELECT entity_code, indicator_code, period,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           release_id, loaded_at,
           count(*) OVER (PARTITION BY entity_code, indicator_code, period) AS n_deliveries,
           row_number() OVER (PARTITION BY entity_code, indicator_code, period
             ORDER BY release_id DESC, loaded_at DESC,
                      CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC,
                      CASE WHEN isnan(value) THEN NULL ELSE value END DESC) AS rn
    FROM indicator_raw WHERE entity_code IS NOT NULL) t
  WHERE rn = 1
),
wide AS (
  SELECT entity_code, period,
         max(CASE WHEN indicator_code = 'EC.GDP.PCK' THEN value END) AS gdp_pc,
         max(CASE WHEN indicator_code = 'SO.INEQ.GN' THEN value END) AS gini,
         CAST(round(max(CASE WHEN indicator_code = 'DM.POP.TOT' THEN value END)) AS BIGINT) AS population,
         max(CASE WHEN indicator_code = 'TR.SVC.EXP' THEN value END) AS svc_exports
  FROM store WHERE indicator_code IN ('EC.GDP.PCK', 'SO.INEQ.GN', 'DM.POP.TOT', 'TR.SVC.EXP')
  GROUP BY entity_code, period
),
industry AS (
  SELECT geocode AS entity_code, anio AS period,
         max(gdp_indust_pc) AS ind_pc, max(gdp_indust_pc_idx) AS ind_pc_idx
  FROM industry_raw WHERE anio BETWEEN 1970 AND 2023 GROUP BY geocode, anio
),
panel AS (
  SELECT w.entity_code, m.name AS entity_name, w.period, w.gdp_pc, w.gini, w.population,
         w.svc_exports, m.region, m.income_level, i.ind_pc, i.ind_pc_idx
  FROM wide w
  JOIN country_meta m ON m.entity_code = w.entity_code AND m.region <> 'Aggregates'
  LEFT JOIN industry i ON i.entity_code = w.entity_code AND i.period = w.period
  WHERE w.period BETWEEN 1970 AND 2023
),
lvl AS (
  SELECT p.entity_code, p.entity_name, p.ind_pc,
         CASE WHEN p.ind_pc >= c.m THEN 'high' ELSE 'low' END AS grp
  FROM panel p, (SELECT quantile_cont(ind_pc, 0.5) AS m FROM panel
                 WHERE period = 2023 AND ind_pc IS NOT NULL) c
  WHERE p.period = 2023 AND p.ind_pc IS NOT NULL
),
labelled AS (
  SELECT p.*, l.grp FROM panel p LEFT JOIN lvl l ON l.entity_code = p.entity_code
),
growth AS (
  SELECT s.entity_code, l.grp, s.gdp_pc AS gdp_start, e.gdp_pc AS gdp_end,
         (e.gdp_pc - s.gdp_pc) / s.gdp_pc * 100 AS growth_pct
  FROM panel s JOIN panel e ON e.entity_code = s.entity_code AND e.period = 2023
  JOIN lvl l ON l.entity_code = s.entity_code
  WHERE s.period = 1970 AND s.gdp_pc IS NOT NULL AND e.gdp_pc IS NOT NULL AND s.gdp_pc <> 0
),
grid AS (
  SELECT e.entity_code, r.ref_period
  FROM (SELECT DISTINCT entity_code FROM panel) e,
       (VALUES (1970), (1990), (2010), (2023)) r(ref_period)
),
nearest AS (
  SELECT entity_code, ref_period, matched_period, distance, gini, ind_pc_idx FROM (
    SELECT g.entity_code, g.ref_period, o.period AS matched_period,
           abs(o.period - g.ref_period) AS distance, o.gini, o.ind_pc_idx,
           row_number() OVER (PARTITION BY g.entity_code, g.ref_period
                              ORDER BY abs(o.period - g.ref_period), o.period) AS rn
    FROM grid g LEFT JOIN panel o ON o.entity_code = g.entity_code AND o.gini IS NOT NULL) t
  WHERE rn = 1
),
aligned AS (
  SELECT n.entity_code, n.ref_period, n.matched_period, n.gini, n.ind_pc_idx, l.grp
  FROM nearest n LEFT JOIN lvl l ON l.entity_code = n.entity_code
)
"""


def _with(body: str) -> str:
    return "WITH " + PANEL_CTES.strip() + "\n" + body.strip()


CURRENT_INDICATOR_VALUES_SQL = _with("SELECT * FROM store")

QUARANTINE_INDICATOR_ROWS_SQL = """
SELECT entity_code, indicator_code, period,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, release_id, loaded_at,
       CASE WHEN entity_code IS NULL THEN 'null_code'
            WHEN release_id NOT IN (SELECT release_id FROM release_log) THEN 'unknown_release'
            WHEN isnan(value) THEN 'nan_value'
            WHEN value < 0 THEN 'negative_value' END AS reason
FROM indicator_raw
WHERE entity_code IS NULL OR release_id NOT IN (SELECT release_id FROM release_log)
   OR isnan(value) OR value < 0
"""

INDICATOR_WIDE_PIVOT_SQL = _with("SELECT * FROM wide")

INDUSTRY_CLEAN_SQL = _with("SELECT * FROM industry")

BUILD_COUNTRY_PANEL_SQL = _with("SELECT * FROM panel")

CLASSIFY_BY_LEVEL_SQL = _with("SELECT * FROM lvl")

LABELLED_PANEL_SQL = _with("SELECT * FROM labelled")

CLASSIFY_BY_CHANGE_SQL = _with("""
, ch AS (
  SELECT entity_code,
         max(CASE WHEN period = 1970 THEN ind_pc_idx END) AS idx_start,
         max(CASE WHEN period = 2023 THEN ind_pc_idx END) AS idx_end
  FROM panel WHERE period IN (1970, 2023) GROUP BY entity_code
)
SELECT entity_code, idx_start, idx_end, idx_end - idx_start AS change,
       CASE WHEN idx_end - idx_start >= m THEN 'high' WHEN idx_end - idx_start < m THEN 'low' END AS grp
FROM ch, (SELECT quantile_cont(idx_end - idx_start, 0.5) AS m FROM ch) c
""")

DESCRIBE_SNAPSHOT_SQL = _with("""
, l AS (
  SELECT 'gdp_pc' AS variable, gdp_pc AS v FROM panel WHERE period = 2023
  UNION ALL SELECT 'ind_pc', ind_pc FROM panel WHERE period = 2023
  UNION ALL SELECT 'gini', gini FROM panel WHERE period = 2023
)
SELECT variable, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS sd, min(v) AS min, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY variable
""")

DESCRIBE_BY_GROUP_SQL = _with("""
, l AS (
  SELECT grp, 'gdp_pc' AS variable, gdp_pc AS v FROM labelled WHERE period = 2023 AND grp IS NOT NULL
  UNION ALL SELECT grp, 'ind_pc', ind_pc FROM labelled WHERE period = 2023 AND grp IS NOT NULL
  UNION ALL SELECT grp, 'gini', gini FROM labelled WHERE period = 2023 AND grp IS NOT NULL
)
SELECT grp, variable, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       stddev_samp(v) AS sd, min(v) AS min, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY grp, variable
""")

DESCRIBE_POOLED_SQL = _with("""
SELECT count(gini) AS n, avg(gini) AS mean, quantile_cont(gini, 0.5) AS median,
       stddev_samp(gini) AS sd, min(gini) AS min, max(gini) AS max
FROM panel
""")

MISSING_REPORT_SQL = _with("""
, c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE gdp_pc IS NULL OR isnan(gdp_pc)) AS gdp_pc,
         count(*) FILTER (WHERE gini IS NULL OR isnan(gini)) AS gini,
         count(*) FILTER (WHERE population IS NULL) AS population,
         count(*) FILTER (WHERE svc_exports IS NULL OR isnan(svc_exports)) AS svc_exports,
         count(*) FILTER (WHERE ind_pc_idx IS NULL OR isnan(ind_pc_idx)) AS ind_pc_idx
  FROM panel
)
SELECT variable, n_missing, round_even(100.0 * n_missing / n, 1) AS pct_missing
FROM c UNPIVOT (n_missing FOR variable IN (gdp_pc, gini, population, svc_exports, ind_pc_idx))
""")

IQR_OUTLIERS_SQL = _with("""
, l AS (
  SELECT 'gdp_pc' AS variable, gdp_pc AS v FROM panel WHERE gdp_pc IS NOT NULL
  UNION ALL SELECT 'ind_pc', ind_pc FROM panel WHERE ind_pc IS NOT NULL
  UNION ALL SELECT 'gini', gini FROM panel WHERE gini IS NOT NULL
), q AS (
  SELECT variable, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY variable
)
SELECT q.variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l USING (variable) GROUP BY q.variable, q1, q3
""")

SCENARIO_MEANS_SQL = _with("""
, r AS (SELECT * FROM labelled WHERE period = 2023 AND grp IS NOT NULL),
s AS (
  SELECT 'all' AS scenario, * FROM r
  UNION ALL SELECT 'without_BAA', * FROM r WHERE entity_code <> 'BAA'
)
SELECT scenario, grp, count(*) AS n, avg(gdp_pc) AS mean_gdp_pc, avg(ind_pc) AS mean_ind_pc,
       avg(gini) AS mean_gini
FROM s GROUP BY scenario, grp
""")

EXPAND_SCENARIOS_SQL = _with("""
, r AS (SELECT * FROM labelled WHERE period = 2023 AND grp IS NOT NULL)
SELECT 'all' AS scenario, entity_code, grp, ind_pc, gini FROM r
UNION ALL SELECT 'without_BAA', entity_code, grp, ind_pc, gini FROM r WHERE entity_code <> 'BAA'
""")

INDEX_TO_BASE_SQL = _with("""
, m AS (
  SELECT grp, period, avg(gdp_pc) AS mean_gdp_pc FROM labelled
  WHERE grp IS NOT NULL AND gdp_pc IS NOT NULL GROUP BY grp, period
)
SELECT m.grp, m.period, m.mean_gdp_pc,
       CASE WHEN b.mean_gdp_pc <> 0 THEN 100 * m.mean_gdp_pc / b.mean_gdp_pc END AS idx
FROM m LEFT JOIN m b ON b.grp = m.grp AND b.period = 1970
""")

ENDPOINT_GROWTH_SQL = _with("SELECT entity_code, grp, gdp_start, gdp_end, growth_pct FROM growth")

GROWTH_SUMMARY_SQL = _with("""
SELECT grp, count(*) AS n, avg(growth_pct) AS mean, quantile_cont(growth_pct, 0.5) AS median,
       stddev_samp(growth_pct) AS sd, min(growth_pct) AS min, max(growth_pct) AS max
FROM growth GROUP BY grp
""")

GROWTH_RANKING_SQL = _with("""
SELECT row_number() OVER (ORDER BY l.grp, g.growth_pct ASC NULLS LAST, l.entity_code) AS position,
       l.entity_code, l.grp, g.growth_pct
FROM lvl l LEFT JOIN growth g ON g.entity_code = l.entity_code
""")

NEAREST_PERIOD_JOIN_SQL = _with("SELECT entity_code, ref_period, matched_period, distance, gini FROM nearest")

ALIGNED_SAMPLE_SQL = _with("SELECT * FROM aligned")

ENTITY_PERIOD_GRID_SQL = _with("SELECT * FROM grid")

UNPIVOT_MEASURES_SQL = _with("""
SELECT entity_code, period, 'gdp_pc' AS variable, gdp_pc AS value FROM panel
UNION ALL SELECT entity_code, period, 'gini', gini FROM panel
UNION ALL SELECT entity_code, period, 'ind_pc', ind_pc FROM panel
""")

PIVOT_PERIODS_SQL = _with("""
SELECT entity_code,
       max(CASE WHEN period = 1970 THEN gdp_pc END) AS gdp_1970,
       max(CASE WHEN period = 1990 THEN gdp_pc END) AS gdp_1990,
       max(CASE WHEN period = 2010 THEN gdp_pc END) AS gdp_2010,
       max(CASE WHEN period = 2023 THEN gdp_pc END) AS gdp_2023
FROM panel GROUP BY entity_code
""")

SERIES_VALUE_AT_SQL = _with("SELECT entity_code, period, gdp_pc FROM panel WHERE entity_code = 'BAA' AND period = 2023")

PANEL_COVERAGE_SQL = _with("""
SELECT count(*) AS n_rows, count(DISTINCT entity_code) AS n_entities, count(DISTINCT period) AS n_periods,
       count(DISTINCT CASE WHEN ind_pc IS NOT NULL THEN entity_code END) AS n_entities_with_secondary,
       count(DISTINCT entity_code)
         - count(DISTINCT CASE WHEN ind_pc IS NOT NULL THEN entity_code END) AS n_entities_without_secondary
FROM panel
""")

REGION_INCOME_LEVELS_SQL = _with("""
SELECT region, income_level, count(DISTINCT entity_code) AS n_entities FROM panel GROUP BY region, income_level
""")

SECONDARY_KEY_CHECK_SQL = """
SELECT geocode, anio, count(*) AS n_rows,
       count(DISTINCT (gdp_indust_pc, gdp_indust_pc_idx)) AS n_distinct_values,
       count(DISTINCT (gdp_indust_pc, gdp_indust_pc_idx)) > 1 AS conflicting
FROM industry_raw GROUP BY geocode, anio HAVING count(*) > 1
"""

INDICATOR_INVENTORY_SQL = _with("""
SELECT indicator_code, count(*) AS n_cells, count(DISTINCT entity_code) AS n_entities,
       min(period) AS first_period, max(period) AS last_period,
       count(*) FILTER (WHERE value IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct_missing
FROM store GROUP BY indicator_code
""")

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT release_id, label, released_at, lead(released_at) OVER (ORDER BY release_id) AS next_at
  FROM release_log
)
SELECT r.release_id, r.label, count(i.release_id) AS n_rows,
       count(*) FILTER (WHERE i.loaded_at >= r.next_at) AS n_late,
       max(epoch_us(i.loaded_at) - epoch_us(r.released_at)) / 86400000000.0 AS max_delay_days
FROM r LEFT JOIN indicator_raw i ON i.release_id = r.release_id
GROUP BY r.release_id, r.label
"""

SOURCE_MATCH_REPORT_SQL = _with("""
, p AS (
  SELECT w.entity_code, count(DISTINCT w.period) AS n FROM wide w
  JOIN country_meta m ON m.entity_code = w.entity_code AND m.region <> 'Aggregates'
  WHERE w.period BETWEEN 1970 AND 2023 GROUP BY w.entity_code
), s AS (SELECT entity_code, count(DISTINCT period) AS n FROM industry GROUP BY entity_code)
SELECT coalesce(p.entity_code, s.entity_code) AS entity_code,
       p.entity_code IS NOT NULL AS in_primary, s.entity_code IS NOT NULL AS in_secondary,
       CASE WHEN p.entity_code IS NOT NULL AND s.entity_code IS NOT NULL THEN 'both'
            WHEN p.entity_code IS NOT NULL THEN 'primary_only' ELSE 'secondary_only' END AS status,
       coalesce(p.n, 0) AS n_primary_years, coalesce(s.n, 0) AS n_secondary_years
FROM p FULL OUTER JOIN s ON p.entity_code = s.entity_code
""")

ENTITY_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT i.entity_code, count(DISTINCT i.entity_name) AS n_names,
         CASE WHEN max(m.entity_code) IS NULL THEN NULL
              ELSE bool_and(i.entity_name = m.name) END AS matches_meta
  FROM indicator_raw i LEFT JOIN country_meta m ON m.entity_code = i.entity_code
  WHERE i.entity_code IS NOT NULL GROUP BY i.entity_code
)
SELECT * FROM n WHERE n_names > 1 OR matches_meta = false
"""

REVISION_HISTORY_SQL = """
WITH d AS (
  SELECT entity_code, indicator_code, period, release_id, loaded_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM indicator_raw WHERE entity_code IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_code, indicator_code, period
            ORDER BY release_id DESC, loaded_at DESC, v DESC NULLS LAST) AS last_rn,
         row_number() OVER (PARTITION BY entity_code, indicator_code, period
            ORDER BY release_id ASC, loaded_at DESC, v DESC NULLS LAST) AS first_rn
  FROM d
), k AS (
  SELECT entity_code, indicator_code, period, count(DISTINCT release_id) AS n_releases,
         min(release_id) AS first_release, max(release_id) AS last_release,
         max(CASE WHEN first_rn = 1 THEN v END) AS first_value,
         max(CASE WHEN last_rn = 1 THEN v END) AS last_value
  FROM r GROUP BY entity_code, indicator_code, period
)
SELECT *, last_value - first_value AS abs_change,
       CASE WHEN first_value <> 0 THEN 100 * (last_value - first_value) / abs(first_value) END AS pct_change
FROM k WHERE n_releases >= 2
"""

MISSING_BY_ENTITY_REPORT_SQL = _with("""
, c AS (
  SELECT entity_code, count(*) AS n_rows,
         count(*) FILTER (WHERE gdp_pc IS NULL) AS gdp_pc,
         count(*) FILTER (WHERE gini IS NULL) AS gini,
         count(*) FILTER (WHERE population IS NULL) AS population,
         count(*) FILTER (WHERE svc_exports IS NULL) AS svc_exports,
         count(*) FILTER (WHERE ind_pc_idx IS NULL) AS ind_pc_idx
  FROM panel GROUP BY entity_code
)
SELECT entity_code, variable, n_rows, n_missing, round_even(100.0 * n_missing / n_rows, 1) AS pct_missing
FROM c UNPIVOT (n_missing FOR variable IN (gdp_pc, gini, population, svc_exports, ind_pc_idx))
""")

OUTLIERS_BY_REGION_SQL = _with("""
, l AS (
  SELECT region, 'gdp_pc' AS variable, gdp_pc AS v FROM panel WHERE gdp_pc IS NOT NULL
  UNION ALL SELECT region, 'ind_pc', ind_pc FROM panel WHERE ind_pc IS NOT NULL
  UNION ALL SELECT region, 'gini', gini FROM panel WHERE gini IS NOT NULL
), q AS (
  SELECT region, variable, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY region, variable
)
SELECT q.region, q.variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l USING (region, variable) GROUP BY q.region, q.variable, q1, q3
""")

CLASSIFICATION_STABILITY_SQL = _with("""
, r AS (SELECT entity_code, period, ind_pc FROM panel WHERE ind_pc IS NOT NULL AND period BETWEEN 1970 AND 2023),
m AS (SELECT period, quantile_cont(ind_pc, 0.5) AS cut FROM r GROUP BY period),
c AS (SELECT r.entity_code, r.period, CASE WHEN r.ind_pc >= m.cut THEN 'high' ELSE 'low' END AS g
      FROM r JOIN m USING (period))
SELECT entity_code, count(*) AS n_classified, count(*) FILTER (WHERE g = 'high') AS n_high,
       count(*) FILTER (WHERE g = 'high') / count(*) AS share_high,
       max(CASE WHEN period = 2023 THEN g END) AS grp_2023
FROM c GROUP BY entity_code
""")

INDEX_MILESTONES_SQL = _with("""
, m AS (
  SELECT grp, period, avg(gdp_pc) AS mean_gdp_pc FROM labelled
  WHERE grp IS NOT NULL AND gdp_pc IS NOT NULL GROUP BY grp, period
), x AS (
  SELECT m.grp, m.period, CASE WHEN b.mean_gdp_pc <> 0 THEN 100 * m.mean_gdp_pc / b.mean_gdp_pc END AS idx
  FROM m LEFT JOIN m b ON b.grp = m.grp AND b.period = 1970
)
SELECT grp, max(CASE WHEN period = 1970 THEN idx END) AS idx_1970,
       max(CASE WHEN period = 1990 THEN idx END) AS idx_1990,
       max(CASE WHEN period = 2010 THEN idx END) AS idx_2010,
       max(CASE WHEN period = 2023 THEN idx END) AS idx_2023
FROM x GROUP BY grp
""")

RESIDUAL_VOLATILITY_SQL = None

HIGHLIGHT_COHORTS_SQL = _with("""
SELECT a.entity_code, a.ref_period, a.gini, a.ind_pc_idx, a.grp,
       coalesce(c.cohort, 'other') AS cohort, c.entity_code IS NOT NULL AS highlighted,
       coalesce(c.display_name, m.name) AS label,
       CASE a.ref_period WHEN 1970 THEN 'A' WHEN 1990 THEN 'B' WHEN 2010 THEN 'C' WHEN 2023 THEN 'D' END AS letter
FROM aligned a LEFT JOIN cohort_members c ON c.entity_code = a.entity_code
LEFT JOIN country_meta m ON m.entity_code = a.entity_code
""")

COHORT_PATHS_SQL = _with("""
SELECT c.cohort, a.ref_period, count(*) AS n, avg(a.ind_pc_idx) AS mean_ind_pc_idx, avg(a.gini) AS mean_gini
FROM aligned a JOIN cohort_members c ON c.entity_code = a.entity_code
GROUP BY c.cohort, a.ref_period
""")

NEAREST_FILL_SPARSE_SQL = _with("""
SELECT entity_code, period, matched_period, distance, gini_filled FROM (
  SELECT t.entity_code, t.period, o.period AS matched_period, abs(o.period - t.period) AS distance,
         o.gini AS gini_filled,
         row_number() OVER (PARTITION BY t.entity_code, t.period ORDER BY abs(o.period - t.period), o.period) AS rn
  FROM panel t LEFT JOIN panel o ON o.entity_code = t.entity_code AND o.gini IS NOT NULL) x
WHERE rn = 1
""")

PANEL_AS_OF_RELEASE_SQL = _with("SELECT * FROM panel").replace(
    "FROM indicator_raw WHERE entity_code IS NOT NULL) t",
    "FROM indicator_raw WHERE entity_code IS NOT NULL AND release_id <= 120) t",
)

# Panel values that differ between the panel as of release 120 and the current panel.
PANEL_AS_OF_RELEASE_DIFF_SQL = _with("""
, then_store AS (
  SELECT entity_code, indicator_code, period, value FROM (
    SELECT entity_code, indicator_code, period,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY entity_code, indicator_code, period
             ORDER BY release_id DESC, loaded_at DESC,
                      CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC,
                      CASE WHEN isnan(value) THEN NULL ELSE value END DESC) AS rn
    FROM indicator_raw WHERE entity_code IS NOT NULL AND release_id <= 120) t
  WHERE rn = 1
),
then_panel AS (
  SELECT s.entity_code, s.period,
         max(CASE WHEN s.indicator_code = 'EC.GDP.PCK' THEN s.value END) AS gdp_pc,
         max(CASE WHEN s.indicator_code = 'SO.INEQ.GN' THEN s.value END) AS gini,
         CAST(round(max(CASE WHEN s.indicator_code = 'DM.POP.TOT' THEN s.value END)) AS BIGINT) AS population,
         max(CASE WHEN s.indicator_code = 'TR.SVC.EXP' THEN s.value END) AS svc_exports
  FROM then_store s JOIN country_meta m ON m.entity_code = s.entity_code AND m.region <> 'Aggregates'
  WHERE s.indicator_code IN ('EC.GDP.PCK', 'SO.INEQ.GN', 'DM.POP.TOT', 'TR.SVC.EXP')
    AND s.period BETWEEN 1970 AND 2023
  GROUP BY s.entity_code, s.period
),
cells AS (
  SELECT coalesce(n.entity_code, t.entity_code) AS entity_code, coalesce(n.period, t.period) AS period,
         t.entity_code IS NOT NULL AS in_then, n.entity_code IS NOT NULL AS in_now,
         t.gdp_pc AS t_gdp_pc, n.gdp_pc AS n_gdp_pc, t.gini AS t_gini, n.gini AS n_gini,
         t.population AS t_population, n.population AS n_population,
         t.svc_exports AS t_svc_exports, n.svc_exports AS n_svc_exports
  FROM then_panel t FULL JOIN panel n ON n.entity_code = t.entity_code AND n.period = t.period
),
long AS (
  SELECT entity_code, period, in_then, in_now, 'gdp_pc' AS measure,
         CAST(t_gdp_pc AS DOUBLE) AS value_then, CAST(n_gdp_pc AS DOUBLE) AS value_now FROM cells
  UNION ALL
  SELECT entity_code, period, in_then, in_now, 'gini', CAST(t_gini AS DOUBLE), CAST(n_gini AS DOUBLE) FROM cells
  UNION ALL
  SELECT entity_code, period, in_then, in_now, 'population',
         CAST(t_population AS DOUBLE), CAST(n_population AS DOUBLE) FROM cells
  UNION ALL
  SELECT entity_code, period, in_then, in_now, 'svc_exports',
         CAST(t_svc_exports AS DOUBLE), CAST(n_svc_exports AS DOUBLE) FROM cells
)
SELECT entity_code, period, measure, value_then, value_now, value_now - value_then AS change,
       CASE WHEN NOT in_then THEN 'new_row' WHEN NOT in_now THEN 'dropped_row'
            WHEN value_then IS NULL THEN 'filled' WHEN value_now IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS status
FROM long
WHERE value_then IS DISTINCT FROM value_now
""")

# Per release: cells delivered and their effect against the figure before the release.
RELEASE_IMPACT_REPORT_SQL = """
WITH per AS (
  SELECT entity_code, indicator_code, period, release_id, value FROM (
    SELECT entity_code, indicator_code, period, release_id,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY entity_code, indicator_code, period, release_id
             ORDER BY loaded_at DESC,
                      CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC,
                      CASE WHEN isnan(value) THEN NULL ELSE value END DESC) AS rn
    FROM indicator_raw WHERE entity_code IS NOT NULL) t
  WHERE rn = 1
),
seq AS (
  SELECT release_id, value,
         lag(value) OVER (PARTITION BY entity_code, indicator_code, period ORDER BY release_id) AS prev,
         row_number() OVER (PARTITION BY entity_code, indicator_code, period ORDER BY release_id) AS k
  FROM per
),
cls AS (
  SELECT release_id, value, prev,
         CASE WHEN k = 1 THEN 'new'
              WHEN prev IS NULL AND value IS NULL THEN 'unchanged'
              WHEN prev IS NULL THEN 'filled'
              WHEN value IS NULL THEN 'withdrawn'
              WHEN value = prev THEN 'unchanged'
              ELSE 'revised' END AS status
  FROM seq
),
stats AS (
  SELECT release_id, count(*) AS n_cells,
         count(*) FILTER (WHERE status = 'new') AS n_new,
         count(*) FILTER (WHERE status = 'revised') AS n_revised,
         count(*) FILTER (WHERE status = 'unchanged') AS n_unchanged,
         count(*) FILTER (WHERE status = 'filled') AS n_filled,
         count(*) FILTER (WHERE status = 'withdrawn') AS n_withdrawn,
         avg(CASE WHEN status = 'revised' AND prev <> 0 THEN 100 * abs(value - prev) / abs(prev) END)
           AS mean_abs_pct_revision
  FROM cls GROUP BY release_id
)
SELECT coalesce(l.release_id, s.release_id) AS release_id, l.label,
       coalesce(s.n_cells, 0) AS n_cells, coalesce(s.n_new, 0) AS n_new,
       coalesce(s.n_revised, 0) AS n_revised, coalesce(s.n_unchanged, 0) AS n_unchanged,
       coalesce(s.n_filled, 0) AS n_filled, coalesce(s.n_withdrawn, 0) AS n_withdrawn,
       s.mean_abs_pct_revision
FROM release_log l FULL JOIN stats s ON s.release_id = l.release_id
"""

INCREMENTAL_RELEASE_MERGE_SQL = _with(
    "SELECT entity_code, indicator_code, period, value, release_id, loaded_at FROM store"
)

WITHDRAW_RELEASE_SQL = """
WITH ranked AS (
  SELECT entity_code, indicator_code, period, release_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_raw WHERE entity_code IS NOT NULL
),
before AS (
  SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code, period
    ORDER BY release_id DESC, loaded_at DESC, value DESC NULLS LAST) = 1
),
after AS (
  SELECT * FROM ranked WHERE release_id <> 130 QUALIFY row_number() OVER (PARTITION BY entity_code, indicator_code, period
    ORDER BY release_id DESC, loaded_at DESC, value DESC NULLS LAST) = 1
)
SELECT b.entity_code, b.indicator_code, b.period, b.value AS old_value, a.value AS new_value,
       a.release_id AS new_release_id, a.release_id IS NULL AS removed
FROM before b LEFT JOIN after a USING (entity_code, indicator_code, period)
WHERE b.release_id = 130
"""


GROWTH_MATCHED_PAIRS_SQL = _with("""
, g AS (
  SELECT g.*, m.region FROM growth g JOIN country_meta m USING (entity_code) WHERE g.gdp_start > 0
)
SELECT h.entity_code, h.region, l.entity_code AS match_code, l.gdp_start / h.gdp_start AS start_ratio,
       h.growth_pct, l.growth_pct AS match_growth_pct, h.growth_pct - l.growth_pct AS difference
FROM g h LEFT JOIN g l ON l.region = h.region AND l.grp = 'low'
WHERE h.grp = 'high'
QUALIFY row_number() OVER (PARTITION BY h.entity_code
  ORDER BY greatest(l.gdp_start, h.gdp_start) / least(l.gdp_start, h.gdp_start), l.entity_code) = 1
""")

INDUSTRY_GROWTH_LEAD_LAG_SQL = _with("""
, rate AS (
  SELECT b.entity_code, b.period,
         CASE WHEN a.ind_pc > 0 AND b.ind_pc > 0 THEN ln(b.ind_pc / a.ind_pc) END AS x,
         CASE WHEN a.gdp_pc > 0 AND b.gdp_pc > 0 THEN ln(b.gdp_pc / a.gdp_pc) END AS y
  FROM panel a JOIN panel b ON b.entity_code = a.entity_code AND b.period = a.period + 1
), centred AS (
  SELECT entity_code, period, x - avg(x) OVER (PARTITION BY entity_code) AS x, y - avg(y) OVER (PARTITION BY entity_code) AS y FROM rate
), pairs AS (
  SELECT CAST(b.period - a.period AS INTEGER) AS lag, a.entity_code, a.x, b.y FROM centred a
  JOIN centred b ON b.entity_code = a.entity_code AND b.period - a.period BETWEEN -10 AND 10
  WHERE a.x IS NOT NULL AND b.y IS NOT NULL
)
SELECT CAST(k.lag AS INTEGER) AS lag, count(p.x) AS n_pairs, count(DISTINCT p.entity_code) AS n_entities,
       CASE WHEN stddev_pop(p.x) > 1e-12 AND stddev_pop(p.y) > 1e-12 THEN corr(p.x, p.y) END AS correlation
FROM range(-10, 11) k(lag) LEFT JOIN pairs p ON p.lag = k.lag GROUP BY k.lag
""")

INCOME_GAP_BY_PERIOD_SQL = _with("""
, r AS (SELECT period, entity_code, coalesce(grp, 'none') AS grp, gdp_pc AS y, population AS w FROM labelled WHERE gdp_pc > 0 AND population > 0),
tot AS (SELECT period, count(*) AS n, sum(w) AS w, sum(w * y) / sum(w) AS m FROM r GROUP BY period),
apart AS (
  SELECT a.period, sum(a.w * 1.0 * b.w * abs(a.y - b.y)) AS s FROM r a JOIN r b ON b.period = a.period GROUP BY a.period
),
theil AS (SELECT r.period, sum(r.w / t.w * (r.y / t.m) * ln(r.y / t.m)) AS all_ FROM r JOIN tot t USING (period) GROUP BY r.period),
grouped AS (SELECT period, grp, sum(w) AS w, sum(w * y) / sum(w) AS y FROM r GROUP BY period, grp),
between_ AS (SELECT g.period, sum(g.w / t.w * (g.y / t.m) * ln(g.y / t.m)) AS b FROM grouped g JOIN tot t USING (period) GROUP BY g.period)
SELECT t.period, t.n AS n_entities, CAST(t.w AS BIGINT) AS population, t.m AS mean_gdp_pc,
       100 * a.s / (CAST(t.w AS DOUBLE) * t.w) / (2 * t.m) AS gini, h.all_ AS theil, b.b AS theil_between, h.all_ - b.b AS theil_within
FROM tot t JOIN apart a USING (period) JOIN theil h USING (period) JOIN between_ b USING (period)
""")


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query with one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    out["raw_to_panel_run"] = BUILD_COUNTRY_PANEL_SQL
    out["csv_round_trip"] = BUILD_COUNTRY_PANEL_SQL
    out["panel_stream_refresh"] = BUILD_COUNTRY_PANEL_SQL
    return out
