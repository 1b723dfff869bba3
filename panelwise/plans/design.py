"""Parameters of the industrialisation study, in one place.

The operators take every column, period and label as an argument; this
design object records the choices of the study so that each job and query
uses the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyDesign:
    # Study window (inclusive years).
    first_period: int = 1970
    last_period: int = 2023
    # Level split: industrial output per head at this year, median cut.
    classify_period: int = 2023
    # Older change split: industrial index change between these years.
    change_start: int = 1970
    change_end: int = 2023
    # Trajectories: GDP index base year and milestone years.
    base_period: int = 1970
    milestones: tuple[int, ...] = (1970, 1990, 2010, 2023)
    # Growth: cumulative growth from start to end.
    growth_start: int = 1970
    growth_end: int = 2023
    # What-if windows: every end year from this one to growth_end.
    window_first_end: int = 1980
    # Inequality sample: reference years and their chart letters.
    ref_periods: tuple[int, ...] = (1970, 1990, 2010, 2023)
    period_letters: tuple[str, ...] = ("A", "B", "C", "D")
    # Sensitivity: the entity left out in the second scenario.
    excluded_entity: str = "BAA"
    # LOESS span.
    span: float = 0.3
    # Growth paths: fewest points between two breaks; leads and lags compared, in years.
    shortest_run: int = 8
    longest_lag: int = 10
    # Fitted band of the chart: grid size and the Gini range of fit rows.
    band_points: int = 80
    band_y_limits: tuple[float, float] = (25.0, 65.0)
    # Significance level of tests and intervals.
    alpha: float = 0.05
    # Group labels.
    high: str = "high"
    low: str = "low"
    # Measures.
    study_measures: tuple[str, ...] = ("gdp_pc", "ind_pc", "gini")
    missing_measures: tuple[str, ...] = ("gdp_pc", "gini", "population", "svc_exports", "ind_pc_idx")
    # Point lookup and past-release reproduction.
    lookup_entity: str = "BAA"
    lookup_period: int = 2023
    as_of_release: int = 120
    # The release to take back out of the stored values.
    faulty_release: int = 130
    # Cohort label of entities outside every cohort.
    other_cohort: str = "other"

    @property
    def scenario_all(self) -> str:
        return "all"

    @property
    def scenario_without(self) -> str:
        return f"without_{self.excluded_entity}"

    @property
    def letters(self) -> dict[int, str]:
        return dict(zip(self.ref_periods, self.period_letters))


# The study up to a year that every release covers, so that releases differ only through revisions.
UP_TO_2010 = StudyDesign(
    last_period=2010, classify_period=2010, change_end=2010, growth_end=2010,
    milestones=(1970, 1990, 2010), ref_periods=(1970, 1990, 2010), period_letters=("A", "B", "C"),
)
