"""Column-level helpers: null handling, safe arithmetic and distribution functions."""

from panelwise.functions.columns import nan_to_null, null_if_nan_or_null, one_row_values, round_half_even, safe_div
from panelwise.functions.distributions import (
    normal_cdf,
    normal_quantile,
    t_two_sided_p,
    t_quantile,
)

__all__ = [
    "nan_to_null",
    "null_if_nan_or_null",
    "one_row_values",
    "safe_div",
    "round_half_even",
    "normal_cdf",
    "normal_quantile",
    "t_two_sided_p",
    "t_quantile",
]
