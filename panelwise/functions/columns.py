"""Scalar column expressions shared by the operators.

Spark averages NaN into results and raises on division by zero under ANSI
mode, while the study treats NaN as missing and undefined ratios as missing.
These helpers make that choice explicit and keep it inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """The value with NaN turned into NULL (NULL stays NULL)."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def null_if_nan_or_null(c: Column | str) -> Column:
    """True when the value is missing: NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves to the even digit."""
    return F.bround(_col(c), digits)


def one_row_values(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a one-row DataFrame as values for any row's expressions.

    The row becomes a single scalar subquery that Spark runs once before the
    main query and inlines as a constant, so a whole-table statistic (a cut,
    fitted coefficients, totals) reaches every row without a join, a
    broadcast or a window over all rows in one partition.  No rows gives
    NULLs; more than one row is an error.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return {c: packed.getField(c) for c in one_row.columns}
