"""Correlation and regression aggregates that handle constant columns, plus array normalization helpers.

In ANSI mode Spark's ``corr`` fails on a constant column, and merging partial aggregates can give a constant column a
tiny nonzero variance. Constant columns are therefore detected by comparing their minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def has_multiple_values(column: str) -> Column:
    """Check whether a group has at least two distinct values."""
    return expr(f"min({column}) < max({column})")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns; null if either is constant."""
    corr_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        expr(f"greatest(-1, least({corr_sql}, 1))"),
    )


def slope(x: str, y: str) -> Column:
    """Return the least squares slope of ``y`` on ``x``: null if ``x`` is constant, else exactly 0 if ``y`` is."""
    return when(
        has_multiple_values(x),
        when(has_multiple_values(y), expr(f"regr_slope({y}, {x})")).otherwise(0.0),
    )


def mean_centre(values: str) -> Column:
    """Subtract the mean from each element of an array of doubles."""
    finish_sql = f"total -> transform({values}, x -> x - total / size({values}))"
    return expr(f"aggregate({values}, 0D, (total, x) -> total + x, {finish_sql})")


def l2_normalize(values: str) -> Column:
    """Scale an array of doubles to unit L2 norm. At least one element must be nonzero."""
    finish_sql = f"squares -> transform({values}, x -> x / sqrt(squares))"
    return expr(
        f"aggregate({values}, 0D, (squares, x) -> squares + x * x, {finish_sql})"
    )
