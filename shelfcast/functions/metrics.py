"""Forecast error and correlation metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, sqrt

from shelfcast.functions.values import as_column, to_log_scale


def log_error(forecast: Column | str, actual: Column | str = "sales") -> Column:
    """Return the per-row log-scale error: positive for an over-forecast, null if either input is null."""
    return to_log_scale(forecast) - to_log_scale(actual)


def root_mean_square(value: Column | str) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    column = as_column(value)
    return sqrt(avg(column * column))


def rmsle(forecast: Column | str, actual: Column | str = "sales") -> Column:
    """Aggregate function: return the root mean squared logarithmic error over rows where both inputs are non-null."""
    return root_mean_square(log_error(forecast, actual))


def correlation(left: str, right: str) -> Column:
    """Aggregate function: return the Pearson correlation over complete pairs, or null if either column is constant.

    On a constant column, Spark's ``corr`` raises in ANSI mode or returns floating-point noise. Comparing the
    minimum with the maximum detects that case exactly.
    """
    x, y = f"`{left}`", f"`{right}`"
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    both_vary = (
        f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})"
    )
    corr_expr = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return expr(f"IF({both_vary}, {corr_expr}, NULL)")
