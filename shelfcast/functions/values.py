"""Conversions for sales values. Nulls are preserved unless stated otherwise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, greatest, lit, log1p, nanvl


def as_column(value: Column | str) -> Column:
    """Return a Column for either a column or a column name, as Spark's built-in functions accept both."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through sums."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def clip_at_zero(value: Column | str) -> Column:
    """Replace negative values with zero.

    ``greatest`` skips nulls, so they are temporarily converted to NaN. A ``when`` would be simpler, but would
    duplicate ``value``, often a large expression, in the query plan.
    """
    return nan_to_null(greatest(lit(0.0), coalesce(value, lit(math.nan))))


def to_log_scale(sales: Column | str) -> Column:
    """Compute ln(1 + sales), the scale used for error metrics. Negative sales (returns) are clipped to zero."""
    return log1p(clip_at_zero(sales))


def from_log_scale(value: Column | str) -> Column:
    """Convert a log-scale prediction back to sales, clipped at zero."""
    return clip_at_zero(expm1(value))


def is_promoted(promotion_count: Column | str = "onpromotion") -> Column:
    """Check whether any item is on promotion. A null count returns false."""
    return coalesce(as_column(promotion_count) > 0, lit(False))
