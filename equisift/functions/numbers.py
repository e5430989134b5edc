"""Numeric expressions that handle nulls, NaNs and zeros safely, with or without ANSI mode.

Spark treats NaN as greater than every number, so a plain `value > 1` is true for NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def exceeds(value: Column | str, threshold: float) -> Column:
    """Return whether the value is strictly above the threshold. False for null and NaN."""
    return coalesce(nan_to_null(value) > threshold, lit(False))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    value = _to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent_above(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from `base` to `value`, or null unless `base` is positive."""
    return when(_to_column(base) > 0, 100 * (try_divide(value, base) - 1))
