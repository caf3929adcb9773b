"""Rounding and range checks for doubles that may be NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, when


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half away from zero and scale back, as C-based SQL engines do.

    Spark's `round` uses the decimal representation instead, and rounds 1.005 to 1.01 rather than 1.0.
    """
    scale = 10.0**decimals
    return F.round(value * scale) / scale


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column | str) -> Column:
    """Return true for positive finite numbers, otherwise false or null.

    The logarithm is null for values <= 0, so one comparison checks both bounds. This matters in filters,
    where Spark re-evaluates the parsing expression behind `value` for every reference to it.
    """
    return ln(value) < math.inf


def finite_log(value: Column | str) -> Column:
    """Return the natural logarithm of a positive finite number, otherwise null."""
    return when(is_positive_finite(value), ln(value))
