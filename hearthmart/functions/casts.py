"""Safe casts: unparseable strings become null instead of failing the job.

Spark's built-in casts are both too permissive (accepting '1.5d', '0x1p3' and the date '2024-01') and too strict
(rejecting '1_000', the integer '3.0' and the date '2024/01/05'), so each cast is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    signum,
    when,
)

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?+)?+|\.{_DIGITS})(?:[eE][+-]?+{_DIGITS})?+"
_NUMBER = rf"\A\s*+[+-]?+(?:{_DECIMAL}|(?i:nan|inf(?:inity)?+))\s*+\z"
_UNDERSCORE_OR_SIGN_OF_NAN = r"_|[+-](?=[nN])"
_DATE_PATTERN = r"\A\s*+(?!0000)([0-9]{4}([-/])[0-9]{1,2}\2[0-9]{1,2})(?:\s|\z)"

# Fast path: nearly all values match these patterns, which are several times cheaper than the full ones.
_PLAIN_NUMBER = r"\A[0-9.]++\z"
_PLAIN_DATE_PATTERN = r"\A[12][0-9]{3}-[0-9]{2}-[0-9]{2}\z"

# Adding exactly 0.5 before truncating would round the largest double below 0.5 up to 1.
_ALMOST_HALF = math.nextafter(0.5, 0)


def to_number(text: Column) -> Column:
    """Parse a double: digits with optional sign, decimal point, exponent and underscores, or nan, inf or infinity."""
    castable = when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_NUMBER), regexp_replace(text, _UNDERSCORE_OR_SIGN_OF_NAN, "")
    )
    return castable.try_cast("double")


def to_integer(text: Column) -> Column:
    """Parse a number and round it half away from zero. Return null if it is not finite or overflows 32 bits."""
    number = to_number(text)
    return (number + signum(number) * _ALMOST_HALF).try_cast("int")


def to_day(text: Column) -> Column:
    """Parse a year-first date separated by '-' or '/', ignoring any suffix after whitespace."""
    normalised = replace(regexp_extract(text, _DATE_PATTERN, 1), lit("/"), lit("-"))
    return (
        when(text.rlike(_PLAIN_DATE_PATTERN), text)
        .otherwise(normalised)
        .try_cast("date")
    )
