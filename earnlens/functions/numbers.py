"""Numeric expressions for missing values, string parsing and implied earnings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a decimal number with optional surrounding spaces, and all but its significant digits.
_DECIMAL_PATTERN = r"^ *+[+-]?(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)? *+\z"
_INSIGNIFICANT_CHARS_PATTERN = r"^[ +\-0.]++|[. ]|[eE].*+"

# Any integer with this many digits overflows a bigint.
_DIGIT_LIMIT = 20


def nan_to_null(value: Column) -> Column:
    """Convert NaN to null. Spark treats NaN as the largest value, but here it means missing."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Check that `value` is finite. Spark sorts NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that `value` is finite and positive, as a range to allow Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to integer hundredths for fast, exact arithmetic."""
    return (value * 100).cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Surrounding spaces are allowed.

    A plain cast would also accept `7d`, `0x1p3` and `NaN`.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN), F.when(is_finite(number), number))


def whole_part(text: Column) -> Column:
    """Truncate a decimal string toward zero and return it as a string, or null if it is invalid.

    The digits are truncated as text rather than cast, because a double loses integer precision
    beyond 2**53 and a decimal rounds up a long run of nines. A number that overflows a bigint is
    shortened but still overflows.
    """
    number = text.try_cast("double")
    digits = F.regexp_replace(text, _INSIGNIFICANT_CHARS_PATTERN, "")
    # abs(number) = 0.<digits> * 10**exponent
    exponent = F.rint(
        F.log10(F.abs(number) / F.concat(F.lit("0."), digits).cast("double"))
    )
    integer_digits = F.rpad(
        digits, F.least(exponent, F.lit(_DIGIT_LIMIT)).cast("int"), "0"
    )
    return (
        F.when(text.rlike(r"^\d++\z"), text)
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(F.abs(number) < 1, "0")
        .otherwise(F.concat(F.when(number < 0, "-0").otherwise("0"), integer_digits))
    )


def earnings_per_share(close: Column, ratio: Column) -> Column:
    """Compute implied EPS as `close / ratio`, or null if the ratio is not positive.

    The result is rounded half to even to four decimal places in binary floating point. `round` and
    `bround` use a double's decimal representation and give different results on ties.
    """
    close = nan_to_null(close.cast("double"))
    ratio = nan_to_null(ratio.cast("double"))
    return F.when(ratio > 0, F.rint(F.try_divide(close, ratio) * 10_000) / 10_000)
