"""Numeric parsing that returns null for invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_LONG_DIGITS = 19


def parse_strict_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a long, or return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign, fraction and exponent as a double.

    Stricter than a cast, which would also accept NaN, Infinity, 1d and 0x1p3.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an integral decimal string that fits in a long: 3.0 and 3e0 give 3, 2.5 gives null."""
    significant_digits = F.length(
        F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    )
    magnitude = F.abs(decimal_number(text))
    # Within these bounds, the decimal cast cannot round away a fractional part.
    in_bounds = (significant_digits <= _LONG_DIGITS) & magnitude.between(
        1, 10.0**_LONG_DIGITS
    )
    decimal_value = F.when(in_bounds, text.try_cast(f"decimal(38,{_LONG_DIGITS})"))
    return F.coalesce(
        parse_strict_integer(text),
        F.when(magnitude.isNotNull() & (significant_digits == 0), 0),
        F.when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as a value in sums, sorts and comparisons."""
    return F.nanvl(number, F.lit(None))


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))
