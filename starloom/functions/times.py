"""Parse ISO timestamps as UTC regardless of session time zone, and derive calendar attributes."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_SATURDAY = 5

# Regex for each fixed-width format token, ordered from year to second.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"[0-5]\d",
}


def try_parse_time(text: Column) -> Column:
    """Parse an ISO string to UTC, or return null. Offset defaults to UTC and time to midnight."""
    local_ts = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    has_offset = (F.length(text) > len("yyyy-MM-dd")) & F.substring(text, -6, 1).isin(
        "+", "-"
    )
    utc_ts = F.convert_timezone(F.substring(text, -6, 6), F.lit("UTC"), local_ts)
    return F.when(has_offset, utc_ts).otherwise(local_ts)


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp as ISO or with a Spark datetime `pattern`. Invalid input fails the job."""
    timestamp = (
        F.to_timestamp_ntz(text, F.lit(pattern)) if pattern else try_parse_time(text)
    )
    parse_error = F.raise_error(F.concat(F.lit("Unreadable timestamp: "), text))
    return F.coalesce(timestamp, F.when(text.isNotNull(), parse_error))


def try_parse_plain_time(text: Column) -> Column:
    """The time written exactly as yyyy-MM-dd HH:mm:ss, or null."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def try_parse_time_strict(text: Column, time_format: str) -> Column:
    """Parse the entire string using a format of yyyy, MM, dd, HH, mm and ss, or return null.

    Unlike Spark's patterns, field widths are exact and an invalid date never fails the job.
    """
    tokens = re.findall(r"|".join(_FORMAT_TOKEN_PATTERNS) + r"|.", time_format)
    fields = [token for token in tokens if token in _FORMAT_TOKEN_PATTERNS]
    if not {"yyyy", "MM", "dd"}.issubset(fields):
        raise ValueError(f"The format {time_format!r} doesn't name a day")
    pattern = "".join(
        (
            f"({_FORMAT_TOKEN_PATTERNS[token]})"
            if token in _FORMAT_TOKEN_PATTERNS
            else re.escape(token)
        )
        for token in tokens
    )
    pattern = rf"\A{pattern}\z"
    field_values = (
        (
            F.regexp_extract(text, pattern, fields.index(field) + 1)
            if field in fields
            else F.lit("0")
        )
        for field in _FORMAT_TOKEN_PATTERNS
    )
    return F.try_make_timestamp_ntz(*(value.try_cast("int") for value in field_values))


def month_and_year(time_col: Column | str) -> dict[str, Column]:
    """Return the `month` (1 to 12) and `year` columns."""
    return {
        "month": F.month(time_col).cast("long"),
        "year": F.year(time_col).cast("long"),
    }


def calendar_attributes(time_col: Column | str) -> dict[str, Column]:
    """Return date dimension attributes. For null input, `is_weekend` is false and the rest null."""
    return {
        "is_weekend": F.coalesce(F.weekday(time_col) >= _SATURDAY, F.lit(False)),
        **month_and_year(time_col),
        "quarter": F.quarter(time_col).cast("long"),
        "half_year": F.ceil(F.month(time_col) / 6),
    }


def min_nulls_first(time_col: str) -> Column:
    """Return the aggregate minimum of `time_col`, or null if any value is null."""
    return F.expr(
        f"if(count({time_col}) = count(*), min({time_col}), NULL) AS {time_col}"
    )


def month_start(time_col: str) -> Column:
    """Truncate `time_col` to the first day of the month."""
    return F.trunc(F.col(time_col).cast("date"), "month")


def month_partition_value(time_col: str) -> Column:
    """Return the month partition value: yyyy-MM, or `UNDATED` if `time_col` is null."""
    return F.coalesce(
        F.substring(F.col(time_col).cast("string"), 1, len("yyyy-MM")), F.lit(UNDATED)
    )
