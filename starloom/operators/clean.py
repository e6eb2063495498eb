"""Column-level cleaning: lenient type coercion, null defaults and masking. Nothing here shuffles."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import decimal_number, nan_to_null, whole_number
from starloom.functions.text import title_case
from starloom.functions.times import try_parse_time

# Default values for nulls, by column type. Dates have no default.
MISSING_TEXT = "NA"
DEFAULTS = {"string": MISSING_TEXT, "bigint": 0, "double": 0.0, "boolean": False}

# Replacement for sensitive values.
MASK = "***Masked***"

_TEXT_PARSERS = {
    "bigint": whole_number,
    "double": decimal_number,
    "timestamp_ntz": try_parse_time,
    "date": try_parse_time,
}


def coerce_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast column `name` from `source_type` to `target_type`; NaN and invalid values become null."""
    column = nan_to_null(name) if source_type in ("double", "float") else F.col(name)
    if source_type == target_type:
        return column
    if target_type in _TEXT_PARSERS:
        column = _TEXT_PARSERS[target_type](F.trim(column.cast("string")))
    return column.try_cast(target_type)


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in `types` to their target types, and convert NaN to null in all columns."""
    return df.withColumns(
        {
            name: coerce_column(name, dtype, types.get(name, dtype))
            for name, dtype in df.dtypes
            if types.get(name, dtype) != dtype or dtype in ("double", "float")
        }
    )


def fill_defaults(
    df: DataFrame,
    *,
    keep: Collection[str] = (),
    special: Mapping[str, object] | None = None
) -> DataFrame:
    """Fill nulls with the type's default or an override from `special`, skipping `keep` columns."""
    defaults = {
        name: (special or {}).get(name, DEFAULTS[dtype])
        for name, dtype in df.dtypes
        if dtype in DEFAULTS and name not in keep
    }
    return df.fillna(defaults) if defaults else df


def capitalize(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert `columns` to title case."""
    return df.withColumns({name: title_case(F.col(name)) for name in columns})


def mask(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to `MASK`, including nulls, to hide whether a value was present."""
    return df.withColumns(dict.fromkeys(columns, F.lit(MASK)))
