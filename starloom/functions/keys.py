"""Surrogate keys and sort keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dash positions within a UUID's 32 hex digits, right to left so inserts don't shift the rest.
_DASH_POSITIONS = (21, 17, 13, 9)
_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# Prefix for encoded non-UUID keys, so they are always longer than an encoded UUID.
_PADDING = bytes(_UUID_BYTES + 1)


def surrogate_key(namespace: str, *columns: str) -> Column:
    """Return a UUID-formatted hash of `namespace` and the values of `columns`.

    Keys are deterministic: a row gets the same key across task retries, resumed loads and later
    batches, and a foreign key can be computed without joining the referenced table.
    Values are length-prefixed to distinguish ("ab", "c") from ("a", "bc") and null from "".
    """
    return _format_as_uuid(_md5_sql(namespace, columns))


def row_digest(*columns: str) -> Column:
    """Return a 16-byte hash of `columns`, using the same hashing scheme as `surrogate_key`."""
    return F.expr(f"unhex({_md5_sql('row', columns)})")


def encode_key(col_name: str) -> Column:
    """Losslessly encode a string key as binary for shuffling: a UUID takes 16 bytes, not 36."""
    key = F.col(col_name)
    non_uuid_key = F.concat(F.lit(_PADDING), key.cast("binary"))
    return F.when(
        key.rlike(_UUID_PATTERN), F.unhex(F.replace(key, F.lit("-")))
    ).otherwise(non_uuid_key)


def decode_key(col_name: str) -> Column:
    """Decode the output of `encode_key` back to the original string."""
    non_uuid_key = F.expr(f"string(substring(`{col_name}`, {len(_PADDING) + 1}))")
    uuid = _format_as_uuid(f"lower(hex(`{col_name}`))")
    return F.when(F.length(col_name) == _UUID_BYTES, uuid).otherwise(non_uuid_key)


def encode_key_columns(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Apply `encode_key` to each column in `keys`."""
    return df.withColumns({name: encode_key(name) for name in keys}) if keys else df


def decode_key_columns(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Decode columns encoded by `encode_key_columns`."""
    return df.withColumns({name: decode_key(name) for name in keys}) if keys else df


def sort_prefix(*columns: str) -> Column:
    """Return a hash of `columns` to use as the leading sort key when sorting only to group rows.

    Spark compares an 8-byte prefix before comparing full rows, and IDs often share that prefix.
    """
    return F.hash(*columns)


def _md5_sql(namespace: str, columns: Sequence[str]) -> str:
    string_exprs = (f"string(`{name}`)" for name in columns)
    values = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in string_exprs
    )
    return f"md5(concat_ws('|', '{namespace}', {values}))"


def _format_as_uuid(hex_expr: str) -> Column:
    # Inserting dashes by byte offset is several times faster than by character offset.
    key = f"binary({hex_expr})"
    for position in _DASH_POSITIONS:
        key = f"overlay({key}, binary('-'), {position}, 0)"
    return F.expr(f"string({key})")
