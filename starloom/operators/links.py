"""Join stored rows to their dimensions by foreign key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import encode_key_columns, decode_key_columns
from starloom.operators.joins import lookup
from starloom.operators.sizes import fits_broadcast, is_small
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table


def join_dimensions(
    df: DataFrame, *dimensions: DataFrame, own: Table | None = None
) -> DataFrame:
    """Join each dimension in turn on its first column, a string key, and add its other columns.

    Keys make up most of a fact table's size and don't compress, so they are encoded for shuffles.
    If `df` has the key and grain columns of the table `own`, a derived key isn't shuffled at all.
    """
    join_keys = [dimension.columns[0] for dimension in dimensions]
    shuffle_keys = [] if all(map(is_small, dimensions)) else join_keys
    use_short_key = shuffle_keys and own and {own.key, *own.grain} <= set(df.columns)
    df = encode_key_columns(
        df.withColumn(own.key, own.short_key()) if use_short_key else df, shuffle_keys
    )
    for key, dimension in zip(join_keys, dimensions):
        df = lookup(
            df,
            encode_key_columns(dimension, [key]) if shuffle_keys else dimension,
            [key],
        )
    return decode_key_columns(
        df.withColumn(own.key, own.full_key()) if use_short_key else df, shuffle_keys
    )


def join_dimensions_and_catalogue(
    df: DataFrame,
    *dimensions: DataFrame,
    catalogue: DataFrame,
    own: Table | None = None
) -> DataFrame:
    """Apply `join_dimensions` to `dimensions` and then `catalogue`, which is broadcast if it fits.

    In that case the catalogue is materialized in the scratch directory with numeric row ids, which
    replace its keys during the dimension shuffles.
    """
    if not fits_broadcast(catalogue):
        return join_dimensions(df, *dimensions, catalogue, own=own)
    key = catalogue.columns[0]
    if all(map(is_small, dimensions)):
        return lookup(join_dimensions(df, *dimensions), F.broadcast(catalogue), [key])
    # Materialize so that both lookups see the same generated ids.
    indexed_catalogue = materialize(
        catalogue.withColumn("_number", F.monotonically_increasing_id())
    )
    df = lookup(df, F.broadcast(indexed_catalogue), [key], ["_number"])
    df = join_dimensions(
        df.withColumn(key, F.when(F.isnull("_number"), F.col(key))),
        *dimensions,
        own=own
    )
    df = lookup(
        df,
        F.broadcast(indexed_catalogue.withColumnRenamed(key, "_member")),
        ["_number"],
    )
    return df.withColumn(key, F.coalesce("_member", key)).drop("_number", "_member")


def compact_derived_columns(df: DataFrame, formulas: Mapping[str, Column]) -> DataFrame:
    """Reduce shuffle size by keeping derived columns only on rows that differ from `formulas`."""
    computed = F.struct(*(formula.alias(name) for name, formula in formulas.items()))
    stored, (first_column, *other_columns) = F.struct(*formulas), formulas
    return df.withColumn(
        first_column, F.when(~stored.eqNullSafe(computed), stored)
    ).drop(*other_columns)


def restore_derived_columns(df: DataFrame, formulas: Mapping[str, Column]) -> DataFrame:
    """Undo `compact_derived_columns`. The first column keeps its position; the rest are appended."""
    stored = F.col(next(iter(formulas)))
    return df.withColumns(
        {
            name: F.when(stored.isNull(), formula).otherwise(stored[name])
            for name, formula in formulas.items()
        }
    )
