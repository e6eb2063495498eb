"""Bloom filter joins that reduce the shuffle when few rows of a large table have a match.

The smaller side populates a fixed-size Bloom filter, which is broadcast regardless of that side's
size. Rejected rows have no match; the rest go on to the exact join. The filter therefore affects
cost, never the result: the false positive rate is about 5% at ten million keys, and most unmatched
rows pass at a hundred million. Both sides are scanned twice and should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import semi_join, lookup
from starloom.operators.reshape import union_by_name
from starloom.operators.sizes import is_small

# A key's signature encodes the index of a 64-bit filter word and three bit positions within it.
_WORD_BITS, _PLACE_BITS, _PLACES = 20, 6, 3


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return all rows with a null-safe match in `lookup_df`, possibly with false positives."""
    if is_small(df):
        return df
    if is_small(lookup_df):
        return semi_join(df, lookup_df, join_keys, match_nulls=True)
    return _split_by_bloom_filter(df, join_keys, _hash_keys(lookup_df, df, join_keys))[
        0
    ]


def bloom_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    take: Sequence[Column | str] | None = None,
    *,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a left, inner, left_semi or left_anti `lookup`, optimized for mostly unmatched rows."""
    keeps_unmatched = {
        "left": True,
        "left_anti": True,
        "inner": False,
        "left_semi": False,
    }[how]
    if is_small(lookup_df) or is_small(df):
        return lookup(df, lookup_df, join_keys, take, how=how, match_nulls=match_nulls)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        df, join_keys, _hash_keys(lookup_df, df, join_keys)
    )
    joined_df = lookup(
        candidates_df, lookup_df, join_keys, take, how=how, match_nulls=match_nulls
    )
    return union_by_name([joined_df, unmatched_df]) if keeps_unmatched else joined_df


def bloom_semi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows that have a match in `lookup_df`."""
    return bloom_lookup(
        df, lookup_df, join_keys, [], how="left_semi", match_nulls=match_nulls
    )


def bloom_anti_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows that have no match in `lookup_df`."""
    return bloom_lookup(
        df, lookup_df, join_keys, [], how="left_anti", match_nulls=match_nulls
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be duplicated and rows whose key is definitely unique.

    With `num_partitions`, keys are counted only after repartitioning, with no map-side aggregation.
    """
    signatures_df = df.select(_signature(*keys).alias("_signature"))
    if num_partitions:
        signatures_df = signatures_df.repartition(num_partitions, "_signature")
    return _split_by_bloom_filter(
        df, keys, signatures_df.groupBy("_signature").count().filter("count > 1")
    )


def _signature(*keys: Column | str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*keys), 64 - _WORD_BITS - _PLACES * _PLACE_BITS
    )


def _hash_keys(
    lookup_df: DataFrame, probe_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Hash the join keys after casting to the types in `probe_df`, as hashes depend on the type."""
    cast_keys = (
        F.col(name).try_cast(probe_df.schema[name].dataType) for name in join_keys
    )
    return lookup_df.select(_signature(*cast_keys).alias("_signature"))


def _word_index_and_mask(signature: Column) -> tuple[Column, Column]:
    mask = F.lit(0)
    for i in range(_PLACES):
        bit_position = (
            F.shiftright(signature, i * _PLACE_BITS).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return F.shiftright(signature, _PLACES * _PLACE_BITS), mask


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], signatures_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build a Bloom filter from `signatures_df` and split `df` into candidate and rejected rows."""
    word_index, mask = _word_index_and_mask(F.col("_signature"))
    filter_df = F.broadcast(
        signatures_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    word_index, mask = _word_index_and_mask(_signature(*keys))
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(filter_df, might_contain, "left_semi"), df.join(
        filter_df, might_contain, "left_anti"
    )
