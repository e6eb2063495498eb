"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import sort_prefix
from starloom.operators.sieve import split_duplicate_candidates
from starloom.operators.sizes import is_small


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key in `order_by` order, numbered from 1 in `rank_column`.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key
    shuffles only `n` rows from each task.
    """
    hashed = df.withColumn("_hash", sort_prefix(*keys))
    rank = F.row_number().over(Window.partitionBy("_hash", *keys).orderBy(*order_by))
    return (
        hashed.withColumn(rank_column, rank)
        .filter(f"{rank_column} <= {n}")
        .drop("_hash")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key in `order_by` order. Null is treated as a regular key."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def drop_sparse_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `keep_first`, optimized for materialized data with few duplicate keys.

    Rows that aren't duplicate candidates shuffle only a hash.
    """
    if is_small(df):
        return keep_first(df, keys, order_by)
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, keys)
    return unique_rows.unionByName(keep_first(duplicate_candidates, keys, order_by))


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key by `changed_at`, breaking ties by highest `update_id`."""
    return keep_first(changes, keys, [F.desc("changed_at"), F.desc("update_id")])
