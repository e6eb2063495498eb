"""Merge a batch into a stored table. Merges are idempotent, even after a partial failure.

The stored table is prefiltered by the batch's identity columns, and the batch by the remaining
stored rows. Both are scanned, but little more than the matching rows is shuffled. If an identity
column increases as rows arrive (`rising`), its range in the batch lets Parquet skip older files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.operators.dedup import drop_sparse_duplicates
from starloom.operators.joins import semi_join, lookup, update_from
from starloom.operators.reshape import union_by_name
from starloom.operators.sieve import bloom_anti_join, bloom_prefilter
from starloom.operators.sizes import is_small
from starloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)
from starloom.sources.tables import MONTH_COLUMN, Table
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Precedence:
    """Conflict resolution rule for rows with the same key, ranked by `columns` with nulls lowest."""

    columns: tuple[str, ...]
    lowest_wins: bool


def find_new_rows(
    warehouse: Warehouse, table_name: str, df: DataFrame, on: Sequence[str], rising: str
) -> DataFrame:
    """Return the rows whose `on` keys aren't in the table. `df` should be cheap to read."""
    if not warehouse.exists(table_name):
        return df
    stored = _filter_by_bounds(
        warehouse.read(table_name), rising, df.agg(*_min_max_aggregates(rising)).first()
    )
    return _find_new_rows(df, stored, on)


def insert_missing(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Append the keyed rows whose identity isn't in the table, and return the number inserted."""
    df, stats = _materialize_with_stats(df, table)
    if not stats.rows:
        return 0
    stored = _filter_by_bounds(warehouse.read(table.name), table.rising, stats)
    return warehouse.append(
        table.name, _find_new_rows(df, stored, table.identity), stats.months
    )


def insert_distinct(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    add_keys: Callable[[DataFrame], DataFrame],
) -> int:
    """Deduplicate a materialized `batch` and insert its new rows, like `insert_missing`.

    `add_keys` converts batch rows to table rows. The batch isn't copied, and only rows that may be
    duplicates or already stored are shuffled.
    """
    keyed, join_keys = add_keys(batch), table.identity
    stored = warehouse.read(table.name)
    if table.rising:
        stored = _filter_by_bounds(
            stored, table.rising, keyed.agg(*_min_max_aggregates(table.rising)).first()
        )
    deduplicated = add_keys(
        drop_sparse_duplicates(batch, batch.columns, batch.columns[:1])
    )
    new_rows = bloom_anti_join(
        deduplicated,
        _prefilter_stored(stored.select(*join_keys), keyed, join_keys),
        join_keys,
        match_nulls=True,
    )
    return warehouse.append(table.name, new_rows)


def resolve_stored_keys(df: DataFrame, parent: Table, members: DataFrame) -> DataFrame:
    """Replace derived foreign keys to `parent` with the actual keys of its stored `members`.

    The keys differ only for members written by another loader, so there is usually nothing to join.
    """
    key_mapping = members.select(
        parent.derive_key().alias(parent.key), F.col(parent.key).alias("_stored")
    )
    key_mapping = key_mapping.filter(f"{parent.key} != _stored")
    if not is_small(key_mapping):
        if key_mapping.isEmpty():
            return df
        df = materialize(df)
        key_mapping = bloom_prefilter(key_mapping, df, [parent.key])
    joined = lookup(df, key_mapping, [parent.key])
    return joined.withColumn(parent.key, F.coalesce("_stored", parent.key)).drop(
        "_stored"
    )


def update_surrogate_keys(
    df: DataFrame, table: Table, members: DataFrame, expected_key: Column
) -> DataFrame:
    """Copy the keys of stored `members` onto wide rows with the table's grain, like `update_from`.

    Only the distinct identities in `df` are matched. The full rows are joined only to those whose
    key differs from the `expected_key` derived from the grain, so there is usually nothing to join.
    """
    join_keys = list(dict.fromkeys((*table.identity, *table.grain, table.key)))
    identities = (
        df.select(*join_keys).distinct().withColumn("_stored", F.col(table.key))
    )
    stored_keys = members.withColumn("_stored", F.col(table.key))
    resolved = update_from(identities, stored_keys, table.identity, ["_stored"])
    mismatches, num_mismatches = materialize_counted(
        resolved.filter(~F.col("_stored").eqNullSafe(expected_key))
    )
    if not num_mismatches:
        return df.withColumn(table.key, expected_key)
    df = lookup(
        df,
        mismatches,
        join_keys,
        [F.struct("_stored").alias("_found")],
        match_nulls=True,
    )
    key = F.when(F.isnull("_found"), expected_key).otherwise(F.col("_found._stored"))
    return df.withColumn(table.key, key).drop("_found")


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    precedence: Precedence | None = None,
    ranked_stored: DataFrame | None = None,
) -> None:
    """Insert keyed rows, replacing stored rows that have the same key.

    With a `precedence`, a row replaces only a stored row that it outranks. If the table lacks the
    precedence columns, `ranked_stored` must provide its rows with those columns added.

    In a table partitioned by month, only partitions with a replaced row are rewritten; other rows
    are appended, and a row may move between months. If no row is replaced, nothing is rewritten.
    """
    df, stats = _materialize_with_stats(df, table)
    if not stats.rows:
        return
    stored = warehouse.read(table.name)
    # An interrupted write may have left a key in two months, so identify rows by key and month.
    row_keys = (
        [table.key, MONTH_COLUMN] if MONTH_COLUMN in table.columns else [table.key]
    )
    stored_candidates = _filter_by_bounds(
        stored if ranked_stored is None else ranked_stored, table.rising, stats
    )
    rank_columns = precedence.columns if precedence else ()
    stored_candidates = _prefilter_stored(
        stored_candidates.select(*row_keys, *rank_columns), df, [table.key]
    )
    batch_candidates = bloom_prefilter(df, stored_candidates, [table.key])
    conflicts, (rewrite_months,) = materialize_observed(
        _compare_precedence(
            stored_candidates, batch_candidates, table.key, precedence
        ).select(*row_keys, "lost"),
        F.collect_set(F.when(F.col("lost"), _month_partition(table))).alias("months"),
    )
    upserts = bloom_anti_join(df, conflicts.filter("NOT lost"), [table.key]).select(
        *table.columns
    )

    needs_rewrite = _month_partition(table).isin(rewrite_months)
    if rewrite_months:
        merged = union_by_name(
            [bloom_anti_join(stored, conflicts.filter("lost"), row_keys), upserts]
        )
        warehouse.replace(table.name, merged.filter(needs_rewrite), rewrite_months)
    if append_months := set(stats.months) - set(rewrite_months):
        warehouse.append(table.name, upserts.filter(~needs_rewrite), append_months)


def _find_new_rows(df: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    return bloom_anti_join(
        df, _prefilter_stored(stored.select(*on), df, on), on, match_nulls=True
    )


def _prefilter_stored(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return stored rows that may match the batch, materialized for reuse if both sides are large."""
    candidates = bloom_prefilter(stored, batch, on)
    return (
        candidates if is_small(batch) or is_small(stored) else materialize(candidates)
    )


def _compare_precedence(
    stored: DataFrame, batch: DataFrame, key: str, precedence: Precedence | None
) -> DataFrame:
    """Return the stored rows whose key is in `batch`, with `lost` flagging those to be replaced."""
    if precedence is None:
        return semi_join(stored, batch, [key]).withColumn("lost", F.lit(True))
    rank = F.struct(*precedence.columns)
    batch_rank = F.col("_offer")
    conflicts = lookup(stored, batch, [key], [rank.alias("_offer")], how="inner")
    return conflicts.withColumn(
        "lost", batch_rank < rank if precedence.lowest_wins else batch_rank > rank
    )


def _materialize_with_stats(df: DataFrame, table: Table) -> tuple[DataFrame, Row]:
    """Materialize the batch and return it with its row count (`rows`), `months` and bounds."""
    metrics = [
        F.count("*").alias("rows"),
        F.collect_set(_month_partition(table)).alias("months"),
    ]
    bounds = _min_max_aggregates(table.rising) if table.rising else []
    return materialize_observed(df, *metrics, *bounds)


def _month_partition(table: Table) -> Column:
    """Return the partition used for rewrites: the month, or a constant if unpartitioned."""
    return F.col(MONTH_COLUMN) if MONTH_COLUMN in table.columns else F.lit("all")


def _min_max_aggregates(rising: str) -> list[Column]:
    # Collect the bounds as strings to avoid time zone conversion.
    return [
        F.expr(f"string(min({rising})) AS low"),
        F.expr(f"string(max({rising})) AS high"),
    ]


def _filter_by_bounds(stored: DataFrame, rising: str | None, bounds: Row) -> DataFrame:
    if rising is None:
        return stored
    dtype = stored.schema[rising].dataType
    low = F.lit(bounds.low).cast(dtype)
    high = F.lit(bounds.high).cast(dtype)
    return stored.filter(F.isnull(rising) | F.col(rising).between(low, high))
