"""Lookup and update joins, structured so that Spark's skew join optimization applies.

Spark broadcasts a side that it measures to be small. Above that size, adaptive query execution
(AQE) splits skewed partitions of the preserved side, but only if both sides are shuffled for that
specific join and no later step relies on the partitioning. Null-safe equality guarantees both,
because it partitions by expressions that no aggregate or window shares. Every join here is
therefore null-safe; where nulls must not match, they are filtered from the right side first. To
look up the same skewed key in two tables, join those tables first.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    take: Sequence[Column | str] | None = None,
    *,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `source` using the keys in `on`, adding its `take` columns (default: all non-keys)."""
    if take is None:
        take = [name for name in source.columns if name not in on]
    if not match_nulls:
        source = source.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    # Recompute the join keys so Spark can't reuse the source's partitioning from an earlier lookup.
    join_keys = (
        F.expr(f"element_at(array(`{name}`), 1) AS `_on_{name}`") for name in on
    )
    source = source.select(*join_keys, *take)
    join_condition = reduce(
        operator.and_, (F.expr(f"`{name}` <=> `_on_{name}`") for name in on)
    )
    return rows.join(source, join_condition, how).drop(*(f"_on_{name}" for name in on))


def semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows with a match in `other`. Deduplicate its keys if they repeat heavily."""
    return lookup(rows, other, on, [], how="left_semi", match_nulls=match_nulls)


def anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows with no match in `other`. Deduplicate its keys if they repeat heavily."""
    return lookup(rows, other, on, [], how="left_anti", match_nulls=match_nulls)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assign: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Copy the `assign` columns, including nulls, onto matching rows, like SQL's UPDATE ... FROM.

    Unmatched rows are unchanged, and no rows are added or removed. The job fails if a target row
    matches multiple source rows, since its new value would be nondeterministic.
    """
    source_by_key = source.groupBy(*on).agg(
        F.count("*").alias("_matches"), F.first(F.struct(*assign)).alias("_new")
    )
    message = F.concat(F.lit("Several source rows match "), F.to_json(F.struct(*on)))
    ambiguity_check = F.when(F.col("_matches") > 1, F.raise_error(message))
    is_matched = F.col("_matches") == 1
    updates = {
        name: ambiguity_check.when(is_matched, F.col("_new")[name]).otherwise(
            F.col(name)
        )
        for name in assign
    }
    joined = lookup(target, source_by_key, on, match_nulls=match_nulls)
    return joined.withColumns(updates).drop("_matches", "_new")
