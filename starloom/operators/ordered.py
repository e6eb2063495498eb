"""Skew-tolerant running aggregates and as-of joins.

A plain window sorts all rows of a key in one task. Here the rows are first range-partitioned by
the key and ordering columns into similarly sized blocks, so a hot key spans many blocks. Each block
evaluates its own window, and the result is combined with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import sort_prefix
from starloom.operators.joins import lookup
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows strictly before, or after, each row of a key."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `value` over a plain window partitioned by `keys`."""
        # A preceding frame over the reversed order runs in linear time; a following frame does not.
        direction = F.desc if self.after else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the following rows, null if there are none."""
    return RunningAggregate(value, F.min, F.least, after=True)


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by `keys` and `order_by`, and add the partition id as `BLOCK_COLUMN`.

    Together, these columns should uniquely identify a row. The range boundaries are sampled, so the
    result is materialized: every later step then sees the same blocks, even after an executor is
    lost. Filtering the rows keeps the blocks valid.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_block_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to the output of `assign_range_blocks` for the same keys and order."""
    block_keys = ["_hash", *keys, BLOCK_COLUMN]
    blocks = blocks.withColumn("_hash", sort_prefix(*keys, BLOCK_COLUMN))
    block_totals_df = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_columns = {
        f"_carried_{name}": agg.over(F.col(name), keys, [BLOCK_COLUMN])
        for name, agg in columns.items()
    }
    # Only keys that span a block boundary have a carry-over, leaving at most two rows per block.
    carry_df = block_totals_df.withColumns(carry_columns).dropna(
        how="all", subset=list(carry_columns)
    )
    local_df = blocks.withColumns(
        {
            name: agg.over(agg.value, block_keys, order_by)
            for name, agg in columns.items()
        }
    )
    combined_columns = {
        name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    joined_df = lookup(
        local_df,
        F.broadcast(carry_df),
        block_keys,
        list(carry_columns),
        match_nulls=True,
    )
    return joined_df.withColumns(combined_columns).drop("_hash", *carry_columns)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by `order_by`, per key or globally if `keys` is empty."""
    return with_block_running_aggregates(
        assign_range_blocks(df, keys, order_by), keys, order_by, **columns
    ).drop(BLOCK_COLUMN)


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_column: str,
    since: Sequence[str],
    take: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Add the `take` columns of the state in effect for each row's `key` as of `time_column`.

    `since` lists the effective-from column, then any tie-breakers; the latest state at or before
    `time_column` is used. Null times sort first. Rows and states are unioned into one timeline
    instead of joined, so the cost per key is the sum of their counts rather than the product.
    """
    state = F.struct(F.struct(*since).alias("_since"), *take)
    events_df = states_df.filter(F.col(key).isNotNull() | F.lit(match_nulls)).select(
        key, F.col(since[0]).alias(time_column), state.alias("_state")
    )
    # At equal times, states sort before rows. The hash lets ties be split across blocks.
    events_df = events_df.distinct().withColumn(
        "_turn", F.struct(F.lit(0), F.hash("_state"))
    )
    probe_df = df.withColumn("_turn", F.struct(F.lit(1), F.hash(*df.columns)))
    latest_state = max_before(F.col("_state"))
    timeline_df = with_running_aggregates(
        union_by_name([probe_df, events_df]),
        [key],
        [time_column, "_turn"],
        _in_force=latest_state,
    )
    state_columns = (f"_in_force.{name}" for name in take)
    return timeline_df.filter("_state IS NULL").select(*df.columns, *state_columns)
