"""Run Python over the rows of each partition, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Rows = Iterator[tuple]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_STRIP_VALUES = 8192
_TASKS_PER_SUM = 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches of long texts small, unless the session has chosen a size itself."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def map_rows(
    rows: DataFrame, work: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `work`, which takes tuples and yields those of `schema`."""
    limit_arrow_batch_size(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        for made in batch_by_weight(work(given), _row_bytes, _BATCH_BYTES):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*made), fields)
            ]
            yield pa.record_batch(columns, schema=fields)

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, struct)


def batch_by_weight(
    items: Iterable[Item], weigh: Callable[[Item], int], full: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each closed as soon as its weight reaches `full`."""
    bundle, weight = [], 0
    for item in items:
        bundle.append(item)
        weight += weigh(item)
        if weight >= full:
            yield bundle
            bundle, weight = [], 0
    if bundle:
        yield bundle


def sum_partition_arrays(
    rows: DataFrame, add: Callable[[Rows, np.ndarray], None], shape: tuple[int, ...]
) -> np.ndarray:
    """The sum over all partitions of an array of fixed `shape`, to which `add` adds their rows.

    The arrays are summed in strips and in two steps, so no task receives one from every other.
    """
    schema = "strip int, numbers binary"

    def partition_sum(given: Rows) -> Rows:
        total = np.zeros(shape)
        add(given, total)
        for start in range(0, total.size, _STRIP_VALUES):
            strip = total.ravel()[start : start + _STRIP_VALUES]
            if strip.any():
                yield start, strip.astype(np.float32).tobytes()

    def strip_sums(strips: Rows) -> Rows:
        totals: dict[int, np.ndarray] = {}
        for start, numbers in strips:
            totals[start] = totals.get(start, 0) + np.frombuffer(
                numbers, np.float32
            ).astype(float)
        return (
            (start, total.astype(np.float32).tobytes())
            for start, total in totals.items()
        )

    team = F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    strips = map_rows(rows, partition_sum, schema).withColumn("team", team)
    strips = map_rows(
        strips.repartition("strip", "team").drop("team"), strip_sums, schema
    )
    result = np.zeros(shape, np.float32)
    for start, numbers in map_rows(
        strips.repartition("strip"), strip_sums, schema
    ).collect():
        result.ravel()[start : start + _STRIP_VALUES] = np.frombuffer(
            numbers, np.float32
        )
    return result


def _values(column: pa.Array) -> list:
    """A column as Python values, by way of NumPy for speed. A null list arrives as an empty one."""
    if pa.types.is_list(column.type):
        items = _values(column.flatten())
        ends = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in pairwise([0, *ends])]
    if pa.types.is_struct(column.type):
        return list(zip(*map(_values, column.flatten())))
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _row_bytes(row: tuple) -> int:
    """Roughly what a row takes in memory."""
    size = 64 * len(row)
    for value in row:
        if isinstance(value, (bytes, str)):
            size += len(value)
        elif isinstance(value, (list, np.ndarray)):
            size += 8 * len(value)
    return size
