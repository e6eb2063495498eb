"""Size estimates for choosing broadcast joins and task counts."""

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
# Building a broadcast takes a few times its size in memory, and a job may build two at once.
_MAX_HEAP_FRACTION = 0.1
# Hash table overhead per row and per field, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 72, 12


def is_small(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the auto-broadcast threshold. Runs no job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _parse_bytes(
        rows.sparkSession.conf.get(_BROADCAST_THRESHOLD_KEY)
    )


def broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits in a tenth of the smallest heap. Expects a flat schema.

    Intended for a lookup table joined to a far larger table: Spark's threshold ignores the shuffle
    that a broadcast avoids. No hint is added if the session has broadcast joins disabled.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `broadcast_if_fits` would broadcast `rows`."""
    if _parse_bytes(rows.sparkSession.conf.get(_BROADCAST_THRESHOLD_KEY)) < 0:
        return False
    return is_small(rows) or _estimate_size_bytes(rows) <= _max_broadcast_bytes(rows)


def estimate_task_count(rows: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return enough tasks to limit each to about `work_per_task`, and at least one per core."""
    return max(
        math.ceil(total_work / work_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    string_bytes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    overhead_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    return rows.agg(F.sum(sum(string_bytes, overhead_bytes))).first()[0] or 0


def _max_broadcast_bytes(rows: DataFrame) -> float:
    conf = rows.sparkSession.sparkContext.getConf()
    is_local = re.fullmatch(r"local(\[.*])?", conf.get("spark.master"))
    roles = ("driver",) if is_local else ("driver", "executor")
    heap_bytes = min(
        _parse_bytes(conf.get(f"spark.{role}.memory", "1g"), "m") for role in roles
    )
    max_result_bytes = (
        _parse_bytes(conf.get("spark.driver.maxResultSize", "1g")) or heap_bytes
    )
    return min(heap_bytes * _MAX_HEAP_FRACTION, max_result_bytes)


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    number, unit = re.fullmatch(r"(-?\d+)([a-z]*)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit[:1] or default_unit)
