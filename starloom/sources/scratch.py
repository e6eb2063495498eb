"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import atexit
import json
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starloom.sources.folders import Folder

# Unlike Spark's default codec, zstd halves the size of the hex keys that dominate fact tables.
CODEC = "zstd"

_SCRATCH_ROOT_LOCK = threading.Lock()
_SCOPE: ContextVar[ExitStack] = ContextVar("scratch_scope")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`.

    A cluster must name that folder. A local session without one gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _SCRATCH_ROOT_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="starloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
            root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch Parquet and read it back for reuse across several steps.

    Unlike caching, this truncates the lineage, survives executor loss, lets each reader prune
    columns, and gives Spark accurate size statistics for planning broadcast joins.
    The result is bound to `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    register_scope_cleanup(lambda: Folder(spark, path).remove())
    rows.write.parquet(path, compression=CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data and warehouses created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def register_scope_cleanup(cleanup: Callable[[], object]) -> None:
    """Register `cleanup` to run when the innermost `scratch_scope` exits; no-op outside a scope."""
    _SCOPE.get(ExitStack()).callback(cleanup)


def materialize_observed(rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, Row]:
    """Materialize `rows` and also return small named aggregates computed in the same pass."""
    observation = Observation()
    # Serialize to JSON because observed arrays aren't converted to Python lists.
    metrics_json = F.to_json(
        F.struct(*aggregates), {"ignoreNullFields": "false"}
    ).alias("figures")
    materialized_df = materialize(rows.observe(observation, metrics_json))
    return materialized_df, Row(**json.loads(observation.get["figures"]))


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    materialized_df, metrics = materialize_observed(rows, F.count("*").alias("rows"))
    return materialized_df, metrics.rows


def ensure_min_partitions(df: DataFrame, *key_columns: str) -> DataFrame:
    """Give a file-backed DataFrame at least one partition per core before expensive per-row work.

    Only inputs with fewer partitions than cores are shuffled; others are returned unchanged.
    Passing `key_columns` that identify the rows avoids the sort in round-robin partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_columns)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
