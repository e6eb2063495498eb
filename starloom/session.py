"""Create a Spark session and run independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only: results don't depend on these settings or on the session time zone.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer hash joins to sort-merge joins when one side's measured size is small enough.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep generated code cached: loads run many plans, and streams rerun the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SPARK_CONF`; leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small jobs don't leave the cluster idle.

    Returns the results in submission order. The first failure cancels the remaining Spark jobs
    and is raised once all threads have finished.
    """
    sc = spark.sparkContext
    job_tag = f"starloom-{uuid4().hex}"

    def run_with_tag(job: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(len(jobs)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(run_with_tag), job)
            for job in jobs
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.1).not_done
    return [future.result() for future in futures if future in done]
