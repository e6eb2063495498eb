"""Ingest incremental CSV and JSON lines into a scratch warehouse and return the stored rows.

Every function takes a SparkSession and the directory containing the Parquet extracts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest import time_recovery
from starloom.operators.reshape import union_by_name
from starloom.plans import shop
from starloom.session import run_concurrently
from starloom.sources.extracts import read_extract
from starloom.sources.scratch import ensure_min_partitions
from starloom.sources.warehouse import Warehouse


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_extract(spark, data_dir, "retail_drop_lines"), "line_id"
    )


def _read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_extract(spark, data_dir, "shop_json_lines"), "line_id"
    )
