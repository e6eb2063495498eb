"""Document join keys and result materialization shared by the corpus operators.

A document table has an integer `doc_id` and a `text`; other columns may have any name. Null text is
treated as empty. IDs are expected, but not required, to be unique: results are joined back on `KEY`
(the ID plus a hash of the text), so rows with a null or duplicate ID still get their own results.
"""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, scratch_scope

KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def encode_utf8(name: str) -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name."""
    return text_or_empty(name).cast("binary").alias(name)


def keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select each document's `KEY` along with `columns`."""
    version = F.hash(text_or_empty("text")).alias("version")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), version, *columns)


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results` on `KEY`, nesting the original document columns in the `doc` struct."""
    return lookup(
        keyed(docs, F.struct("*").alias("doc")), results, KEY, how=how, match_nulls=True
    )


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result in the shared directory and clean up.

    Each step's shuffle files are deleted once its output is materialized, and intermediate outputs
    are deleted when the job ends.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        outer_context = copy_context()
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                return outer_context.run(materialize, job(df, *args, **kwargs))
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    return wrapper
