"""Build a training mixture from raw documents using five `starloom.llm` stages.

Each stage takes the previous stage's output and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve the input columns.
Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import credentials, decontamination, mixing, near_duplicates, quality
from starloom.llm.corpus import read_table
from starloom.llm.queries import RECIPE
from starloom.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules and a model trained on `labels`, also dropping null or empty text."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(docs, quality.train(training_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    return near_duplicates.keep_class_representatives(
        docs, near_duplicates.duplicate_classes(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, leaks)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets except widely copied examples and recompute `n_chars`, keeping all rows."""
    masked = credentials.redact(
        docs, credentials.find_secrets(docs).filter("verdict != 'example'")
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by `RECIPE`, returning one row per use with `epoch` and `shuffle_key`."""
    return mixing.mix(docs, RECIPE)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
