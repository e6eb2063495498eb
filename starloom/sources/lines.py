"""Read text files in parallel while preserving line order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordered import with_running_aggregates, sum_before
from starloom.operators.reshape import union_by_name

# Sort columns that restore the source order of `read_lines` output.
FILE_ORDER = ("file_name", "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` under `path` with its full file path and 1-based line number, `line_id`.

    Neither depends on other files or on Spark's input splits, so a reprocessed file is still
    recognized after new files are added to its directory.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_task",
        "value AS line",
    )
    order_by = ["file_block_start", "place_in_task"]
    numbered_df = with_running_aggregates(
        lines_df, ["file_name"], order_by, before=sum_before(F.lit(1))
    )
    return numbered_df.selectExpr("before + 1 AS line_id", "file_name", "line")


def read_feed_lines(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read a feed's JSON files with `read_lines`, tagging each line with the feed name."""
    lines_df = read_lines(spark, path).withColumn("feed", F.lit(feed))
    return lines_df.selectExpr("line_id", "feed", "file_name AS object_name", "line")


def read_whole_files(spark: SparkSession, feed_paths: Mapping[str, str]) -> DataFrame:
    """Recursively read each feed's files, one row per file, assigning `file_id` in path order."""
    reader = spark.read.option("recursiveFileLookup", True)
    files_df = union_by_name(
        reader.text(path, wholetext=True).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_name"),
            "value",
        )
        for feed, path in feed_paths.items()
    )
    numbered_df = with_running_aggregates(
        files_df, [], ["file_name", "feed"], before=sum_before(F.lit(1))
    )
    return numbered_df.selectExpr(
        "before + 1 AS file_id", "feed", "file_name", "value AS content"
    )
