"""Load a stream into a warehouse in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.extracts import SCHEMAS
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Warehouse


def read_stream(
    spark: SparkSession, extract_name: str, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream an extract's Parquet files from `input_dir` using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[extract_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def start(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, resuming from `checkpoint_name`.

    `every` is the trigger interval, such as "5 minutes"; without it, the query stops once it has
    caught up. Spark replays an unfinished batch on restart, so `process_batch` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.remove_superseded()
        with scratch_scope():
            # Rebind the batch to the warehouse's session, which sees the current table state.
            process_batch(materialize(batch_df, warehouse.spark), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = warehouse.folder.child(f"_streams/{checkpoint_name}").path
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_path).start()
