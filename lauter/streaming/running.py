"""Helpers for streaming from a Parquet directory and running jobs on the available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lauter.workspace import ScratchDir


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 16 * 2**30,
) -> DataFrame:
    """Stream the Parquet files under `path` in micro-batches of up to roughly `max_batch_bytes`.

    The limit prevents a backlog, or many duplicates of one row, from overloading a single batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def run_available_now(job: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all available data and stop. Rerunning with the same checkpoint resumes from there."""
    writer = job.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def stream_id(batch_df: DataFrame) -> str:
    """Return a stream id that is stable for a given checkpoint. Only valid inside `foreachBatch`."""
    return "stream-" + batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )


def for_each_update(
    aggregated_df: DataFrame, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call `handler` with the rows of a streaming aggregation that each micro-batch updated.

    On restart, Spark replays the last batch with the same rows, so `handler` must be idempotent.
    The rows are materialised first, so state is updated once however often they are read. This also
    moves them to the caller's session, since Spark disables adaptive execution in the stream's.
    """
    spark = aggregated_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchDir(spark, "batch") as scratch:
            handler(scratch.keep(batch_df))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
