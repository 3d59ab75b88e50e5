"""Helpers for reading file streams and processing all available micro-batches."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, processing each file once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def process_available(
    stream: DataFrame, checkpoint: str, write_fn: Callable[[DataFrame, str], int]
) -> list[int]:
    """Call ``write_fn`` on each pending batch, then stop. Return the row count written per batch.

    ``write_fn`` also receives a batch label that is stable across replays and unique across
    checkpoints.
    """
    row_counts = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        row_counts.append(write_fn(batch, f"{query_id}-{batch_id}"))
        log.info("Batch %d of %s wrote %d rows", batch_id, checkpoint, row_counts[-1])

    writer = stream.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return row_counts
