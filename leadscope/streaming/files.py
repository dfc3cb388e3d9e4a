"""Streams over a folder of arriving Parquet files, handled one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadscope.sources.schemas import source_schema


def file_stream(spark: SparkSession, table: str, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(source_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_batches(
    df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Hand each micro-batch to ``handle``; a batch that was interrupted is handed over again after a restart."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
