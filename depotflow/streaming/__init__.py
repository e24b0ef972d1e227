"""Structured Streaming versions of the continuous paths.

Each job reads a table folder as a file stream, processes micro-batches with
``foreachBatch`` and publishes results so that a restart from the same
checkpoint neither loses nor repeats rows. Run with ``Trigger.AvailableNow``
each job ends with exactly the result of its batch twin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, so that it may outgrow an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder``, or over its entries matching ``pattern``, each a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams a single file only if a glob names it; braces around a plain name make it one.
    return reader.parquet(f"{folder}/{{{pattern}}}" if pattern else folder)


def start_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that runs on what is there and ends, or else looks for more every 30 seconds."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a stream takes its settings over when it starts
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
