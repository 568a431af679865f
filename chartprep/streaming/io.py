"""Streaming file sources and exactly-once sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chartprep.sources.keyed import KeyedTable


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or in folders matching a glob pattern."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_path)


def _build_stream_writer(
    stream: DataFrame, table: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{table}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_stream(
    stream: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table. Spark readers see only committed batches."""
    return _build_stream_writer(stream, table, every).format("parquet").start(table)


def for_each_batch(
    stream: DataFrame,
    table: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its name to ``write_batch``. A restart may replay the last one under the same name."""
    return (
        _build_stream_writer(stream, table, every)
        .foreachBatch(lambda df, batch_id: write_batch(df, f"batch-{batch_id}"))
        .start()
    )


def upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and upsert the result into a keyed table.

    The table holds all state, so no state expiry is needed. After a restart Spark may replay the last batch, which the
    table detects and skips.
    """
    return for_each_batch(
        stream,
        table.path,
        lambda df, batch_name: table.upsert(transform(df), batch_name, remember=1),
        every,
    )
