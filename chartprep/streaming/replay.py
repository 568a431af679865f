"""Replay historical data through a streaming job, to compare it with batch output or test it before deployment."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartprep.sources import files
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import read_sources
from chartprep.streaming.io import read_parquet_stream


def _split_into_batches(table: DataFrame, num_batches: int) -> str:
    """Return a new scratch folder with an empty ``inbox`` and all rows hash-partitioned under ``waiting``."""
    spark = table.sparkSession
    folder = create_scratch_folder(spark, "replay")
    batched_df = table.withColumn("delivery", F.pmod(F.xxhash64("*"), num_batches))
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    for batch_id in range(num_batches):
        if not files.exists(spark, f"{folder}/waiting/delivery={batch_id}"):
            table.limit(0).write.parquet(f"{folder}/waiting/delivery={batch_id}")
    files.make_folder(spark, f"{folder}/inbox")
    return folder


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_job: Callable[..., StreamingQuery | list[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay every row of the named tables, unchanged, through a streaming job in ``num_batches`` batches.

    ``start_job`` takes one stream per table and starts the job. It is called once per batch, so the job stops and
    resumes from its checkpoint each time, as it would in scheduled runs. Batches are created by copying each table
    once to scratch space, without a shuffle; a production job reads its input folder directly.
    """
    tables = read_sources(spark, data_dir, *table_names)
    folders = [_split_into_batches(table, num_batches) for table in tables]
    streams = [
        read_parquet_stream(spark, f"{folder}/inbox/*", table.schema)
        for folder, table in zip(folders, tables, strict=True)
    ]
    for batch_id in range(num_batches):
        for folder in folders:
            files.move(
                spark,
                f"{folder}/waiting/delivery={batch_id}",
                f"{folder}/inbox/{batch_id}",
            )
        queries = start_job(*streams)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
