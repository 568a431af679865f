"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chartprep.sources import files


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return files.make_temporary_folder(
        spark, _shared_folder(spark), f"chartprep-{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(
        files.literal(f"{folder}/rows")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and return a DataFrame that reads it back.

    This truncates the lineage, gives all downstream readers the same rows and gives the optimizer an accurate size.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "table"))


class RollingCheckpoint:
    """Checkpoints a sequence of steps that each depend only on the previous one, storing at most two at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. Once the write completes, the previous checkpoint is deleted and cannot be read."""
        folder = create_scratch_folder(df.sparkSession, "step")
        checkpointed_df = _write_and_reload(df, folder)
        if self._folder:
            files.release_temporary_folder(df.sparkSession, self._folder)
        self._folder = folder
        return checkpointed_df
