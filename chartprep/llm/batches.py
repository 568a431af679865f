"""Run NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from chartprep.sources import files
from chartprep.sources.scratch import create_scratch_folder

SLICE_BYTES = 4 * 2**20


@cache
def _ship_package(application: str) -> None:
    """Ship this package to the executors once, unless it was loaded from an archive that Spark already distributes."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = (
        f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{application}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def arrow_function(
    function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF with return type ``result``."""
    _ship_package(SparkSession.active().sparkContext.applicationId)
    return F.arrow_udf(function, from_arrow_type(result))


def map_batches(table: DataFrame, function: Callable, result: pa.Schema) -> DataFrame:
    """Apply a generator function to the Arrow batches of each partition, with output schema ``result``."""
    _ship_package(table.sparkSession.sparkContext.applicationId)
    return table.mapInArrow(function, from_arrow_schema(result))


def _iter_slices(
    texts: pa.Array, extra_bounds: np.ndarray | tuple = ()
) -> Iterator[slice]:
    """Return row slices of at most ``SLICE_BYTES`` of text plus one row, also splitting at ``extra_bounds``."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    bounds = {0, len(texts), *(np.flatnonzero(np.diff(slice_ids)) + 1), *extra_bounds}
    return (slice(start, stop) for start, stop in pairwise(sorted(bounds)))


def map_texts(
    function: Callable[[pa.Array], pa.Array], result: pa.DataType, text: Column
) -> Column:
    """Apply a vectorized function to a text column, one slice at a time. The column must not contain nulls."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            function(texts[row_slice].cast(pa.string()))
            for row_slice in _iter_slices(texts)
        ]
        return pa.chunked_array(chunks, result).combine_chunks()

    return arrow_function(apply_in_slices, result)(text)


def slices_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a partition from ``corpus.partition_into_ordered_runs`` into (run number, slice iterator) pairs."""
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(
            batch["text"], np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1
        )
    )
    return groupby(slices, lambda batch_slice: batch_slice["run"][0].as_py())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary Arrow array from the elements of ``data`` between consecutive offsets."""
    offsets_buffer = pa.array(
        offsets.astype(np.int64) * data.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list of Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()
