"""Write a corpus as binary files of token ids that a trainer can memory-map, and read them back.

A dataset is a folder of shards plus a Parquet ``manifest`` that lists them in order. Shard layout (little-endian):

1. the concatenated token ids of all documents, 16 bits each if the vocabulary allows, otherwise 32;
2. each document's start offset and the final end offset, Elias-Fano encoded;
3. the non-null ``doc_id`` values, relative to the first one, Elias-Fano encoded;
4. a footer: the byte sizes of these three sections, the first ``doc_id``, the bytes per token id, and ``CPTOKEN1``.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep.llm.batches import array_from_offsets, map_batches, slices_by_run
from chartprep.llm.corpus import partition_into_ordered_runs
from chartprep.llm.elias_fano import EliasFano
from chartprep.llm.tokenizing import encoder
from chartprep.sources import files

_BATCH_DOCS, _BATCH_TOKENS = 1024, 2**20
_MAGIC = b"CPTOKEN1"
_FOOTER = struct.Struct("<QQQqB8s")
_MANIFEST = pa.schema(
    [
        ("shard", pa.int64()),
        ("file", pa.string()),
        ("n_docs", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)
_DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Shard:
    """Random-access reader for the documents in an open shard. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("the file is not a complete token shard")
        ids_size, offsets_size, doc_ids_size, self._first_id, self._id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        index = file.read_at(offsets_size + doc_ids_size, ids_size)
        self._offsets, self._doc_ids = map(
            EliasFano.from_bytes, (index[:offsets_size], index[offsets_size:])
        )
        self._file = file

    def __len__(self) -> int:
        return self._offsets.count - 1

    def documents(self, start: int, stop: int, token_offset: int = 0) -> pa.RecordBatch:
        """Fetch the documents in the index range ``[start, stop)`` in one read, using the ``read_shards`` schema."""
        if not 0 <= start < len(self):
            raise IndexError(f"the shard has {len(self)} documents")
        offsets = self._offsets.select(start, stop + 1).astype(np.int64)
        content = self._file.read_at(
            (offsets[-1] - offsets[0]) * self._id_bytes, offsets[0] * self._id_bytes
        )
        ids = array_from_offsets(
            np.frombuffer(content, f"<u{self._id_bytes}").astype("<u4"),
            offsets - offsets[0],
            pa.binary(),
        )
        non_null_doc_ids = pa.array(
            self._doc_ids.select(start, stop).view(np.int64) + self._first_id
        )
        doc_ids = pa.concat_arrays(
            [non_null_doc_ids, pa.nulls(len(ids) - len(non_null_doc_ids), pa.int64())]
        )
        return pa.record_batch(
            [doc_ids, offsets[:-1] + token_offset, np.diff(offsets), ids], _DOCUMENTS
        )

    def batches(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded token count. An oversized document gets its own batch."""
        start = 0
        while start < len(self):
            offsets = self._offsets.select(start, start + _BATCH_DOCS + 1)
            batch_size = max(
                int(np.searchsorted(offsets, offsets[0] + _BATCH_TOKENS)) - 1, 1
            )
            yield self.documents(start, start + batch_size, token_offset)
            start += batch_size


def _write_shard(
    uri: str, slices: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> tuple[int, int]:
    """Stream one ordered run to a shard file and return its document and token counts."""
    text_encoder = encoder(tokenizer_path)
    id_bytes = 2 if max(text_encoder.largest_id, end_id) < 2**16 else 4
    lengths, doc_ids = [[0]], []
    file_system, path = _resolve_uri(uri)
    with file_system.open_output_stream(path) as file:
        for batch in slices:
            ids, offsets = text_encoder.documents(batch["text"], end_id)
            file.write(ids.astype(f"<u{id_bytes}"))
            lengths.append(np.diff(offsets))
            doc_ids.append(np.array(batch["doc_id"].drop_null()))
        offsets, doc_ids = np.concatenate(lengths).cumsum(), np.concatenate(doc_ids)
        first_id = doc_ids[0] if len(doc_ids) else 0
        index = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (offsets, doc_ids - first_id)
        ]
        file.write(
            b"".join(index)
            + _FOOTER.pack(
                offsets[-1] * id_bytes, *map(len, index), first_id, id_bytes, _MAGIC
            )
        )
    return len(offsets) - 1, offsets[-1]


def _write_runs(
    folder: str, tokenizer_path: str, end_id: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for run_id, slices in slices_by_run(batches):
        file_name = f"shard-{run_id:06d}-{uuid.uuid4().hex}.tok"
        n_docs, n_tokens = _write_shard(
            f"{folder}/{file_name}", slices, tokenizer_path, end_id
        )
        yield pa.record_batch([[run_id], [file_name], [n_docs], [n_tokens]], _MANIFEST)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_docs: int = 2048,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order to a shared folder.

    Text is shuffled once. Each task attempt writes its own files, and Spark commits the manifest last, listing only
    files from successful attempts, so a lost executor leaves only unreferenced files. Fails if the folder already
    has a manifest.

    Every row is written. Null ids sort last, and duplicate ids are ordered by text within a shard. Null or empty text
    is written as just ``end_id``, and long text is not truncated. Other columns are ignored, and empty input produces
    a dataset with no shards.
    """
    spark = docs.sparkSession
    files.make_folder(spark, folder)
    write_partition = partial(
        _write_runs, files.qualify_path(spark, folder), tokenizer_path, end_id
    )
    map_batches(
        partition_into_ordered_runs(docs, shard_docs), write_partition, _MANIFEST
    ).write.parquet(f"{folder}/manifest")


def _read_manifest_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            file_system, path = _resolve_uri(f"{folder}/{entry['file']}")
            with file_system.open_input_file(path) as file:
                yield from Shard(file).batches(entry["tokens_before"])


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    # The manifest has at most ``corpus.MAX_RUNS`` rows, so a single-partition window is safe.
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest_df = spark.read.parquet(files.literal(f"{folder}/manifest")).withColumn(
        "tokens_before", tokens_before
    )
    partitioned_df = manifest_df.repartitionById(
        int(spark.conf.get("spark.sql.shuffle.partitions")), F.col("shard").cast("int")
    )
    return map_batches(
        partitioned_df,
        partial(_read_manifest_shards, files.qualify_path(spark, folder)),
        _DOCUMENTS,
    )
