import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from chartprep.llm import corpus as corpus_module
from chartprep.llm import queries, token_shards
from chartprep.llm.corpus import partition_into_ordered_runs
from chartprep.llm.elias_fano import EliasFano
from chartprep.llm.token_shards import Shard, read_shards, write_shards
from chartprep.llm.tokenizing import tokenizer_file
from chartprep.sources.tables import read_source
from tests.llm.corpora import count_row_occurrences, read_sorted_texts

TOKENIZER_PATH = tokenizer_file(queries.TRAINING_VOCABULARY)


def expected_documents(data_dir, tokenizer, eos_id):
    start = 0
    for doc_id, text in read_sorted_texts(data_dir):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 900)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_select_matches_list_slice(values, copies, data):
    values = sorted(values * copies)
    start, stop = (data.draw(st.integers(0, len(values) + 1)) for _ in range(2))
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(start, stop).tolist() == values[start:stop]
    assert encoded.select(0, len(values)).tolist() == values


def test_encoded_offsets_have_near_optimal_size():
    offsets = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < math.log2(1_000) + 2.2
    )


def test_shards_match_tokenizer_output(spark, corpus_dir, word_tokenizer):
    expected = Counter(
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(corpus_dir, word_tokenizer, 2)
    )
    assert count_row_occurrences(queries.token_shards(spark, corpus_dir)) == expected


def test_multiple_shards_with_32_bit_ids_read_as_contiguous_array(
    spark, odd_dir, word_tokenizer, tmp_path
):
    shard_dir = str(tmp_path / "my shards [1]")
    write_shards(
        read_source(spark, odd_dir, "documents").repartition(3),
        shard_dir,
        TOKENIZER_PATH,
        70_000,
        shard_docs=4,
    )
    Path(shard_dir, "shard-000000-left-by-a-lost-executor.tok").write_bytes(b"half")
    assert count_row_occurrences(read_shards(spark, shard_dir)) == Counter(
        expected_documents(odd_dir, word_tokenizer, 70_000)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(
            read_source(spark, odd_dir, "documents"), shard_dir, TOKENIZER_PATH, 2
        )


def test_shard_documents_are_readable_without_spark(
    corpus, word_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "_BATCH_TOKENS", 100)
    write_shards(
        corpus(*[f"number {n}" for n in range(700)]), str(tmp_path), TOKENIZER_PATH, 2
    )
    (path,) = tmp_path.glob("*.tok")
    with pa.memory_map(str(path)) as file:
        (doc,) = Shard(file).documents(600, 601).to_pylist()
        batches = [batch["n_tokens"].to_pylist() for batch in Shard(file).batches()]
    assert sum(map(len, batches)) == 700 and max(map(sum, batches)) <= 100
    expected = [*word_tokenizer.encode("number 600").ids, 2]
    assert (
        doc["doc_id"] == 600 and np.frombuffer(doc["ids"], "<u4").tolist() == expected
    )
    assert (
        np.fromfile(path, "<u2", doc["n_tokens"], offset=2 * doc["start"]).tolist()
        == expected
    )
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(path.read_bytes()[:-5]))


def test_runs_are_balanced_with_skewed_ids_and_hot_key(spark):
    docs = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, null, id * id * id) AS doc_id", "string(id) AS text"
    )
    rows = partition_into_ordered_runs(docs, 100).collect()
    assert len(rows) == 3_000 and max(Counter(row.run for row in rows).values()) < 140
    runs = [
        row.run
        for row in sorted(
            (row for row in rows if row.doc_id), key=lambda row: row.doc_id
        )
    ]
    assert runs == [pos // 100 for pos in range(2_000)]


def test_run_size_grows_to_respect_max_runs(corpus, monkeypatch):
    monkeypatch.setattr(corpus_module, "MAX_RUNS", 4)
    assert count_row_occurrences(
        partition_into_ordered_runs(corpus(*"abcdefghij"), 1), "run"
    ) == {(0,): 3, (1,): 3, (2,): 3, (3,): 1}
