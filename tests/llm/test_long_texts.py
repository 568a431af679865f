"""Tests for Python worker peak memory on a single very large text. Cases run concurrently in separate processes."""

import base64
import multiprocessing
import random
import re
import zlib
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from chartprep.llm import packing, periodic_runs, queries, token_counts
from chartprep.llm.tokenizing import encoder, tokenizer_file

BYTE_FILE, WORD_FILE = map(
    tokenizer_file, (queries.COUNTING_VOCABULARY, queries.TRAINING_VOCABULARY)
)
# No token spans a digit-to-letter boundary, so repeating this block repeats its token IDs.
BASE64_BLOB = f"A{base64.b64encode(random.Random(0).randbytes(75_000)).decode()}7"

pytestmark = pytest.mark.skipif(
    not Path("/proc/self/status").exists(), reason="peak memory is read from /proc"
)


def encode(texts):
    return zlib.crc32(encoder(WORD_FILE).documents(texts, 1)[0])


def pack(texts):
    checksum = 0
    batch = pa.record_batch({"run": [0], "doc_id": [0], "text": texts})
    for packed_batch in packing._pack_runs(
        WORD_FILE, 1, packing.PackingRules(), iter([batch])
    ):
        checksum = zlib.crc32(b"".join(packed_batch["ids"].to_pylist()), checksum)
    return checksum


def count(texts):
    return int(
        np.frombuffer(
            token_counts._compute_prefix_steps(BYTE_FILE, texts)[0].as_buffer(), np.int8
        ).sum()
    )


def runs(texts):
    return periodic_runs._scan(periodic_runs.RunRules(), texts)[0]["runs"].as_py()


def with_peak_megabytes(work, blocks, block=BASE64_BLOB):
    result = work(pa.array([block * blocks]))
    return (
        result,
        int(re.search(r"VmHWM:\s*(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024,
    )


def test_tokenizing_20mb_of_base64_matches_reference_and_peaks_under_500mb(
    byte_tokenizer, word_tokenizer
):
    with ProcessPoolExecutor(
        3, multiprocessing.get_context("spawn"), max_tasks_per_child=1
    ) as pool:
        results, peaks_mb = zip(
            *pool.map(with_peak_megabytes, [encode, pack, count], [200] * 3),
            strict=True,
        )
    token_ids = np.array(
        word_tokenizer.encode(BASE64_BLOB, add_special_tokens=False).ids, "<u4"
    )
    checksum = zlib.crc32(np.append(np.tile(token_ids, 200), np.uint32(1)))
    assert results == (
        checksum,
        checksum,
        200 * len(byte_tokenizer.encode(BASE64_BLOB)),
    )
    assert max(peaks_mb) < 500, peaks_mb


def test_detecting_ten_million_word_run_peaks_under_750mb():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        detected_runs, peak_mb = pool.submit(
            with_peak_megabytes, runs, 10**7, "x "
        ).result()
    assert (
        detected_runs == [{"start": 0, "length": 10**7, "period": 1}] and peak_mb < 750
    ), peak_mb
