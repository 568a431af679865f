"""Encode texts exactly as the ``tokenizers`` library does, calling it only for words that are not cached."""

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chartprep.llm.batches import to_python_strings
from chartprep.llm.segments import SegmentCache

# The library is much faster on one text than on many short ones, so join words with a rare single-token separator.
_SEPARATOR = " ^"
_WORDS_PER_CALL = 128
# The library uses on the order of 100 bytes of memory per character, so encode long segments in overlapping chunks.
_PART_CHARS = 2**16
_OVERLAP_CHARS = 2**11
_CUTS_TRIED = 256
_PROBE = "".join(
    chain.from_iterable(
        product(["the", "A", "é", "7", ".", ",", "'s", " ", "\n"], repeat=3)
    )
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``). The path must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Defaults to one thread, since Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_in_parts(
    tokenizer: Tokenizer, text: str
) -> Iterator[tuple[slice, list[int]]]:
    """Encode a text in overlapping chunks, yielding each chunk's slice and its token ids up to the start of the next.

    The concatenated ids equal the encoding of the full text. Truncation changes only the last few tokens, so each
    chunk starts well before the previous one ends, at a split point where re-encoding gives the same ids. If no such
    point is found, the current chunk is extended.
    """

    def encode_range(start: int, stop: int) -> list[int]:
        return tokenizer.encode_batch_fast(
            [text[start:stop]], add_special_tokens=False
        )[0].ids

    start, stop = 0, _PART_CHARS
    while stop < len(text):
        ids = encode_range(start, stop)
        for split_pos in range(
            stop - _OVERLAP_CHARS, max(stop - _OVERLAP_CHARS - _CUTS_TRIED, start), -1
        ):
            overlap_ids = encode_range(split_pos, stop)
            if ids[
                len(ids) - len(overlap_ids) :
            ] == overlap_ids and not unicodedata.combining(text[split_pos]):
                yield slice(start, stop), ids[: len(ids) - len(overlap_ids)]
                start, stop = split_pos, split_pos + _PART_CHARS
                break
        else:
            stop += stop - start
    yield slice(start, len(text)), encode_range(start, len(text))


class Encoder:
    """Encodes arrays of texts. No special tokens are added, but any that appear in a text are encoded as such.

    Falls back to slower full-text encoding if the tokenizer produces tokens that cross word boundaries.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._separator_ids = self._ids([_SEPARATOR])[0]
        self._encode = SegmentCache(self._segment_ids, self._long_segment_ids, "<u4")
        if self._encode(pa.array([_PROBE]))[0].tolist() != self._ids([_PROBE])[0]:
            self._encode = self._whole_ids

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids with ``end_id`` after each text, and the start offsets plus the final end."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _segment_ids(self, segments: list[str]) -> list[bytes]:
        ids_by_segment = {}
        joinable = [
            segment
            for segment in segments
            if segment[0] in " \n" and not segment[-1].isspace()
        ]
        for words in batched(
            joinable if len(self._separator_ids) == 1 else (), _WORDS_PER_CALL
        ):
            ids = np.array(self._ids([_SEPARATOR.join(words)])[0], "<u4")
            boundaries, data = [
                -1,
                *np.flatnonzero(ids == self._separator_ids[0]).tolist(),
                len(ids),
            ], ids.tobytes()
            if len(boundaries) == len(words) + 1:
                encoded_words = [
                    data[4 * left + 4 : 4 * right]
                    for left, right in pairwise(boundaries)
                ]
                ids_by_segment.update(zip(words, encoded_words, strict=True))
        remaining = [segment for segment in segments if segment not in ids_by_segment]
        ids_by_segment.update(
            zip(
                remaining,
                [np.array(ids, "<u4").tobytes() for ids in self._ids(remaining)],
                strict=True,
            )
        )
        return [ids_by_segment[segment] for segment in segments]

    def _long_segment_ids(self, segment: str) -> Iterator[bytes]:
        return (
            np.array(ids, "<u4").tobytes()
            for _, ids in encode_in_parts(self.tokenizer, segment)
        )

    def _whole_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(to_python_strings(texts))
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum(
            [0, *map(len, ids)]
        )


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the worker's cached encoder for a tokenizer, so its segment cache is reused across tasks."""
    return Encoder(path)
