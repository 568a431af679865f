"""Cache expensive computations so they run once per distinct word instead of once per occurrence.

A segment is either a word with its leading whitespace, or the full stop or comma after a word. Tokens never cross
segment boundaries, so the results for a text's segments can simply be concatenated.
"""

import string
from collections.abc import Callable, Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartprep.llm.batches import array_from_offsets, to_python_strings, utf8_bytes

_CACHE_BYTES = 56 * 2**20
_LONG_BYTES, _BYTES_PER_CALL = 2**12, 2**18

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which a segment may end."""
    table = np.zeros((256, 256), bool)
    table[ord("!") :, list(string.whitespace.encode())] = True
    table[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    return table


_IS_BOUNDARY = _build_boundary_table()


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of segments and the offsets that delimit each text in it, including the final end offset."""
    data, text_offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(data[1:] <= ord(".")) + 1
    candidates = candidates[_IS_BOUNDARY[data[candidates - 1], data[candidates]]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = True
    multibyte_ends = candidates[data[candidates - 1] >= 0x80]
    is_boundary[multibyte_ends] = ~np.isin(
        data[multibyte_ends - 2].astype(int) << 8 | data[multibyte_ends - 1],
        _WIDE_SPACE_ENDS,
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return array_from_offsets(data, segment_offsets, pa.string()), np.searchsorted(
        segment_offsets, text_offsets
    )


class SegmentCache:
    """Encode texts as numeric arrays, given a ``compute`` function that returns packed bytes for each segment.

    Results are cached in size-bounded Arrow arrays. When the cache is full, the least frequently used half is evicted.
    Long segments, such as base64 blobs, bypass the cache and are encoded in chunks by ``compute_long``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        compute_long: Callable[[str], Iterable[bytes]],
        dtype: str,
    ):
        self._compute = compute
        self._compute_long = compute_long
        self._dtype = np.dtype(dtype)
        self._known = pa.record_batch(
            {"segment": pa.array([], pa.string()), "result": pa.array([], pa.binary())}
        )
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values and the offsets that delimit each text, including the final end offset."""
        segments, text_offsets = split_segments(texts)
        is_long = pc.binary_length(segments).to_numpy() > _LONG_BYTES
        if not is_long.any():
            packed, offsets = self._remembered(segments)
            return (
                np.frombuffer(packed, self._dtype),
                offsets[text_offsets] // self._dtype.itemsize,
            )

        packed_short, offsets = self._remembered(segments.filter(~is_long))
        long_indices = np.flatnonzero(is_long)
        packed = bytearray()
        cursor = 0
        inserted_bytes = [0]
        for index, insert_offset in zip(
            long_indices,
            offsets[long_indices - np.arange(len(long_indices))],
            strict=True,
        ):
            for chunk in chain(
                [packed_short[cursor:insert_offset]],
                self._compute_long(segments[index].as_py()),
            ):
                packed += chunk
            cursor = insert_offset
            inserted_bytes.append(len(packed) - cursor)
        packed += packed_short[cursor:]
        n_long_before = np.searchsorted(long_indices, text_offsets)
        starts = offsets[text_offsets - n_long_before] + np.take(
            inserted_bytes, n_long_before
        )
        return np.frombuffer(packed, self._dtype), starts // self._dtype.itemsize

    def _remembered(self, segments: pa.Array) -> tuple[memoryview, np.ndarray]:
        """Encode segments through the cache, returning the packed values and the byte offsets that delimit them."""
        encoded = segments.dictionary_encode()
        packed = (
            self._look_up(encoded.dictionary)
            .cast(pa.large_binary())
            .take(encoded.indices)
        )
        offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1)
        return memoryview(packed.buffers()[2] or b"")[: offsets[-1]], offsets

    def _computed(self, segments: pa.Array) -> list[bytes]:
        """Compute results for uncached segments in small batches to limit memory use."""
        batch_ids = np.cumsum(pc.binary_length(segments).to_numpy()) // _BYTES_PER_CALL
        bounds = pairwise([0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(segments)])
        return [
            result
            for start, stop in bounds
            for result in self._compute(to_python_strings(segments[start:stop]))
        ]

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._known["segment"], distinct_segments)
        hits = pc.indices_nonzero(input_indices.is_valid()).to_numpy()
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = hits
        self._uses[hits] += 1
        if len(misses := distinct_segments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
            new_entries = pa.record_batch(
                [misses, self._computed(misses)], self._known.schema
            )
            self._known, self._uses = pa.concat_batches(
                [self._known, new_entries]
            ), np.pad(self._uses, (0, len(misses)))
        results = self._known["result"].take(cache_indices)
        while self._known.nbytes > _CACHE_BYTES:
            retained_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._known, self._uses = (
                self._known.take(retained_indices),
                self._uses[retained_indices] // 2,
            )
        return results
