"""Pack documents, in order, into training sequences with little padding and cuts at natural boundaries.

Documents are concatenated. A sequence may end at a document boundary at no cost, at a sentence boundary for a small
penalty, or inside a very long sentence for a larger one. Dynamic programming finds the cuts that minimize padding plus
penalties. The optimal start of a sequence is a sliding-window minimum, so a monotonic queue gives linear time.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import decoders

from chartprep.llm.batches import array_from_offsets, map_batches, slices_by_run
from chartprep.llm.corpus import partition_into_ordered_runs
from chartprep.llm.tokenizing import encoder

_NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES = pa.schema([*[(name, pa.int64()) for name in _NUMBERS], ("ids", pa.binary())])
_SENTENCE_END_TOKEN = re.compile(r"""(?:[.!?…。！？]["')\]”’»]*|\n)(?:</w>)?\Z""")


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    Sentences longer than ``long_sentence`` tokens may be cut every ``forced_stride`` tokens. Cuts are optimal within
    each run of ``run_docs`` documents. Runs are packed in parallel, so the last sequence of each may be partly empty.
    A run is processed in chunks of ``stretch_tokens`` tokens, which bounds memory without affecting the cuts.
    """

    length: int = 2048
    sentence_penalty: int = 24
    forced_penalty: int = 96
    long_sentence: int = 128
    forced_stride: int = 16
    stretch_tokens: int = 2**20
    run_docs: int = 1024

    def __post_init__(self):
        if min(self.length, self.forced_stride, self.stretch_tokens) < 1:
            raise ValueError("the length, the stride and the stretch must be positive")
        if min(self.sentence_penalty, self.forced_penalty) < 0:
            raise ValueError("a penalty cannot be negative")


class CutSearch:
    """Streaming search for optimal cuts. Candidate positions must arrive in order, at most ``length`` apart.

    The cost of a position is the number of token slots before it plus the accumulated penalties. The number of tokens
    before it is fixed, so minimizing the cost minimizes padding plus penalties.
    """

    def __init__(self, length: int):
        self._length, self._settled = length, 0
        self._starts = deque([(0, 0)])
        self._came_from = {}

    def extend(self, positions: Iterable[int], penalties: Iterable[int]) -> None:
        starts = self._starts
        backpointers = self._came_from
        length = self._length
        for pos, penalty in zip(positions, penalties, strict=True):
            while starts[0][1] < pos - length:
                starts.popleft()
            cost, backpointers[pos] = starts[0]
            cost += length + penalty
            while starts[-1][0] >= cost:
                starts.pop()
            starts.append((cost, pos))

    def settle(self, is_end: bool = False) -> list[int]:
        """Return the last finalized cut (initially 0), followed by any new cuts that future positions cannot change.

        Every optimal path backtracks through one of the queued starts, so the cuts common to all of them are final.
        """
        frontier = {self._starts[-1][1]} if is_end else {pos for _, pos in self._starts}
        while len(frontier) > 1:
            latest = max(frontier)
            frontier = frontier - {latest} | {self._came_from[latest]}
        cuts = list(frontier)
        while cuts[-1] != self._settled:
            cuts.append(self._came_from[cuts[-1]])
        self._settled = cuts[0]
        self._came_from = {
            pos: start for pos, start in self._came_from.items() if pos > self._settled
        }
        return cuts[::-1]


@lru_cache(maxsize=1)
def _sentence_ends(tokenizer_path: str, end_id: int) -> np.ndarray:
    """Build a boolean lookup table, indexed by token id, that marks sentence-ending tokens."""
    decoder = decoders.ByteLevel()
    vocabulary = encoder(tokenizer_path).tokenizer.get_vocab(with_added_tokens=False)
    table = np.zeros(max(encoder(tokenizer_path).largest_id, end_id) + 1, bool)
    table[
        [
            id_
            for token, id_ in vocabulary.items()
            if _SENTENCE_END_TOKEN.search(decoder.decode([token]))
        ]
    ] = True
    return table


def allowed_cuts(
    ends_sentence: np.ndarray, doc_ends: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offsets at which a sequence may end, and their penalties."""
    penalties = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalties[1:][ends_sentence] = rules.sentence_penalty
    penalties[doc_ends - 1] = (
        -1
    )  # Keep the end-of-document token with the last sentence.
    penalties[0] = penalties[doc_ends] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(rules.forced_stride, rules.length)
    for index in np.flatnonzero(
        np.diff(boundaries) > min(rules.long_sentence, rules.length)
    ):
        penalties[boundaries[index] + stride : boundaries[index + 1] : stride] = (
            rules.forced_penalty
        )
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]


class _RunPacker:
    """Packs a single run, buffering only the documents and token ids after the last finalized cut."""

    def __init__(self, run: int, sentence_ends: np.ndarray, rules: PackingRules):
        self._sentence_ends = sentence_ends
        self._rules = rules
        self._search = CutSearch(rules.length)
        self._next_sequence = run << 32
        self._ids = np.zeros(0, "<u4")
        self._doc_ids = pa.array([], pa.int64())
        self._doc_edges = np.zeros(1, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Append documents and yield the pieces of any newly finalized sequences."""
        positions, penalties = allowed_cuts(
            self._sentence_ends[token_ids], offsets[1:], self._rules
        )
        positions += self._doc_edges[-1]
        self._ids, self._doc_ids = np.concatenate(
            [self._ids, token_ids]
        ), pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_edges = np.append(self._doc_edges, self._doc_edges[-1] + offsets[1:])
        splits = np.flatnonzero(np.diff(positions // self._rules.stretch_tokens)) + 1
        for chunk_positions, chunk_penalties in zip(
            np.split(positions, splits), np.split(penalties, splits), strict=True
        ):
            self._search.extend(chunk_positions.tolist(), chunk_penalties.tolist())
            yield self._pieces(np.array(self._search.settle()))

    def finish(self) -> pa.RecordBatch:
        """Finalize the remaining sequences and return their pieces."""
        return self._pieces(np.array(self._search.settle(is_end=True)))

    def _pieces(self, cuts: np.ndarray) -> pa.RecordBatch:
        n_finished = np.searchsorted(self._doc_edges, cuts[-1], "right") - 1
        offsets = np.union1d(self._doc_edges[1 : n_finished + 1], cuts)
        doc_idx, seq_idx = (
            np.searchsorted(bounds, offsets[:-1], "right") - 1
            for bounds in (self._doc_edges, cuts)
        )
        columns = {
            "doc_id": self._doc_ids.take(doc_idx),
            "start": offsets[:-1] - self._doc_edges[doc_idx],
            "length": np.diff(offsets),
            "doc_tokens": np.diff(self._doc_edges)[doc_idx],
            "sequence_id": self._next_sequence + seq_idx,
            "offset": offsets[:-1] - cuts[seq_idx],
            "ids": array_from_offsets(
                self._ids[: cuts[-1] - cuts[0]], offsets - cuts[0], pa.binary()
            ),
        }
        self._ids, self._next_sequence = (
            self._ids[cuts[-1] - cuts[0] :],
            self._next_sequence + len(cuts) - 1,
        )
        self._doc_ids, self._doc_edges = (
            self._doc_ids[n_finished:],
            self._doc_edges[n_finished:],
        )
        return pa.record_batch(columns, schema=_PIECES)


def _pack_runs(
    tokenizer_path: str, end_id: int, rules: PackingRules, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for run, slices in slices_by_run(batches):
        packer = _RunPacker(run, _sentence_ends(tokenizer_path, end_id), rules)
        for batch in slices:
            yield from packer.add(
                batch["doc_id"],
                *encoder(tokenizer_path).documents(batch["text"], end_id)
            )
        yield packer.finish()
        # Arrow would otherwise retain about 100 MB of stale buffers left over from growing the encoder's cache.
        pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, rules: PackingRules | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the documents into pieces at sequence boundaries.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id``
    and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32. Sequence ids increase with
    ``doc_id``; their upper 32 bits hold the run number, so runs can be packed independently. Text is shuffled once, and
    the result is deterministic.

    Every row is packed. Null ids sort last, and duplicate ids are ordered by text within a run. A null or empty text is
    encoded as just ``end_id``, and a long text spans as many sequences as needed. Ties between cuts go to the later
    one. Other columns are ignored, and empty input produces empty output.
    """
    rules = rules or PackingRules()
    runs = partition_into_ordered_runs(docs, rules.run_docs)
    return map_batches(
        runs, partial(_pack_runs, tokenizer_path, end_id, rules), _PIECES
    )


def padded_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Assemble sequences with ``sequence_id``, ``n_tokens``, piece start ``offsets`` and ``ids`` padded to ``length``.

    A sequence whose token count is a power of two is left unpadded, for trainers that batch by length. ``pieces`` must
    come from ``pack_documents``, which guarantees that pieces never overlap and that empty texts have an end token.
    Null document ids have no effect, other columns are ignored, and empty input produces empty output.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    padded = F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )
