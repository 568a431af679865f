"""Compute token counts for every prefix of a text, so budget checks and truncation need no re-encoding.

Truncating a text changes its last tokens, so a prefix's count cannot be derived from the full text's tokens, and it
may even decrease as the prefix grows. Counts are computed by dynamic programming instead. A token sequence is the
byte-pair encoding of its text if and only if every adjacent pair is the encoding of its own text (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). So exactly one token ending at ``i`` is compatible with the last token of
the preceding prefix, and ``count[i] = count[i - len(token)] + 1``.

The prefix table is delta-encoded as ``steps``: one signed byte per code point, holding the change in token count.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from chartprep.llm.batches import arrow_function, array_from_offsets, map_texts
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text
from chartprep.llm.segments import SegmentCache
from chartprep.llm.tokenizing import encode_in_parts, load_tokenizer

_FIT = pa.struct(
    [("n_tokens", pa.int64()), ("fit_chars", pa.int64()), ("fit_tokens", pa.int64())]
)
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def _load_byte_level_bpe(path: str) -> Tokenizer:
    tokenizer = load_tokenizer(path)
    splitter = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if not (
        is_byte_level
        and isinstance(tokenizer.model, models.BPE)
        and tokenizer.normalizer is None
    ):
        raise ValueError(
            f"prefix counts need a byte-level BPE tokenizer without a normalizer, unlike {path}"
        )
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[\s.,]", token.content)
        ):
            raise ValueError(
                f"prefix counts cannot follow the added token {token.content!r} across words"
            )
    return tokenizer


class _PrefixCounter:
    """Computes prefix token counts one segment at a time."""

    def __init__(self, path: str):
        self._tokenizer = _load_byte_level_bpe(path)
        self._model, self._splitter = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        self._vocabulary = {
            token: token for token in self._tokenizer.get_vocab(with_added_tokens=False)
        }
        added_patterns = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(added_patterns) or "(?!)")
        self._fits = lru_cache(maxsize=2**17)(self._stay_apart)
        self._word = ""
        self._last_tokens = [""]
        self._counts = [0]

    def steps(self, segments: list[str]) -> list[bytes]:
        """Return each segment's count deltas. Sorting lets consecutive words reuse counts for their common prefix."""
        tables = {}
        for segment in sorted(segments):
            counts = self._segment_counts(segment)
            tables[segment] = array("b", map(sub, counts[1:], counts)).tobytes()
        return [tables[segment] for segment in segments]

    def long_steps(self, segment: str) -> Iterator[bytes]:
        """Yield a long segment's count deltas in chunks. Where chunks overlap, the earlier one takes precedence."""
        offset = 0
        for chunk, _ in encode_in_parts(self._tokenizer, segment):
            yield self.steps([segment[chunk]])[0][offset - chunk.start :]
            offset = chunk.stop

    def _stay_apart(self, left: str, right: str) -> bool:
        return [token.value for token in self._model.tokenize(left + right)] == (
            [left, right] if left else [right]
        )

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix of a byte-level word (one character per byte)."""
        last_tokens = self._last_tokens
        counts = self._counts
        vocabulary = self._vocabulary
        is_valid_pair = self._fits
        common_prefix_len = 0
        for char, previous_char in zip(word, self._word, strict=False):
            if char != previous_char:
                break
            common_prefix_len += 1
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        for end in range(common_prefix_len + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = vocabulary.get(word[start:end])
                if token and is_valid_pair(last_tokens[start], token):
                    break
            else:
                raise ValueError("the vocabulary lacks a token for some byte")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        self._word = word
        return counts

    def _plain_counts(self, text: str, initial_count: int) -> list[int]:
        """Return prefix counts for text without special tokens, starting at ``initial_count`` for the empty prefix."""
        counts, base, previous_start, previous_base = (
            [initial_count],
            initial_count,
            0,
            initial_count,
        )
        for word, (start, end) in self._splitter.pre_tokenize_str(text):
            word_counts = self._word_counts(word)
            next_base = base + word_counts[-1]
            if len(word) == end - start:
                counts += [base + count for count in word_counts[1:]]
            else:
                counts += [
                    base + word_counts[size]
                    for size in accumulate(
                        len(char.encode()) for char in text[start:end]
                    )
                ]
            # Prefixes ending in whitespace or a partial contraction pre-tokenize differently from the full text.
            if start and text[start - 1 : start + 1].isspace():
                counts[start + 1] = previous_base + self._total(
                    text[previous_start : start + 1]
                )
            elif word in _LONG_CONTRACTIONS:
                counts[start + 2] = base + self._total(word[:2])
            previous_start, previous_base, base = start, base, next_base
        return counts

    def _total(self, text: str) -> int:
        return sum(
            self._word_counts(word)[-1]
            for word, _ in self._splitter.pre_tokenize_str(text)
        )

    def _segment_counts(self, segment: str) -> list[int]:
        """Return prefix counts for a segment, treating incomplete special tokens as ordinary text."""
        counts, offset = [0], 0
        for match in self._special.finditer(segment):
            counts[-1:] = self._plain_counts(
                segment[offset : match.end() - 1], counts[-1]
            )
            counts.append(counts[match.start()] + 1)
            offset = match.end()
        counts[-1:] = self._plain_counts(segment[offset:], counts[-1])
        return counts


@lru_cache(maxsize=1)
def _get_segment_cache(path: str) -> SegmentCache:
    counter = _PrefixCounter(path)
    return SegmentCache(counter.steps, counter.long_steps, "i1")


def _compute_prefix_steps(path: str, texts: pa.Array) -> pa.Array:
    return array_from_offsets(*_get_segment_cache(path)(texts), pa.binary())


def prefix_steps(text: Column, tokenizer_path: str) -> Column:
    """Return the prefix table of a non-null text. Store it to query counts later without the text or tokenizer."""
    _load_byte_level_bpe(tokenizer_path)
    return map_texts(partial(_compute_prefix_steps, tokenizer_path), pa.binary(), text)


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points encoded alone, or null if either input is null."""

    def lookup_counts(tables: pa.Array, lengths: pa.Array) -> pa.Array:
        counts = [
            (
                None
                if table is None or length is None
                else np.frombuffer(table, np.int8)[: max(length, 0)].sum()
            )
            for table, length in zip(
                tables.to_pylist(), lengths.to_pylist(), strict=True
            )
        ]
        return pa.array(counts, pa.int64())

    return arrow_function(lookup_counts, pa.int64())(steps, n_chars)


def fit_to_budget(steps: Column, budget: int) -> Column:
    """Return the total ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix within budget."""
    if budget < 0:
        raise ValueError("a token budget cannot be negative")

    def find_cutoff(table: bytes | None) -> tuple[int, int, int]:
        counts = np.frombuffer(b"\0" + (table or b""), np.int8).cumsum(dtype=np.int32)
        length = np.flatnonzero(counts <= budget)[-1]
        return counts[-1], length, counts[length]

    def find_cutoffs(tables: pa.Array) -> pa.Array:
        return pa.array([find_cutoff(table.as_py()) for table in tables], _FIT)

    return arrow_function(find_cutoffs, _FIT)(steps)


def prefix_tables(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``steps`` for each row. Null text produces an empty prefix table."""
    return alias_passthrough_columns(docs, "doc_id", "text").select(
        "doc_id", prefix_steps(sanitize_text(), tokenizer_path).alias("steps")
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and the cutoff (``fit_chars``, ``fit_tokens``).

    Produces one row per input row, including null ids and duplicates. Null and empty texts count as 0, long texts are
    counted in full, other columns are ignored, and empty input gives empty output. Requires no shuffle.
    """
    counts_df = alias_passthrough_columns(docs, "doc_id", "text").select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        fit_to_budget(prefix_steps(sanitize_text(), tokenizer_path), limit).alias(
            "fit"
        ),
    )
    over_limit = (F.col("fit.n_tokens") > limit).alias("over_limit")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "fit.n_tokens",
        over_limit,
        "fit.fit_chars",
        "fit.fit_tokens",
    )


def truncate(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens. Null text stays null."""
    length = fit_to_budget(prefix_steps(sanitize_text(), tokenizer_path), budget)[
        "fit_chars"
    ].cast("int")
    return (
        alias_passthrough_columns(docs, "text")
        .withColumn("text", F.left("text", length))
        .toDF(*docs.columns)
    )
