"""Detect and collapse consecutively repeated word sequences.

A run is a maximal periodic span of words that covers at least ``min_repeats`` repetitions of its smallest period and at
least ``min_words`` words. Every word in a run occurs at least ``min_repeats`` times in it, so a word that is rarer in a
segment cannot belong to a run, and the segment can be split there. The resulting parts are shorter, which makes more
words rare, so splitting repeats until it converges. This eliminates almost all ordinary prose. Segments that shrink by
only a few words per iteration, such as lists of overlapping n-grams, are split from the ends inwards instead of being
recounted each time.

The remaining segments are compared with themselves at every lag. A run has enough consecutive matches to cover one of a
few evenly spaced probes, and each probe is tested in constant time with a rolling hash. Words are compared individually
only around matching probes, so the result is exact and a segment of n words takes O(n log n) time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.llm.batches import array_from_offsets, map_texts, utf8_bytes
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text

# Segments that have not converged after this many iterations are split from the ends. This only affects performance.
_ROUNDS_PER_PEEL = 48
_HASH_BASE = 0x9E3779B97F4A7C15
_RUN = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class RunRules:
    """Minimum length of a run, in repetitions and in words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must repeat at least three times")

    def least_length(self, period: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


class WordRanges(NamedTuple):
    """Half-open ``[start, stop)`` ranges of word positions."""

    starts: np.ndarray
    stops: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each range once flattened, followed by the total length."""
        return np.cumulative_sum(self.lengths, include_initial=True)

    def places(self) -> np.ndarray:
        """Return the original position of every element in the flattened ranges."""
        positions = np.repeat(
            (self.starts - self.bounds[:-1]).astype(np.int32), self.lengths
        )
        positions += np.arange(len(positions), dtype=np.int32)
        return positions

    def opens(self) -> np.ndarray:
        """Return a mask over the flattened ranges that marks the first element of each."""
        is_start = np.zeros(self.bounds[-1] + 1, bool)
        is_start[self.bounds] = True
        return is_start[:-1]

    def locate(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flattened indices to their range indices and original positions."""
        range_idx = np.searchsorted(self.bounds, flat_indices, "right") - 1
        return range_idx, flat_indices + (self.starts - self.bounds[:-1])[range_idx]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each count n into n elements, returning the count's index and an offset from 0 to n - 1 for each."""
    index = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return (
        index,
        np.arange(len(index), dtype=np.int32)
        - (np.cumsum(counts) - counts).astype(np.int32)[index],
    )


def _mask_to_ranges(mask: np.ndarray, is_start: np.ndarray) -> WordRanges:
    """Return the maximal ranges of true values in ``mask``, splitting wherever ``is_start`` is set."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1] & ~is_start[1:]
    return WordRanges(
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def _split_at_rare_words(
    words: np.ndarray, segments: WordRanges, rules: RunRules
) -> tuple[WordRanges, np.ndarray]:
    """Split segments at rare words. Return the parts long enough for a run, and a mask of those left unchanged."""
    word_keys = np.repeat(
        np.arange(len(segments.starts), dtype=np.int64) << 32, segments.lengths
    )
    word_keys |= words[segments.places()]
    word_keys = pd.factorize(word_keys)[0]
    flat_starts, flat_stops = _mask_to_ranges(
        (np.bincount(word_keys) >= rules.min_repeats)[word_keys], segments.opens()
    )
    flat_starts, lengths = (
        arr[flat_stops - flat_starts >= rules.least_length(1)]
        for arr in (flat_starts, flat_stops - flat_starts)
    )
    segment_idx, starts = segments.locate(flat_starts)
    return (
        WordRanges(starts, starts + lengths),
        lengths == segments.lengths[segment_idx],
    )


def _split_from_ends(
    words: np.ndarray, start: int, stop: int, rules: RunRules
) -> Iterator[tuple[int, int]]:
    """Repeatedly split a segment at the rare word nearest either end, yielding the removed parts and the remainder.

    Word counts for the remainder are updated incrementally, so the cost of a split is proportional to the removed
    part, which is at most half of the segment.
    """
    word_ids = pd.factorize(words[start:stop])[0]
    counts = memoryview(np.bincount(word_ids))
    word_ids = memoryview(word_ids)
    low = 0
    high = len(word_ids)
    offset = 0
    min_length = int(rules.least_length(1))
    while 2 * offset < high - low:
        left, right = low + offset, high - 1 - offset
        if counts[word_ids[left]] < rules.min_repeats:
            part_start = low
            removed = word_ids[low : left + 1]
            low = left + 1
        elif counts[word_ids[right]] < rules.min_repeats:
            part_start = right + 1
            removed = word_ids[right:high]
            high = right
        else:
            offset += 1
            continue
        for word_id in removed:
            counts[word_id] -= 1
        if offset >= min_length:
            yield start + part_start, start + part_start + offset
        offset = 0
    if high - low >= min_length:
        yield start + low, start + high


def stable_segments(
    words: np.ndarray, segments: WordRanges, rules: RunRules
) -> WordRanges:
    """Split segments until none contains a rare word. Every run lies within one of the resulting segments."""
    stable = []
    for iteration in count(1):
        parts, is_stable = _split_at_rare_words(words, segments, rules)
        intervals = np.column_stack(parts)
        stable.append(intervals[is_stable])
        pending = intervals[~is_stable]
        if iteration % _ROUNDS_PER_PEEL == 0:
            pending = np.array(
                [
                    part
                    for span in pending.tolist()
                    for part in _split_from_ends(words, *span, rules)
                ]
            )
        if not len(pending):
            return WordRanges(*np.concatenate(stable).T)
        segments = WordRanges(*pending.T)


class _LagScan:
    """Finds runs in concatenated segments, scanning from short periods to long ones."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, rules: RunRules):
        self._words = words
        self._bounds = bounds.astype(np.int32)
        self._rules = rules
        self._powers = np.full(len(words) + 1, _HASH_BASE, np.uint64)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        self._powers[0], self._sums[1:] = 1, words
        self._sums[1:] *= np.cumprod(self._powers, out=self._powers)[:-1]
        np.cumsum(self._sums, out=self._sums)
        # For each position, the maximum stop among the runs found so far that start at or before it.
        self._reach = np.zeros(len(words) + 1, np.int32)

    def runs(self) -> Iterator[np.ndarray]:
        """Yield arrays of run starts, stops and periods.

        A periodic span also matches at every multiple of its period, but those matches fall within a run already found.
        No lag from n to 2n - 1 is a multiple of another, so these lags are scanned as one batch.
        """
        lengths = np.diff(self._bounds)
        max_lags = np.where(
            lengths >= self._rules.min_words, lengths // self._rules.min_repeats, 0
        )
        for min_lag in (
            1 << power for power in range(int(max_lags.max(initial=0)).bit_length())
        ):
            segment, lag_offsets = _expand_counts(
                np.clip(max_lags - min_lag + 1, 0, min_lag)
            )
            starts, stops, periods = new_runs = self._compare(
                *self._probe(segment, min_lag + lag_offsets)
            )
            np.maximum.at(self._reach, starts, stops.astype(np.int32))
            np.maximum.accumulate(self._reach, out=self._reach)
            yield new_runs

    def _probe(
        self, segment: np.ndarray, lags: np.ndarray
    ) -> tuple[WordRanges, np.ndarray]:
        """Return candidate ranges and their lags. A new run can only match itself within these ranges."""
        widths = (self._rules.least_length(lags) - lags + 1) // 2
        low = self._bounds[segment]
        high = self._bounds[segment + 1] - lags
        lag_idx, probe_idx = _expand_counts((high - low) // widths)
        lag = lags[lag_idx]
        start = low[lag_idx] + probe_idx * widths[lag_idx]
        stop, sums = start + widths[lag_idx], self._sums
        matches = (sums[stop] - sums[start]) * self._powers[lag] == sums[
            stop + lag
        ] - sums[start + lag]
        match_starts, match_stops = _mask_to_ranges(
            matches & (self._reach[start] < stop + lag), probe_idx == 0
        )
        idx = lag_idx[match_starts]
        candidates = np.maximum(
            start[match_starts] - widths[idx], low[idx]
        ), np.minimum(stop[match_stops - 1] + widths[idx], high[idx])
        return WordRanges(*candidates), lags[idx]

    def _compare(self, ranges: WordRanges, lags: np.ndarray) -> np.ndarray:
        positions = ranges.places()
        unshifted_words = self._words[positions]
        positions += np.repeat(lags.astype(np.int32), ranges.lengths)
        flat_starts, flat_stops = _mask_to_ranges(
            unshifted_words == self._words[positions], ranges.opens()
        )
        range_idx, starts = ranges.locate(flat_starts)
        periods = lags[range_idx]
        stops = starts + (flat_stops - flat_starts) + periods
        is_new_run = (stops - starts >= self._rules.least_length(periods)) & (
            self._reach[starts] < stops
        )
        return np.array([starts, stops, periods], np.int64)[:, is_new_run]


def word_runs(words: np.ndarray, bounds: np.ndarray, rules: RunRules) -> np.ndarray:
    """Return the starts, stops and periods of all runs in the concatenated texts, sorted by start, then period."""
    segments = stable_segments(words, WordRanges(bounds[:-1], bounds[1:]), rules)
    scan = _LagScan(words[segments.places()], segments.bounds, rules)
    flat_starts, flat_stops, periods = np.concatenate(
        [np.empty((3, 0), np.int64), *scan.runs()], axis=1
    )
    _, starts = segments.locate(flat_starts)
    runs = np.array([starts, starts + (flat_stops - flat_starts), periods])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words of all texts, and the offsets of the text boundaries."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "").to_numpy(zero_copy_only=False)
    bounds = np.cumulative_sum(is_word, dtype=np.int32, include_initial=True)[
        tokens.offsets
    ]
    return tokens.flatten().dictionary_encode().filter(is_word), bounds


def _build_keep_mask(
    n_words: int, starts: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a mask of the words to keep, excluding those that fall in any run after its first period."""
    repeat_stops = np.zeros(n_words, np.int32)
    np.maximum.at(repeat_stops, starts + periods, stops.astype(np.int32))
    return np.maximum.accumulate(repeat_stops) <= np.arange(n_words, dtype=np.int32)


def _scan(rules: RunRules, texts: pa.Array) -> pa.Array:
    words, bounds = _words(texts)
    pa.default_memory_pool().release_unused()
    starts, stops, periods = word_runs(words.indices.to_numpy(), bounds, rules)

    relative_starts = starts - bounds[np.searchsorted(bounds, starts, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [relative_starts, stops - starts, periods], fields=list(_RUN)
    )
    keep_mask = _build_keep_mask(len(words), starts, stops, periods)
    output_bounds = np.cumulative_sum(keep_mask, dtype=np.int32, include_initial=True)[
        bounds
    ]
    columns = [
        np.diff(bounds).astype(np.int64),
        pa.ListArray.from_arrays(np.searchsorted(starts, bounds), runs),
        pc.binary_join(
            pa.ListArray.from_arrays(
                output_bounds, words.filter(keep_mask).dictionary_decode()
            ),
            " ",
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT))


def _remove_repeats(rules: RunRules, texts: pa.Array) -> pa.Array:
    """Remove repeated words from the texts, along with the whitespace preceding each one."""
    words, bounds = _words(texts)
    keep_mask = _build_keep_mask(
        len(words), *word_runs(words.indices.to_numpy(), bounds, rules)
    )
    repeat_starts, repeat_stops = _mask_to_ranges(
        ~keep_mask, WordRanges(bounds[:-1], bounds[1:]).opens()
    )
    data, offsets = utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_stops = _mask_to_ranges(
        in_word, WordRanges(offsets[:-1], offsets[1:]).opens()
    ).stops
    removed_ranges = WordRanges(
        word_stops[repeat_starts - 1], word_stops[repeat_stops - 1]
    )
    output_offsets = (
        offsets - removed_ranges.bounds[np.searchsorted(removed_ranges.starts, offsets)]
    )
    return array_from_offsets(
        np.delete(data, removed_ranges.places()), output_offsets, pa.string()
    )


def _found(rules: RunRules | None) -> Column:
    return map_texts(partial(_scan, rules or RunRules()), _RESULT, sanitize_text())


def find_runs(docs: DataFrame, rules: RunRules | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``. Runs may overlap or nest, and are sorted by start, then period. The collapsed text drops every word that
    falls in a run after its first period, and joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to an empty string; long texts are read in full, with no limit on the
    period. Each input row produces one output row, regardless of its id or duplicates. Other columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """
    return (
        alias_passthrough_columns(docs, "doc_id", "text")
        .select("doc_id", _found(rules).alias("found"))
        .select("doc_id", "found.*")
    )


def collapse_runs(
    docs: DataFrame, rules: RunRules | None = None, keep_layout: bool = False
) -> DataFrame:
    """Collapse the runs in each text, keeping all rows and columns. Texts without runs, including nulls, are unchanged.

    With ``keep_layout``, only the repeats are removed, so a single run does not strip a document's line breaks,
    paragraphs and indentation. See ``find_runs`` for the remaining edge cases.
    """
    if keep_layout:
        result = map_texts(
            partial(_remove_repeats, rules or RunRules()), pa.string(), sanitize_text()
        )
        text = F.when(F.col("found") != sanitize_text(), F.col("found")).otherwise(
            F.col("text")
        )
    else:
        result = _found(rules)
        text = F.expr("if(size(found.runs) > 0, found.collapsed, text)")
    return (
        alias_passthrough_columns(docs, "text")
        .withColumn("found", result)
        .withColumn("text", text)
        .drop("found")
        .toDF(*docs.columns)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (compared exactly), or null if there are none. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best.period > best["length"] * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
