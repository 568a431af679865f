"""Align a document's template windows with those of a benchmark item, and check that slot values are consistent.

Many items may share a phrase, and a document containing it must not be compared with all of them. Every passage has a
rarest window and is contained in the surrounding windows that are at least as frequent. Each item is therefore reduced
to one such ``Context`` per window. Items with the same text around a common phrase produce the same context, which is
compared only once, while the context of a rare window covers its entire item. This reduction never misses a passage.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise, takewhile
from typing import NamedTuple

from xxhash import xxh64_intdigest


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leaks.

    A passage must cover ``min_tokens`` tokens with matching windows, or all of a shorter item, and may contain gaps of
    up to ``max_gap`` tokens each. In a template, a slot counts as one token, and at least ``min_words`` tokens must be
    literal words, since any table contains names, numbers and units. Items shorter than ``min_item`` tokens are too
    generic and are skipped.

    ``min_consistency`` is the minimum ratio of distinct slot values (on the side with fewer) to distinct value pairs.
    Setting it below 1 tolerates numbers that are equal by coincidence.
    """

    window: int = 8
    min_tokens: int = 13
    min_item: int = 5
    max_gap: int = 8
    min_consistency: float = 0.8
    min_words: int = 2

    def __post_init__(self):
        if not (0 < self.window < 63 and self.min_item > 0 and self.min_words > 0):
            raise ValueError(
                "a window takes 1 to 62 tokens, an item at least one, and a template at least one word"
            )


class Window(NamedTuple):
    """An n-gram of template tokens. ``slot_mask`` is a bitmask of slot positions, and ``slots`` holds their values."""

    start: int
    hash: int
    slot_mask: int
    slots: Sequence[int]


class Context(NamedTuple):
    """A span of an item. ``anchors`` holds the hashes of its rarest windows. Identical contexts have the same id."""

    context: int
    width: int
    needed: int
    anchors: list[int]
    windows: list[Window]


# Aligned (document window, item window) pairs, ordered by position on both sides.
type Passage = list[tuple[Window, Window]]


def _count_covered_tokens(windows: Iterable[Window], width: int) -> int:
    starts = [window.start for window in windows]
    return width * bool(starts) + sum(
        min(curr - prev, width) for prev, curr in pairwise(starts)
    )


def _has_words(window: Window, width: int) -> bool:
    return len(window.slots) < width


def _canonicalize_windows(windows: Sequence[Window]) -> list[Window]:
    """Shift the windows to start at 0 and number slot values by first occurrence, keeping only their pattern."""
    value_ids, offset = {}, windows[0].start
    return [
        Window(
            start - offset,
            window_hash,
            mask,
            [value_ids.setdefault(value, len(value_ids)) for value in slots],
        )
        for start, window_hash, mask, slots in windows
    ]


def extract_contexts(
    item: Sequence[Window], counts: Sequence[int], length: int, rules: LeakRules
) -> Iterator[Context]:
    """Yield candidate leak contexts, given an item's ordered windows and the number of items containing each."""
    width = min(rules.window, length)
    needed = min(rules.min_tokens, length)
    # A leak must contain words, so slot-only windows get infinite frequency and are never used as anchors.
    freqs = [
        (window, n if _has_words(window, width) else math.inf)
        for window, n in zip(item, counts, strict=True)
    ]
    for min_freq in {n_items for _, n_items in freqs} - {math.inf}:
        anchors = {window.hash for window, n_items in freqs if n_items == min_freq}
        common = [window for window, n_items in freqs if n_items >= min_freq]
        gaps = [
            i
            for i in range(1, len(common))
            if common[i].start - common[i - 1].start > width + rules.max_gap
        ]
        for span in (
            common[start:stop] for start, stop in pairwise([0, *gaps, len(common)])
        ):
            span_anchors = sorted(anchors.intersection(window.hash for window in span))
            if span_anchors and _count_covered_tokens(span, width) >= needed:
                windows = _canonicalize_windows(span)
                context_id = xxh64_intdigest(repr((needed, windows)).encode()) >> 1
                yield Context(context_id, width, needed, span_anchors, windows)


def _filter_windows_near_words(
    found: Iterable[Window], width: int, distance: int
) -> list[Window]:
    """Return the sorted windows within ``distance`` of one that has words, skipping the interior of long tables."""
    found = sorted(found)
    word_starts = [
        *(window.start for window in found if _has_words(window, width)),
        math.inf,
    ]
    return [
        w
        for w in found
        if word_starts[bisect_left(word_starts, w.start - distance)]
        <= w.start + distance
    ]


def _find_contiguous_matches(
    found: Sequence[Window], known: Sequence[Window]
) -> Iterator[Passage]:
    """Yield maximal runs of matching windows that are consecutive on both sides, ordered by start position."""
    doc_by_start, item_by_start = (
        {window.start: window for window in side} for side in (found, known)
    )
    starts_by_hash = defaultdict(list)
    for window in known:
        starts_by_hash[window.hash].append(window.start)

    def match_at(doc_start: int, item_start: int) -> tuple[Window, Window] | None:
        doc_window = doc_by_start.get(doc_start)
        item_window = item_by_start.get(item_start)
        return (
            (doc_window, item_window)
            if doc_window and item_window and doc_window.hash == item_window.hash
            else None
        )

    for doc_start, window_hash, *_ in found:
        for item_start in starts_by_hash[window_hash]:
            if not match_at(doc_start - 1, item_start - 1):
                yield list(
                    takewhile(bool, map(match_at, count(doc_start), count(item_start)))
                )


def _merge_into_passages(
    matches: Iterable[Passage], max_distance: int
) -> Iterator[Passage]:
    """Merge contiguous matches across edits. Both sides must advance, so a repeat of an item starts a new passage."""
    active: list[Passage] = []
    for pairs in matches:
        doc_window, item_window = pairs[0]
        yield from (
            passage
            for passage in active
            if doc_window.start - passage[-1][0].start > max_distance
        )
        active = [
            passage
            for passage in active
            if doc_window.start - passage[-1][0].start <= max_distance
        ]
        candidates = [
            passage
            for passage in active
            if passage[-1][0].start < doc_window.start
            and 0 < item_window.start - passage[-1][1].start <= max_distance
        ]
        if candidates:
            max(candidates, key=len).extend(pairs)
        else:
            active.append(pairs)
    yield from active


def _is_template_match(passage: Passage, width: int, rules: LeakRules) -> bool:
    """Check that the passage has enough words and that slot values map one-to-one, subject to ``min_consistency``."""
    word_positions = {
        known.start + i
        for _, known in passage
        for i in range(width)
        if not known.slot_mask >> i & 1
    }
    slot_pairs = {
        pair
        for found, known in passage
        for pair in zip(known.slots, found.slots, strict=True)
    }
    n_distinct = min(
        len({item_value for item_value, _ in slot_pairs}),
        len({doc_value for _, doc_value in slot_pairs}),
    )
    return len(
        word_positions
    ) >= rules.min_words and n_distinct >= rules.min_consistency * len(slot_pairs)


def largest_leak(
    found: Iterable[Window],
    known: Sequence[Window],
    width: int,
    needed: int,
    rules: LeakRules,
) -> tuple[int, bool]:
    """Return the token count of a document's largest leak of a context (or 0), and whether any leak needs no slots."""
    max_matched = 0
    has_copy = False
    max_distance = width + rules.max_gap
    context_tokens = _count_covered_tokens(known, width)
    for passage in _merge_into_passages(
        _find_contiguous_matches(
            _filter_windows_near_words(found, width, max_distance * len(known)), known
        ),
        max_distance,
    ):
        n_matched = min(
            _count_covered_tokens(side, width) for side in zip(*passage, strict=True)
        )
        if n_matched >= needed:
            is_copy = (
                _count_covered_tokens(
                    (window for window, _ in passage if not window.slots), width
                )
                >= needed
            )
            if is_copy or _is_template_match(passage, width, rules):
                max_matched = max(max_matched, n_matched)
                has_copy = has_copy or is_copy
        if max_matched == context_tokens:
            break
    return max_matched, has_copy
