"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must match exactly, so a single exact
search for all seeds finds every candidate, and the fuzzy matcher only runs on a small window around each one.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.batches import map_texts, to_python_strings
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text


class Notice(NamedTuple):
    """A phrase that identifies a license. Its uppercase words distinguish licenses, so they must match exactly."""

    label: str
    phrase: str
    max_edits: int = 0


# The names of the three most common software licenses.
LICENSE_NAMES = (
    Notice("mit", "MIT license", 1),
    Notice("apache", "Apache license", 1),
    Notice("gpl", "general public license", 2),
)
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "under the Apache license", 2),
    Notice("apache", "SPDX-license-identifier: Apache", 2),
    Notice("mit", "SPDX-license-identifier: MIT", 2),
    Notice("gpl", "SPDX-license-identifier: GPL", 0),
    Notice("bsd", "SPDX-license-identifier: BSD", 2),
    Notice("lgpl", "SPDX-license-identifier: LGPL", 2),
    Notice("agpl", "SPDX-license-identifier: AGPL", 2),
    Notice("mpl", "SPDX-license-identifier: MPL", 2),
    Notice("epl", "SPDX-license-identifier: EPL", 2),
    Notice("isc", "SPDX-license-identifier: ISC", 2),
    Notice("public-domain", "SPDX-license-identifier: Unlicense"),
    Notice("gpl", "GNU GPL"),
    Notice("lgpl", "GNU LGPL"),
    Notice("agpl", "GNU AGPL"),
    Notice("lgpl", "lesser general public license", 3),
    Notice("agpl", "Affero general public license", 3),
    Notice("mpl", "Mozilla public license", 2),
    Notice("epl", "Eclipse public license", 2),
    Notice("bsd", "BSD license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "ISC license"),
    Notice("cc0", "CC0 1.0"),
    Notice("cc-by", "CC BY 3.0"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons attribution", 3),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons attribution-sharealike", 3),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons attribution-noderivatives", 3),
    Notice("cc-by-nd", "Creative Commons attribution-noderivs", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons attribution-noncommercial", 3),
    Notice("cc-by-nc-sa", "CC BY-NC-SA"),
    Notice("cc-by-nc-sa", "Creative Commons attribution-noncommercial-sharealike", 3),
    Notice("cc-by-nc-nd", "CC BY-NC-ND"),
    Notice(
        "cc-by-nc-nd", "Creative Commons attribution-noncommercial-noderivatives", 3
    ),
    Notice("cc-by-nc-nd", "Creative Commons attribution-noncommercial-noderivs", 3),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)

_NUMBERS = [(name, pa.int64()) for name in ("start", "end", "word", "edits")]
_SPAN = pa.struct(
    [("label", pa.string()), ("phrase", pa.string()), *_NUMBERS, ("nested", pa.bool_())]
)
_RESULT = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN))])
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _normalize_and_pad(text: str) -> str:
    """Lowercase ASCII letters, join the words with single spaces, and pad both ends with a space."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class _Matcher:
    def __init__(self, notices: tuple[Notice, ...]):
        self._notices, self._patterns = notices, []
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            phrase, max_edits = _normalize_and_pad(notice.phrase), notice.max_edits
            escaped = regex.escape(phrase.strip(" "))
            self._patterns.append(
                [
                    regex.compile(f" (?:{escaped}){{e<={limit}}} ")
                    for limit in range(max_edits + 1)
                ]
            )
            for start, stop in pairwise(
                i * len(phrase) // (max_edits + 1) for i in range(max_edits + 2)
            ):
                entries = self._seeds.get(phrase[start:stop], ())
                self._seeds.add_word(
                    phrase[start:stop], (*entries, (notice_idx, stop - 1, len(phrase)))
                )
        self._seeds.make_automaton()

    def matches(self, normalized_text: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield (leading space offset, trailing space offset, edit count, notice) for each match.

        At each candidate position, the match with the fewest edits is used.
        """
        seed_hits = self._seeds.iter(normalized_text)
        for notice_idx, start, length in {
            (notice_idx, end - offset, length)
            for end, entries in seed_hits
            for notice_idx, offset, length in entries
        }:
            notice, patterns = self._notices[notice_idx], self._patterns[notice_idx]
            search_bounds = max(start - notice.max_edits, 0), max(
                start + length + notice.max_edits, 0
            )
            if patterns[-1].search(normalized_text, *search_bounds):
                match = next(
                    filter(
                        None,
                        (
                            pattern.search(normalized_text, *search_bounds)
                            for pattern in patterns
                        ),
                    )
                )
                if all(
                    word.lower() in match[0]
                    for word in _WORD.findall(notice.phrase)
                    if word.isupper()
                ):
                    yield match.start(), match.end() - 1, sum(
                        match.fuzzy_counts
                    ), notice


_get_matcher = lru_cache(maxsize=1)(_Matcher)


def _scan_text(matcher: _Matcher, text: str) -> tuple[int, list[tuple]]:
    normalized_text = _normalize_and_pad(text)
    matches = sorted(
        set(matcher.matches(normalized_text)), key=lambda match: (match[2], match)
    )
    if not matches:
        return normalized_text.count(" ") - 1, []
    word_spans = np.array([word.span() for word in _WORD.finditer(text)])
    space_offsets = np.cumulative_sum(
        word_spans[:, 1] - word_spans[:, 0] + 1, include_initial=True
    )
    covered_words, deduped_matches = set(), []
    for start_offset, end_offset, edits, notice in matches:
        start, stop = np.searchsorted(space_offsets, [start_offset, end_offset])
        if (
            covered_words.isdisjoint(
                match_words := {(notice, word_idx) for word_idx in range(start, stop)}
            )
            or not edits
        ):
            covered_words |= match_words
            deduped_matches.append((start, stop, edits, notice))
    spans, max_stop = [], 0
    for start, stop, edits, notice in sorted(
        deduped_matches, key=lambda match: (match[0], -match[1], *match[2:])
    ):
        spans.append(
            (
                notice.label,
                notice.phrase,
                word_spans[start, 0],
                word_spans[stop - 1, 1],
                start,
                edits,
                stop <= max_stop,
            )
        )
        max_stop = max(max_stop, stop)
    return len(word_spans), spans


def _scan(notices: tuple[Notice, ...], texts: pa.Array) -> pa.Array:
    return pa.array(
        [_scan_text(_get_matcher(notices), text) for text in to_python_strings(texts)],
        _RESULT,
    )


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan for license notices and return ``doc_id``, ``n_words``, ``spans``, sorted ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, and notices must match on word boundaries. Each
    span has the notice's ``label`` and ``phrase``, ``start`` and exclusive ``end`` offsets in code points, the index of
    its first ``word``, the number of ``edits``, and whether it is ``nested`` in another span. Nested spans do not
    contribute labels. The score ranges from 0 to 1 and is the maximum of ``1 - edits / length(phrase)`` over all spans.

    Null and empty texts have no spans and score 0; long texts are scanned in full. Each input row produces one output
    row, regardless of its id or any duplicates. Other columns are ignored, and empty input returns an empty DataFrame.
    Does not trigger a shuffle.
    """
    if not notices or any(
        not 0 <= 3 * notice.max_edits < len(_normalize_and_pad(notice.phrase).strip())
        for notice in notices
    ):
        raise ValueError(
            "give at least one notice, each with more than three characters for every edit it allows"
        )
    result_col = map_texts(partial(_scan, tuple(notices)), _RESULT, sanitize_text())
    scanned_df = (
        alias_passthrough_columns(docs, "doc_id", "text")
        .select("doc_id", result_col.alias("found"))
        .select("doc_id", "found.*")
    )
    return scanned_df.withColumns(
        {
            "labels": F.expr(
                "array_sort(array_distinct(filter(spans, span -> NOT span.nested).label))"
            ),
            "score": F.expr(
                "coalesce(array_max(transform(spans, span -> 1 - span.edits / length(span.phrase))), 0)"
            ),
        }
    )
