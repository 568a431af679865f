"""Detect and redact credentials in text.

A credential has up to three components: an identifier, a secret and an endpoint. Standalone patterns are distinctive
enough to always be reported. A user name, URL or high-entropy string is harmless alone, and is reported only if an
interval join links it to a counterpart in the same scope: identifiers and endpoints need a secret, and secrets need an
identifier or endpoint. Standalone matches and named settings are unambiguous, so they can link across their entire
scope. A ``bare`` high-entropy string and a bare address are both ambiguous, so they link only when close together.
A scope is a paragraph or an INI section. Scopes never span documents, so the join runs locally on each text and
requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.batches import map_texts
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text


class _Detector(NamedTuple):
    name: str
    is_secret: bool
    stands_alone: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    word = match[0]
    entropy = -sum(
        count * math.log2(count / len(word)) for count in Counter(word).values()
    ) / len(word)
    return entropy >= 3.7 and all(
        re.search(char_class, word) for char_class in ("[A-Z]", "[a-z]", "[0-9]")
    )


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""\b(?:\w*_)?(?i:{key_pattern})["']? *[:=] *["']?{value_pattern}"""


# A PEM block, which may be truncated or embedded in a JSON string with escaped line breaks.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:\s|\\[nr])+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*|[A-Za-z0-9+/=]{16,}))+"
    r"(?:[\s\\A-Za-z0-9+/=]*-----END [A-Z0-9 ]+-----)?"
)
# Tokens identified by a documented prefix or header.
_BEARER_TOKENS = (
    r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})",  # GitHub
    r"\bglpat-[\w-]{20,}",  # GitLab
    r"\bxox[abprs]-\d+-[A-Za-z0-9-]{10,}",  # Slack
    r"\b[sr]k_live_[A-Za-z0-9]{16,}",  # Stripe
    r"\bAIza[\w-]{35,}",  # Google
    r"""(?i:authorization["']? *[:=] *["']?(?:bearer|basic)) +[A-Za-z0-9+/_.=~-]{16,}""",  # HTTP
)
# A quoted value ends at its closing quote. Otherwise, a value ends at whitespace, or at the punctuation preceding
# whitespace or the next setting.
_REST_OF_QUOTED = {
    quote: re.compile(rf"(?:\\.|[^\\\n{quote}])*+(?={quote})") for quote in "\"'"
}
_REST_OF_WORD = re.compile(
    r"""(?:(?![,;&]\w+=)(?:[^\s"',;)\]}]|["',;)\]}]++(?=\S)))*+""", re.ASCII
)
_DETECTORS = (
    _Detector(
        "assign",
        is_secret=True,
        stands_alone=True,
        pattern=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=lambda match: len(match[1]) >= 6,
    ),
    _Detector(
        "access", is_secret=False, stands_alone=True, pattern="AKIA[A-Z0-9]{16,}"
    ),
    _Detector("hex", is_secret=True, stands_alone=True, pattern="[0-9a-f]{24,}"),
    _Detector(
        "url_login",
        is_secret=True,
        stands_alone=True,
        pattern=r"://[^\s/:@]*:[^\s/@]+@",
    ),
    _Detector("private_key", is_secret=True, stands_alone=True, pattern=_PRIVATE_KEY),
    _Detector(
        "bearer", is_secret=True, stands_alone=True, pattern="|".join(_BEARER_TOKENS)
    ),
    _Detector(
        "password",
        is_secret=True,
        stands_alone=False,
        pattern=_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|token|key", r"""[^\s"',;]{3,}"""
        ),
    ),
    _Detector(
        "random",
        is_secret=True,
        stands_alone=False,
        pattern="(?P<bare>[A-Za-z0-9+/_-]{20,}={0,2})",
        accepts=_looks_random,
    ),
    _Detector(
        "identifier",
        is_secret=False,
        stands_alone=False,
        pattern=_assignment_pattern(
            "user(?:_?name)?|login|uid|account(?:_?name)?|(?:user|client|account|key)_?id",
            r"[\w.@+-]+",
        )
        + r"|\bASIA[A-Z0-9]{16}\b",
    ),
    _Detector(
        "endpoint",
        is_secret=False,
        stands_alone=False,
        pattern=_assignment_pattern(
            "host(?:name)?|server|endpoint", r"""[^\s"'<>,;]{3,}"""
        )
        + r"""|(?P<bare>\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b)""",
    ),
)
_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in _DETECTORS]
# If an assigned value continues past the characters that "assign" matches, the full assignment is also reported.
_REPORTED_DETECTORS = (*_DETECTORS, _DETECTORS[0]._replace(name="assign_whole"))
_IS_SECRET, _STANDS_ALONE = np.array(
    [(detector.is_secret, detector.stands_alone) for detector in _REPORTED_DETECTORS]
).T
# Every finding has a component that matches this pattern, so one fast pass filters out most texts.
_PREFILTER_PATTERN = "|".join(
    detector.pattern
    for detector in _DETECTORS
    if detector.is_secret or detector.stands_alone
)
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n)")
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )
)


def _overlaps_any(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Check whether each range overlaps any span, using a sort-merge interval join. Spans must be sorted by start."""
    return (
        np.maximum.accumulate(np.append(-1, ends))[np.searchsorted(starts, high)] > low
    )


def _find_full_assignments(text: str) -> Iterator[tuple[int, int]]:
    value_end = 0
    for match in filter(_DETECTORS[0].accepts, _PATTERNS[0].finditer(text)):
        if match.end() > value_end:
            quoted_re = _REST_OF_QUOTED.get(text[match.start(1) - 1])
            value_end = (
                quoted_re
                and quoted_re.match(text, match.end())
                or _REST_OF_WORD.match(text, match.end())
            ).end()
            if value_end > match.end():
                yield match.start(), value_end


def _parts(text: str) -> np.ndarray:
    """Return sorted (start, kind, end, is_bare) rows, dropping non-standalone matches nested in another match."""
    candidates = [
        (match.start(), index, match.end(), match.lastgroup == "bare")
        for index, (detector, pattern) in enumerate(
            zip(_DETECTORS, _PATTERNS, strict=True)
        )
        for match in filter(detector.accepts, pattern.finditer(text))
    ]
    candidates += [
        (start, len(_DETECTORS), end, False)
        for start, end in _find_full_assignments(text)
    ]
    candidates.sort(
        key=lambda candidate: (
            candidate[0],
            not _STANDS_ALONE[candidate[1]],
            candidate[1],
        )
    )
    candidates = np.array(candidates, np.int64).reshape(-1, 4)
    is_nested = (
        candidates[:, 2] <= np.maximum.accumulate(np.append(-1, candidates[:, 2]))[:-1]
    )
    return candidates[_STANDS_ALONE[candidates[:, 1]] | ~is_nested]


def _find_spans(text: str, reach: int) -> list[tuple[str, int, int, bool]]:
    starts, kinds, ends, is_bare = _parts(text).T
    scope_offsets = np.array(
        [0, *(match.end() for match in _SCOPE_END.finditer(text)), len(text)]
    )
    scope_ids = np.searchsorted(scope_offsets, starts, "right")
    scope_bounds = scope_offsets[scope_ids - 1], scope_offsets[scope_ids]
    near_bounds = np.maximum(starts - reach, scope_bounds[0]), np.minimum(
        ends + reach, scope_bounds[1]
    )
    is_secret, linked = _IS_SECRET[kinds], np.zeros(len(kinds), bool)
    for ranges, left_mask, right_mask in (
        (near_bounds, True, True),
        (scope_bounds, is_bare == 0, True),
        (scope_bounds, True, is_bare == 0),
    ):
        masks = (right_mask & ~is_secret, right_mask & is_secret)
        linked |= left_mask & np.where(
            is_secret,
            *[_overlaps_any(*ranges, starts[mask], ends[mask]) for mask in masks],
        )
    reported = np.flatnonzero(linked | _STANDS_ALONE[kinds])
    return [
        (
            _REPORTED_DETECTORS[kinds[index]].name,
            starts[index],
            ends[index],
            linked[index],
        )
        for index in reported
    ]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that may contain a credential, with None in place of the others."""
    # Avoid ``pc.if_else``: with a null branch, PyArrow 23 returns the wrong bytes for a sliced array.
    has_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if matched else None
        for text, matched in zip(texts, has_candidate, strict=True)
    ]


def _scan(reach: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_find_spans(text, reach) if text else [] for text in _prefilter_texts(texts)],
        _SPANS,
    )


def _redact(reach: int, marker: str, texts: pa.Array) -> pa.Array:
    def redact_text(text: str) -> str:
        fragments, cursor = [], 0
        for _, start, end, _ in _find_spans(text, reach):
            if start >= cursor:
                fragments.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*fragments, text[cursor:]])

    return pa.array(
        [text and redact_text(text) for text in _prefilter_texts(texts)], pa.string()
    )


def find_secrets(docs: DataFrame, reach: int = 400) -> DataFrame:
    """Return ``doc_id`` and the detected credential ``spans`` for each row.

    Components in the same scope link at any distance, except that a bare high-entropy string and a bare URL or IP
    address with port must be fewer than ``reach`` code points apart.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``linked`` flag. The kinds assign,
    access, hex, url_login, private_key, bearer and assign_whole are always reported; password, random, identifier and
    endpoint require a link. An assign span stops at the first special character in its value, while assign_whole also
    covers the remainder. Spans are sorted by start, with ties broken by kind in the order listed here.

    Null and empty texts have no spans, and long texts are not truncated. Each input row produces one output row,
    regardless of its id or duplicates. Other columns are ignored, and empty input produces empty output.
    """
    spans = map_texts(partial(_scan, reach), _SPANS, sanitize_text())
    return alias_passthrough_columns(docs, "doc_id", "text").select(
        "doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", reach: int = 400
) -> DataFrame:
    """Replace credential spans with ``marker``, merging overlaps. Keeps all rows and columns; null texts stay null."""
    redacted = map_texts(partial(_redact, reach, marker), pa.string(), sanitize_text())
    return (
        alias_passthrough_columns(docs, "text")
        .withColumn("text", F.coalesce(redacted, "text"))
        .toDF(*docs.columns)
    )
