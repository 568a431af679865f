"""Convert texts to hashed token n-grams, both verbatim and with typed placeholders for numbers, names and units.

"Mia runs 5 km each day" and "Tom Lee runs twelve miles each day" share the template "NAME runs NUMBER UNIT each day".
Case, punctuation and pronoun choice are ignored, except that a placeholder never crosses a sentence boundary.
"""

import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh64_intdigest

from chartprep.llm.segments import SegmentCache

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_TOKEN = regex.compile(
    r"(?V1)\d+(?:[.,:]\d+)*|[\p{Han}\p{Hiragana}]|[\p{L}\p{M}--[\p{Han}\p{Hiragana}]]+|[.?!:;\n]"
)
# Sentinel code for sentence-ending punctuation and line breaks.
_BREAK = 0

_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
# Singular units of length, mass, volume, time, speed, currency and proportion.
_UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon quart pint second minute hour
    day week month year mph kph cent dollar euro yen rupee usd eur percent degree""".split()
)
_PRONOUNS = frozenset(
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Common sentence-initial words that should not be classified as names when capitalized.
_SENTENCE_STARTERS = frozenset(
    """a after all also an and answer are as at before but by calculate can compute did do does during each every find
    for from given how however i if in is it its last let next no not now of on or question since so solve some suppose
    that the then there these this those to today was we were what when where which while who why will with yesterday
    you""".split()
)


def _encode_token(token: str) -> int:
    """Return a case-insensitive hash of the token, with its type in the two lowest bits."""
    if token in ".?!:;\n":
        return _BREAK
    word = token.upper().casefold()
    if word in _PRONOUNS:
        word, kind = "they", _WORD
    elif word[0].isdigit() or word in _NUMBER_WORDS:
        kind = _NUMBER
    elif word in _UNITS or word.removesuffix("s") in _UNITS:
        word, kind = word.removesuffix("s"), _UNIT
    else:
        kind = (
            _NAME
            if token[0].isupper()
            and not token.isupper()
            and word not in _SENTENCE_STARTERS
            else _WORD
        )
    return xxh64_intdigest(word.encode()) & ~3 | kind


def _segment_codes(segments: list[str]) -> Iterator[bytes]:
    for segment in segments:
        stripped = segment.lstrip(" ")
        tokens = (
            [stripped]
            if stripped.isascii() and stripped.isalpha()
            else _TOKEN.findall(unicodedata.normalize("NFKC", stripped))
        )
        yield array("Q", map(_encode_token, tokens)).tobytes()


def _long_segment_codes(segment: str) -> Iterator[bytes]:
    codes = (
        _encode_token(token[0])
        for token in _TOKEN.finditer(unicodedata.normalize("NFKC", segment))
    )
    return (array("Q", chunk).tobytes() for chunk in batched(codes, 2**16))


@cache
def _get_segment_cache() -> SegmentCache:
    return SegmentCache(_segment_codes, _long_segment_codes, "u8")


class View(NamedTuple):
    """A batch of texts as a flat symbol array. ``offsets`` delimits texts; ``places`` delimits each symbol's tokens."""

    symbols: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    def is_slot(self, indices: np.ndarray) -> np.ndarray:
        return self.symbols[indices] <= _UNIT

    def hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` symbols, including windows that cross text boundaries."""
        hashes = np.zeros(max(len(self.symbols) - width + 1, 0), np.uint64)
        for step in range(width):
            hashes += self.symbols[step : step + len(hashes)]
            hashes *= 0x9E3779B97F4A7C15
        return hashes ^ hashes >> 32


def build_views(texts: pa.Array) -> tuple[View, View]:
    """Build verbatim and template views of the texts. Adjacent tokens of the same placeholder type share one slot."""
    codes, offsets = _get_segment_cache()(texts)
    breaks = np.flatnonzero(codes == _BREAK)
    codes = np.delete(codes, breaks)
    offsets = offsets - np.searchsorted(breaks, offsets)
    kinds = codes.astype(np.uint8) & 3
    word_hashes = codes & ~np.uint64(3)
    is_start = np.ones(len(codes) + 1, bool)
    is_start[1:-1] = (kinds[1:] == _WORD) | (kinds[1:] != kinds[:-1])
    is_start[offsets] = is_start[breaks - np.arange(len(breaks))] = True
    starts = np.flatnonzero(is_start)
    values = np.diff(np.cumulative_sum(codes, include_initial=True)[starts])
    template = View(
        np.where(kinds, kinds, word_hashes)[is_start[:-1]],
        values,
        np.searchsorted(starts, offsets),
        starts,
    )
    return View(word_hashes, word_hashes, offsets, np.arange(len(codes) + 1)), template
