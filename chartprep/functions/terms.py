"""Match terms in lowercased text.

A word is a maximal sequence of Unicode letters, numbers and underscores. A term that contains a space is a phrase and
matches as a plain substring; any other term matches only with no adjacent word character. Terms are matched literally.
Unlike terms, cues require word boundaries even when they are phrases.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartprep.functions.names import quoted
from chartprep.functions.text import match_count, fill_empty
from chartprep.presets import DRUG_SUFFIXES, NEGATION_CUES

WORD_CHARACTER = r"[\p{L}\p{N}_]"
SEPARATOR = r"[^\p{L}\p{N}_]"

# Java lookbehind steps by whole code points only if the pattern contains one above U+FFFF. U+10000 is a letter.
_WORD_CHARACTER_BEHIND = "[\\p{L}\\p{N}_\U00010000]"

# A single-term search can skip ahead, so about this many searches cost as much as one scan that tests every position.
_MIN_TERMS_FOR_SHARED_PASS = 20
_MAX_SHARED_PREFIX_LENGTH = 8


def lowercase_text(text: Column | str) -> Column:
    """Lowercase the text and replace null with ``''``, as the other functions in this module expect."""
    return F.lower(fill_empty(text))


def is_word(term: str) -> bool:
    """Return whether the term is a single word."""
    return re.fullmatch(r"\w+", term) is not None


def _word_boundary_pattern(term: str) -> str:
    """Build the word boundary lookarounds for a term. They follow the term so they are evaluated only on a match."""
    return f"(?!{WORD_CHARACTER})(?<!{_WORD_CHARACTER_BEHIND}{re.escape(term)})"


def _term_boundary_pattern(term: str) -> str:
    return "" if " " in term else _word_boundary_pattern(term)


def _build_trie_pattern(
    terms: Iterable[str],
    check: Callable[[str], str] = _term_boundary_pattern,
    depth: int = 0,
) -> str:
    """Build a trie regex that tests shared prefixes only once. Each term is followed by its ``check`` pattern."""
    terms = sorted(set(terms))
    if len(terms) == 1 or depth == _MAX_SHARED_PREFIX_LENGTH:
        branches = [re.escape(term[depth:]) + check(term) for term in terms]
    else:
        groups = groupby(terms, lambda term: term[depth : depth + 1])
        branches = [
            re.escape(char) + _build_trie_pattern(group, check, depth + 1)
            for char, group in groups
        ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _char_classes_at(terms: Collection[str], indices: Iterable[int]) -> str:
    """Build one character class per index, as a cheap prefilter that rejects most positions before term matching."""
    return "".join(
        f"[{''.join(sorted({re.escape(term[index]) for term in terms}))}]"
        for index in indices
    )


def _prefix_lookahead(terms: Collection[str]) -> str:
    return f"(?={_char_classes_at(terms, range(min(4, *map(len, terms))))})"


def _is_ascii(text: Column | str) -> Column:
    """Return whether the text is ASCII, in which case Java's much faster ASCII word classes are safe to use."""
    return F.equal_null(F.octet_length(text), F.length(text))


def _extract_matching_words(text_col: str, words: Collection[str]) -> Column:
    name = quoted(text_col)
    quantifier = f"{{{min(map(len, words))},}}"
    ascii_sql, unicode_sql = (
        f"regexp_extract_all({name}, r'{char_class}{quantifier}', 0)"
        for char_class in (r"\w", WORD_CHARACTER)
    )
    # Built as SQL because passing a long list to the JVM word by word takes seconds. Words need no escaping.
    in_list = ", ".join(f"'{word}'" for word in sorted(words))
    return F.expr(
        f"filter(if(octet_length({name}) = length({name}), {ascii_sql}, {unicode_sql}), word -> word IN ({in_list}))"
    )


def term_searches(text_col: str, terms: Iterable[str]) -> list[Column]:
    """Return one array expression per scan of ``text_col``. Together they contain every occurrence of the terms.

    Each term is matched left to right, without overlapping itself and independently of other terms. Given enough
    terms, single words share one scan and compound terms share another. The second scan finds one term per position
    and does not track earlier matches, so a term that extends another or can overlap itself gets its own scan.
    """
    unique_terms = set(filter(None, terms))
    words = set(filter(is_word, unique_terms))
    compounds = unique_terms - words
    batchable = {
        term
        for term in compounds
        if not any(
            term[:n] in compounds or term.endswith(term[:n])
            for n in range(1, len(term))
        )
    }
    searches, remaining = [], unique_terms
    if len(words) >= _MIN_TERMS_FOR_SHARED_PASS:
        searches.append(_extract_matching_words(text_col, words))
        remaining = remaining - words
    if len(batchable) >= _MIN_TERMS_FOR_SHARED_PASS:
        pattern = (
            f"{_prefix_lookahead(batchable)}(?=({_build_trie_pattern(batchable)}))"
        )
        searches.append(F.regexp_extract_all(quoted(text_col), F.lit(pattern), 1))
        remaining = remaining - batchable
    return searches + [
        F.regexp_extract_all(quoted(text_col), F.lit(_build_trie_pattern([term])), 0)
        for term in sorted(remaining)
    ]


def find_term_occurrences(text_col: str, terms: Iterable[str]) -> Column:
    """Return an array of the terms found in ``text_col``, with one element per occurrence."""
    return F.concat(F.array().cast("array<string>"), *term_searches(text_col, terms))


def mentions_any(text: Column | str, cues: Iterable[str]) -> Column:
    """Return whether the text contains any of the cues. Intended for short cue lists."""
    return reduce(
        or_,
        [
            F.rlike(text, F.lit(_build_trie_pattern([cue], _word_boundary_pattern)))
            for cue in cues
            if cue
        ],
        F.lit(False),
    )


def mention_count(text: Column | str, cues: Iterable[str]) -> Column:
    """Count all occurrences of the cues. Intended for short cue lists."""
    counts = [
        match_count(text, _build_trie_pattern([cue], _word_boundary_pattern))
        for cue in sorted(set(cues))
        if cue
    ]
    return sum(counts, F.lit(0).cast("long"))


def split_before_words(text: Column | str, words: Collection[str] = ()) -> Column:
    """Split mixed-case text before each word that could match one of ``words`` when lowercased.

    Splits before every word if ``words`` is empty or contains non-ASCII characters.
    """
    word_start = f"(?<!{_WORD_CHARACTER_BEHIND})(?={WORD_CHARACTER})"
    # Java's case-insensitive matching misses a few non-ASCII letters that lowercasing would change.
    if not words or not all(map(str.isascii, words)):
        return F.split(text, word_start)
    pattern = _build_trie_pattern(words, check=lambda word: "")
    unicode_split = F.split(
        text, rf"(?iu){_prefix_lookahead(words)}(?<!\w)(?={pattern}(?!\w)){word_start}"
    )
    return F.when(
        _is_ascii(text),
        F.split(text, rf"(?i)\b{_prefix_lookahead(words)}(?={pattern}\b)"),
    ).otherwise(unicode_split)


def suffix_count(text: Column | str, suffixes: Sequence[str] = DRUG_SUFFIXES) -> Column:
    """Count the sequences of ASCII letters and hyphens that end in one of the suffixes."""
    if not suffixes or not all(
        re.fullmatch(r"[a-z]{3,}", suffix) for suffix in suffixes
    ):
        raise ValueError("suffixes must each be three or more lower-case ASCII letters")
    return match_count(
        text,
        f"{_char_classes_at(suffixes, (-3, -2, -1))}(?![a-z-])(?<={'|'.join(suffixes)})",
    )


def negation_count(text: Column | str, cues: Sequence[str] = NEGATION_CUES) -> Column:
    """Count the negation cues delimited by plain spaces or the start or end of the text.

    Matches of the same cue cannot share a delimiter, so a repeat immediately after a counted cue is skipped:
    ``no no no`` and ``no not`` both give 2.
    """
    if not cues or not all(map(is_word, cues)):
        raise ValueError("negation cues must each be one word")
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return match_count(
        padded, rf" {_prefix_lookahead(cues)}({'|'.join(cues)})(?: \1)?(?= )"
    )
