"""Tests comparing both lexicon matching strategies with a per-term reference search. Notes and terms are synthetic."""

import random
from itertools import product
from string import ascii_lowercase

import pytest

from chartprep.operators import sketch
from chartprep.operators.lexicon import (
    MAX_INLINE_TERMS,
    find_candidate_terms,
    count_family_hits,
    build_keyed_tokens,
    parse_terms,
    compute_term_frequencies,
    count_term_hits,
)
from tests.awkward_data import random_texts
from tests.helpers import collect_sorted_rows
from tests.test_text import count_term

parametrize_match_strategies = pytest.mark.parametrize(
    "max_inline", [MAX_INLINE_TERMS, 0], ids=["searched", "joined"]
)


def assert_term_counts(table, texts, terms, max_inline):
    notes = table("row_id BIGINT, text STRING", *enumerate(texts))
    actual = count_term_hits(
        notes, table("term STRING", *[(term,) for term in terms]), max_inline=max_inline
    )
    reference_counts = [
        (row_id, term, count_term(text, term))
        for row_id, text in enumerate(texts)
        for term in set(terms)
        if term
    ]
    assert collect_sorted_rows(actual) == sorted(
        row for row in reference_counts if row[2]
    )


@parametrize_match_strategies
def test_matches_overlapping_nested_and_punctuated_terms(table, max_inline):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab  -", k=40)) for _ in range(150)]
    terms = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("ab -", repeat=length)
    ]
    assert_term_counts(
        table,
        texts,
        [*terms, "a a a", "a-a-a", "aa aa", "ab ab", "aab aab"],
        max_inline,
    )


@parametrize_match_strategies
def test_matches_words_and_phrases_in_noisy_text(table, max_inline):
    texts = random_texts(400)
    words = ["no", "not", "pain", "chest", "é", "2", "stat", "statin", "chf", "pt"]
    terms = [
        f"{first}{sep}{second}"
        for first, second in product(words, repeat=2)
        for sep in ("", " ", "-")
    ]
    assert_term_counts(
        table,
        texts,
        [
            *words,
            *terms,
            "hest pai",
            "x-ray",
            "b.i.d",
            "[**",
            "$1",
            "\\",
            "April",
            "",
            "no",
        ],
        max_inline,
    )


@parametrize_match_strategies
def test_empty_lexicon_matches_nothing(table, max_inline):
    assert_term_counts(table, ["some text"], [], max_inline)


def test_large_lexicon_with_short_words_yields_few_false_positive_candidates(table):
    rng = random.Random(2)
    words = sorted(
        {
            "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
            for _ in range(18_100)
        }
    )
    phrases = [f"{word} {rng.choice(ascii_lowercase)}" for word in words[::18]]
    phrases += [f"{rng.choice(ascii_lowercase)} {word}" for word in words[1::18]]
    texts = [
        " ".join(
            rng.choice(rng.choice([words, phrases, ascii_lowercase]))
            for _ in range(300)
        )
        for _ in range(5)
    ]
    notes = table("row_id BIGINT, text STRING", *enumerate(texts))
    lexicon = table("term STRING", *zip(words + phrases))
    substring_matches = [
        (row_id, term)
        for row_id, text in enumerate(texts)
        for term in words + phrases
        if term in text
    ]
    expected = sorted(
        (row_id, term, hits)
        for row_id, term in substring_matches
        if (hits := count_term(texts[row_id], term))
    )
    assert collect_sorted_rows(count_term_hits(notes, lexicon)) == expected
    candidates = find_candidate_terms(notes, parse_terms(lexicon), ["row_id"], "text")
    assert candidates.count() < 1.1 * sum(hits for *_, hits in expected)


def test_terms_sharing_a_join_key_do_not_cause_fan_out(table):
    lexicon = table("term STRING", *[(f"c diff{i}",) for i in range(1_000)])
    notes = table("row_id BIGINT, text STRING", (1, "has C diff123"))
    candidates = find_candidate_terms(notes, parse_terms(lexicon), ["row_id"], "text")
    assert collect_sorted_rows(candidates, "term") == [
        ("c diff1",),
        ("c diff12",),
        ("c diff123",),
    ]


def test_lookahead_is_extended_only_where_long_term_prefix_matches(table):
    long_term = " ".join(f"word{i}" for i in range(30))
    texts = [
        f"word0 word15 pain {'and so on ' * 40}",
        f"s{long_term}s, {long_term[:-1]} {long_term}",
    ]
    terms = ["pain", "so on", "and so on and", long_term]
    assert_term_counts(table, texts, terms, max_inline=0)
    notes = table("row_id BIGINT, text STRING", *enumerate(texts))
    tokens = build_keyed_tokens(
        notes, parse_terms(table("term STRING", *zip(terms))), ["row_id"], "text"
    )
    assert collect_sorted_rows(
        tokens.filter("length(following) > 20"), "row_id", "cell_no"
    ) == [(1, 0), (1, 31), (1, 61)]


@pytest.mark.parametrize("slots", [1, 2**22], ids=["full sketch", "sparse sketch"])
def test_matches_overlapping_long_terms_with_shared_prefixes(table, monkeypatch, slots):
    monkeypatch.setattr(sketch, "_MAX_SLOTS", slots)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "a ", "ab ", "b, ", "é-"], k=120)) for _ in range(20)
    ]
    starts = [(rng.choice(texts), rng.randrange(200)) for _ in range(80)]
    assert_term_counts(
        table,
        texts,
        [text[start : start + rng.randint(1, 90)] for text, start in starts],
        max_inline=0,
    )


def test_duplicate_lexicon_rows_count_in_family_hits_but_not_term_frequencies(table):
    notes = table(
        "row_id BIGINT, subject_id BIGINT, text STRING",
        (1, 7, "Pain, pain"),
        (2, 7, "pain"),
        (3, None, "pain"),
    )
    lexicon = table(
        "term STRING, family STRING",
        ("pain", "a"),
        ("pain", "a"),
        ("pain", "b"),
        ("rash", "b"),
    )
    assert collect_sorted_rows(
        count_family_hits(notes.filter("row_id = 1"), lexicon)
    ) == [(1, "a", 4), (1, "b", 2)]
    expected = [("a", "pain", 4, 3, 1), ("b", "pain", 4, 3, 1), ("b", "rash", 0, 0, 0)]
    assert collect_sorted_rows(compute_term_frequencies(notes, lexicon)) == expected
