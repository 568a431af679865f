"""Test text functions against Python reference implementations on synthetic notes, many deliberately malformed."""

import re
import time

import pytest
from pyspark.sql import functions as F

from chartprep import presets
from chartprep.functions import terms, text
from chartprep.operators import text_features
from tests.awkward_data import random_texts

TEXTS = random_texts(2000)


@pytest.fixture
def apply(table):
    def evaluate(column_fn, values):
        notes_df = table("text STRING", *[(value,) for value in values])
        return [row[0] for row in notes_df.select(column_fn("text")).collect()]

    return evaluate


def normalized(value):
    return " ".join((value or "").replace("\0", "").split())


def count_term(value, term):
    pattern = re.escape(term) if " " in term else rf"(?<!\w){re.escape(term)}(?!\w)"
    return len(re.findall(pattern, (value or "").lower()))


def test_strips_deidentification_markers(apply):
    values = [
        "Seen [**2101-1-2**] by [**Name\n1**].",
        "[**a]b**]",
        "[***]",
        "a [** b [**c**] d",
        "[*[**x**]*y**]",
        None,
    ]
    assert apply(text.strip_markers, values) == [
        "Seen  by .",
        "[**a]b**]",
        "[***]",
        "a  d",
        "[**y**]",
        None,
    ]
    assert apply(text.strip_markers, TEXTS[1:]) == [
        re.sub(r"\[\*\*[^\]]*\*\*\]", "", value) for value in TEXTS[1:]
    ]


def test_strip_markers_handles_unclosed_markers_in_linear_time(apply):
    note = "[** " * 300_000
    start_time = time.monotonic()
    assert apply(text.strip_markers, [note]) == [note]
    assert time.monotonic() - start_time < 30


def test_whitespace_matches_python_isspace(apply):
    characters = [chr(code_point) for code_point in range(1, 0x3100)] + ["\ufeff"]
    expected = [2 if character.isspace() else 1 for character in characters]
    assert expected.count(2) == 29
    assert (
        apply(text.token_count, [f"a{character}b" for character in characters])
        == expected
    )


def test_normalize(apply):
    assert apply(text.normalize, [" a\0b \t\n c\xa0", "a \0 b", None]) == [
        "ab c",
        "a b",
        None,
    ]
    normalized_texts = apply(text.normalize, TEXTS[1:])
    assert normalized_texts == list(map(normalized, TEXTS[1:]))
    assert apply(text.normalize, normalized_texts) == normalized_texts
    assert apply(text.normalized_token_count, normalized_texts) == [
        len(value.split()) for value in normalized_texts
    ]


@pytest.mark.parametrize("min_chars", [0, 1, 2, 7, 50, 120])
def test_length_filter_matches_normalized_text_length(apply, min_chars):
    expected = [len(normalized(value)) >= min_chars for value in TEXTS]
    assert (
        apply(lambda column: text.has_min_normalized_length(column, min_chars), TEXTS)
        == expected
    )


def test_length_filter_handles_large_threshold(apply):
    notes = ["ab \n" * 40_000, "ab \n" * 30_000]
    assert apply(
        lambda column: text.has_min_normalized_length(column, 100_000), notes
    ) == [True, False]


def test_token_and_sentence_counts(apply):
    assert apply(text.sentence_count, ["Dose 2.5 mg. Ok?!", "a. . b", "...", None]) == [
        3,
        2,
        0,
        0,
    ]
    assert apply(text.token_count, TEXTS) == [
        len((value or "").split()) for value in TEXTS
    ]
    segments_per_text = [re.split("[.!?]", value or "") for value in TEXTS]
    assert apply(text.sentence_count, TEXTS) == [
        len([segment for segment in segments if segment.split()])
        for segments in segments_per_text
    ]


def test_distinct_item_count(apply):
    assert apply(
        text.distinct_item_count, ["401, 250,,401 ", "v1,V1,\xa0v1\t", " , ", None]
    ) == [2, 2, 0, 0]


def test_keyword_counts(table):
    values = [
        "Chest pain",
        "chest pains",
        "painful",
        "épain",
        "pain²",
        "pain\u0301",
        "\U0001d400pain",
        *TEXTS,
    ]
    rows = text_features.with_keyword_counts(
        table("text STRING", *[(value,) for value in values]), "text"
    ).collect()
    assert [row.kw_symptoms for row in rows[:7]] == [2, 1, 0, 0, 0, 1, 0]
    for name, lexicon in presets.KEYWORD_LEXICONS.items():
        assert [row[name] for row in rows] == [
            sum(count_term(value, term) for term in lexicon) for value in values
        ]


def test_custom_lexicons_may_be_empty_or_contain_duplicates(table):
    lexicons = {"twice": ["no", "x-ray", "no", ""], "nothing": [], "capital": ["No"]}
    counts_df = text_features.with_keyword_counts(
        table("text STRING", ("No x-ray, no x-rays",)), "text", lexicons
    )
    assert tuple(counts_df.first())[1:] == (5, 0, 0)


def test_drug_suffix_count(apply):
    def count_suffixes(column):
        return terms.suffix_count(terms.lowercase_text(column))

    assert apply(
        count_suffixes,
        ["Lisinopril, April, prednisone, statin-", "pril", "prilé", None],
    ) == [3, 1, 1, 0]
    words_per_text = [
        re.findall("[a-z][a-z-]*", (value or "").lower()) for value in TEXTS
    ]
    assert apply(count_suffixes, TEXTS) == [
        len([word for word in words if word.endswith(presets.DRUG_SUFFIXES)])
        for words in words_per_text
    ]
    with pytest.raises(ValueError, match="suffixes"):
        terms.suffix_count("text", ["Ol"])


def test_negation_count(apply):
    def count_negations(column):
        return terms.negation_count(terms.lowercase_text(column))

    assert apply(
        count_negations,
        ["no no no", "no not", "no no not no", "no, never", "no\nnot", None],
    ) == [2, 2, 3, 0, 0, 0]
    padded_texts = [f" {(value or '').lower()} " for value in TEXTS]
    assert apply(count_negations, TEXTS) == [
        sum(value.count(f" {cue} ") for cue in presets.NEGATION_CUES)
        for value in padded_texts
    ]


def test_section_flags(table):
    notes_df = table(
        "text STRING",
        ("No known allergies.",),
        ("premedication; brief  hospital course",),
        (None,),
    )
    flags_df = text_features.with_section_flags(notes_df, "text").drop("text")
    assert list(map(tuple, flags_df.collect())) == [(1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_long_note_threshold_is_512_tokens(table):
    stats_df = text_features.with_shape(
        table("text STRING", ("a " * 511,), ("a " * 512,), (" ",)), "text"
    )
    assert [
        (row.long_note_flag, row.chars_per_token) for row in stats_df.collect()
    ] == [(0, 2.0), (1, 2.0), (0, 0.0)]


def test_very_long_note_is_not_truncated(spark):
    notes_df = spark.range(1).select(
        F.concat(
            F.repeat(F.lit("Word after word.  "), 100_000), F.lit("no fever")
        ).alias("text")
    )
    features_df = text_features.with_keyword_counts(
        text_features.with_shape(notes_df, "text"), "text"
    )
    assert tuple(
        features_df.select("text_tokens", "sentences", "kw_symptoms").first()
    ) == (300_002, 100_001, 1)
