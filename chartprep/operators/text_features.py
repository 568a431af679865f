"""Add per-row features derived from a text column. None of these functions shuffle, and all treat null as empty."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep import presets
from chartprep.functions import terms
from chartprep.functions.numbers import ratio_or_zero
from chartprep.functions.text import (
    char_count,
    fill_empty,
    sentence_count,
    token_count,
    tokenize,
)


def with_lengths(df: DataFrame, text: str) -> DataFrame:
    """Add ``text_chars`` and ``text_tokens`` if they are not already present."""
    lengths = {
        "text_chars": char_count(fill_empty(text)),
        "text_tokens": token_count(text),
    }
    return df.withColumns(
        {name: length for name, length in lengths.items() if name not in df.columns}
    )


def with_shape(
    df: DataFrame, text: str, long_from: int = presets.LONG_NOTE_TOKENS
) -> DataFrame:
    """Add length columns, ``sentences``, ``chars_per_token`` and ``long_note_flag`` (at least ``long_from`` tokens)."""
    return with_lengths(df, text).withColumns(
        {
            "sentences": sentence_count(text),
            "chars_per_token": ratio_or_zero("text_chars", "text_tokens"),
            "long_note_flag": (F.zeroifnull("text_tokens") >= long_from).cast(
                "smallint"
            ),
        }
    )


def with_keyword_counts(
    df: DataFrame,
    text: str,
    lexicons: Mapping[str, Sequence[str]] = presets.KEYWORD_LEXICONS,
) -> DataFrame:
    """Add one column per lexicon with the total occurrences of its terms. A term that is listed twice counts twice.

    All lexicons share the same passes over the text. For a large lexicon stored as a table, see ``operators.lexicon``.
    """

    def count_hits(lexicon: Sequence[str]) -> Column:
        if not lexicon:
            return F.lit(0).cast("long")
        distinct_terms = sorted(set(lexicon))
        hits = F.size(F.filter("_found", lambda term: term.isin(distinct_terms))).cast(
            "long"
        )
        duplicate_terms = list((Counter(lexicon) - Counter(distinct_terms)).elements())
        return hits + count_hits(duplicate_terms) if duplicate_terms else hits

    return (
        df.withColumn("_lowered", terms.lowercase_text(text))
        .withColumn(
            "_found", terms.find_term_occurrences("_lowered", chain(*lexicons.values()))
        )
        .withColumns({name: count_hits(lexicon) for name, lexicon in lexicons.items()})
        .drop("_lowered", "_found")
    )


def with_suffix_hits(
    df: DataFrame, text: str, suffixes: Sequence[str] = presets.DRUG_SUFFIXES
) -> DataFrame:
    """Add ``kw_med_suffix_hits``, the number of words that end in a drug name suffix."""
    return df.withColumn(
        "kw_med_suffix_hits", terms.suffix_count(terms.lowercase_text(text), suffixes)
    )


def with_section_flags(
    df: DataFrame, text: str, cues: Mapping[str, Sequence[str]] = presets.SECTION_CUES
) -> DataFrame:
    """Add one 0/1 column per entry of ``cues``, set if a cue occurs anywhere in the text."""
    lower_text = terms.lowercase_text(text)
    return df.withColumns(
        {
            flag: terms.mentions_any(lower_text, words).cast("tinyint")
            for flag, words in cues.items()
        }
    )


def with_negation_density(
    df: DataFrame, text: str, cues: Sequence[str] = presets.NEGATION_CUES
) -> DataFrame:
    """Add length columns, the ``negations`` count and ``negation_density`` (negations per token)."""
    return (
        with_lengths(df, text)
        .withColumn("negations", terms.negation_count(terms.lowercase_text(text), cues))
        .withColumn("negation_density", ratio_or_zero("negations", "text_tokens"))
    )


def with_wording_scores(
    df: DataFrame,
    text: str,
    section_cues: Mapping[str, Sequence[str]] = presets.SECTION_CUES,
    urgency_cues: Sequence[str] = presets.URGENCY_CUES,
) -> DataFrame:
    """Add scores for complexity (word and sentence length), section completeness and urgency."""
    word_count = F.size("_tokens")
    section_count = sum(
        terms.mentions_any("_lowered", cues).cast("int")
        for cues in section_cues.values()
    )
    scores = {
        "word_count": word_count.cast("long"),
        "mean_word_length": ratio_or_zero(
            F.length(F.array_join("_tokens", "")), word_count
        ),
        "words_per_sentence": ratio_or_zero(word_count, sentence_count(text)),
        "section_share": section_count / len(section_cues),
        "urgency_hits": terms.mention_count("_lowered", urgency_cues),
    }
    temp_columns = {"_tokens": tokenize(text), "_lowered": terms.lowercase_text(text)}
    return df.withColumns(temp_columns).withColumns(scores).drop(*temp_columns)
