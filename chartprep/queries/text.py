"""Queries for note cleaning, text features, term search and section extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.functions.text import char_count, normalize, fill_empty
from chartprep.operators import lexicon, structuring, text_features
from chartprep.operators.cohort import filter_discharge_summaries, remove_deid_markers
from chartprep.plans.structure import structure
from chartprep.plans.terms import count_abbreviations, count_terms
from chartprep.presets import KEYWORD_LEXICONS, MIN_NOTE_CHARS, SECTION_CUES
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import read_source, spread


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_source(spark, data_dir, "noteevents"))


def strip_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove de-identification markers from each note and report its original and cleaned lengths."""
    notes = read_source(spark, data_dir, "noteevents")
    return remove_deid_markers(notes).select(
        "row_id", "cleaned_text", "original_length", "cleaned_length"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each note, then report its length and whether it meets the minimum."""
    return (
        _read_notes(spark, data_dir)
        .select("row_id", normalize(fill_empty("text")).alias("normalized_text"))
        .withColumn("text_chars", char_count("normalized_text"))
        .withColumn("long_enough", F.col("text_chars") >= MIN_NOTE_CHARS)
    )


def text_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each note's character, token and sentence counts, characters per token and long-note flag."""
    stats_df = text_features.with_shape(_read_notes(spark, data_dir), "text")
    return stats_df.select(
        "row_id",
        "text_chars",
        "text_tokens",
        "sentences",
        "chars_per_token",
        "long_note_flag",
    )


def lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of chronic diseases, symptoms and medications in each note."""
    return text_features.with_keyword_counts(
        _read_notes(spark, data_dir), "text"
    ).select("row_id", *KEYWORD_LEXICONS)


def drug_suffix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a drug name suffix in each note, to catch drugs missing from the lexicons."""
    return text_features.with_suffix_hits(_read_notes(spark, data_dir), "text").select(
        "row_id", "kw_med_suffix_hits"
    )


def section_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every note mentions allergies, medications and a brief hospital course."""
    return text_features.with_section_flags(
        _read_notes(spark, data_dir), "text"
    ).select("row_id", *SECTION_CUES)


def negation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negation cues in each note, in total and per token."""
    negation_df = text_features.with_negation_density(
        _read_notes(spark, data_dir), "text"
    )
    return negation_df.select("row_id", "negations", "negation_density")


def text_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each note for readability, section completeness and urgency."""
    return text_features.with_wording_scores(
        _read_notes(spark, data_dir).select("row_id", "text"), "text"
    ).drop("text")


def custom_lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count custom lexicon matches per note and term family."""
    return lexicon.count_family_hits(
        _read_notes(spark, data_dir), read_source(spark, data_dir, "term_lexicon")
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, notes and patients for each custom lexicon term in discharge summaries."""
    summaries = filter_discharge_summaries(_read_notes(spark, data_dir))
    return lexicon.compute_term_frequencies(
        summaries, read_source(spark, data_dir, "term_lexicon")
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched terms, notes and patients for each term family in the custom lexicon."""
    terms = read_source(spark, data_dir, "term_lexicon")
    hits = count_terms(
        spark,
        _read_notes(spark, data_dir),
        terms,
        create_scratch_folder(spark, "terms"),
    )
    return lexicon.compute_family_coverage(hits, terms)


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key section of every discharge summary."""
    return structuring.extract_sections(
        filter_discharge_summaries(_read_notes(spark, data_dir))
    )


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the abbreviations in each note."""
    expanded_df = structuring.expand_abbreviations(
        _read_notes(spark, data_dir), read_source(spark, data_dir, "abbreviations")
    )
    return expanded_df.select("row_id", "expanded_text", "replacements")


def abbreviation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each abbreviation would be expanded, to find entries that are unused or are common words."""
    abbreviations = read_source(spark, data_dir, "abbreviations")
    return count_abbreviations(
        spark,
        _read_notes(spark, data_dir),
        abbreviations,
        create_scratch_folder(spark, "abbreviations"),
    )


def structure_discharge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discharge summary as nine cleaned sections, with a completeness score."""
    abbreviations = read_source(spark, data_dir, "abbreviations")
    return structure(
        spark,
        _read_notes(spark, data_dir),
        abbreviations,
        create_scratch_folder(spark, "structured"),
    )
