"""Tests for section extraction and abbreviation expansion. All notes are synthetic."""

import re

import pytest

from chartprep.operators.structuring import (
    MAX_BROADCAST_BYTES,
    expand_abbreviations,
    extract_sections,
    structure_notes,
)
from chartprep.plans.structure import structure
from tests.awkward_data import random_texts
from tests.helpers import collect_sorted_rows, load_json

NOTES_SCHEMA = (
    "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, category STRING, text STRING"
)
ABBREVIATION_EXPANSIONS = {
    "pt": "patient",
    "ivf": "iv fluids",
    "iv": "intravenous",
    "nv": "n\\v",
    "usd": "$0",
    "-": "to",
    "CHF": "x",
}

parametrize_lookup_strategies = pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)


@pytest.fixture
def abbreviations(table):
    return table(
        "abbreviation STRING, expansion STRING", *ABBREVIATION_EXPANSIONS.items()
    )


def test_extract_sections_matches_only_valid_headings(table):
    note = (
        "ALLERGIES: none\nNotes: allergies: x\n \tChief Complaint:\r\nAllergies: again"
    )
    note += "\nPhysical  Exam: no\nphysical exam : no"
    notes_df = table(
        "row_id BIGINT, text STRING",
        (1, note),
        (2, None),
        (3, "allergies"),
        (4, "\xa0allergies: no"),
    )
    assert collect_sorted_rows(extract_sections(notes_df)) == [
        (1, "allergies", "none\nNotes: allergies: x"),
        (1, "chief complaint", ""),
    ]


def test_extract_sections_accepts_custom_headings(table):
    notes_df = table(
        "row_id BIGINT, text STRING", (1, "a/p (short): rest\nAllergies: none")
    )
    assert collect_sorted_rows(extract_sections(notes_df, ["A/P (short)"])) == [
        (1, "A/P (short)", "rest\nAllergies: none")
    ]


@parametrize_lookup_strategies
@pytest.mark.parametrize(
    "long_forms",
    [ABBREVIATION_EXPANSIONS, {"é": "e", "pt": "patient"}, {}],
    ids=["ascii", "accented", "none"],
)
def test_abbreviation_expansion_matches_per_word_replacement(
    table, long_forms, max_bytes
):
    texts = ["Pt, PT, pts, pt_1 and \u0301pt on IVF", *random_texts(400)]
    notes_df = table("row_id BIGINT, text STRING", *enumerate(texts))
    expanded_df = expand_abbreviations(
        notes_df,
        table("abbreviation STRING, expansion STRING", *long_forms.items()),
        max_bytes,
    )
    expected = [
        (
            row_id,
            text
            and re.sub(
                r"\w+", lambda match: long_forms.get(match[0].lower(), match[0]), text
            ),
            sum(word.lower() in long_forms for word in re.findall(r"\w+", text or "")),
        )
        for row_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(expanded_df, "row_id", "expanded_text", "replacements")
        == expected
    )


@parametrize_lookup_strategies
def test_markers_are_stripped_before_section_extraction(
    table, abbreviations, max_bytes
):
    notes_df = table(
        NOTES_SCHEMA,
        (
            1,
            2,
            3,
            None,
            "[**Name**] Allergies:  p[**1**]t\n has\0 none\nPhysical Exam: \0",
        ),
        (2,) + (None,) * 4,
    )
    structured_df = structure_notes(notes_df, abbreviations, max_bytes=max_bytes)
    columns = [
        "row_id",
        "allergies",
        "physical_exam",
        "chief_complaint",
        "completeness",
        "word_count",
    ]
    assert collect_sorted_rows(structured_df, *columns) == [
        (1, "patient has none", "", None, 1 / 9, 3),
        (2, None, None, None, 0.0, 0),
    ]


def test_job_reports_section_counts(spark, table, abbreviations, folder):
    notes_df = table(
        NOTES_SCHEMA,
        (1, 1, 1, "Discharge summary", "Allergies: tape"),
        (2, 1, 1, "Nursing", "Allergies: tape"),
    )
    assert structure(spark, notes_df, abbreviations, folder).count() == 1
    report = load_json(f"{folder}/structure_report.json")
    assert (
        report["notes_processed"],
        report["sections_found"]["allergies"],
        sum(report["sections_found"].values()),
    ) == (1, 1, 1)
