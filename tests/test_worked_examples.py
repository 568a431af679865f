"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls, boundaries and empty groups."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartprep.operators.text_features import with_wording_scores
from chartprep.queries import bias, cohort, quality, splits, text
from tests.helpers import assert_same_rows, collect_sorted_rows

BORN = datetime(2100, 12, 31)
EARLY = datetime(2124, 1, 1)
LATE = datetime(2125, 1, 1)
SUMMARY_CATEGORY = "Discharge summary"


@pytest.fixture
def store(tiny_dir, folder):
    """Return a function that writes a Parquet table from space-separated column names and rows. Omitted columns are null."""

    def write_table(table_name, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{tiny_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{table_name}.parquet"
        )

    return write_table


def test_cue_phrases_require_word_boundaries_but_lexicon_phrases_do_not(
    spark, store, folder
):
    notes = [
        "debrief hospital course",
        "Brief hospital courses",
        "brief hospital course_2",
        "brief hospital course:",
    ]
    store("noteevents", "row_id text", *enumerate([*notes, "chest pains"]))
    flags = collect_sorted_rows(
        text.section_flags(spark, folder), "row_id", "has_brief_hospital_course"
    )
    shares = collect_sorted_rows(
        text.text_quality_features(spark, folder), "row_id", "section_share"
    )
    assert flags == list(enumerate([0, 0, 0, 1, 0])) and shares == list(
        enumerate([0, 0, 0, 1 / 3, 0])
    )
    assert collect_sorted_rows(
        text.lexicon_counts(spark, folder), "row_id", "kw_symptoms"
    )[4] == (4, 1)


def test_wording_scores(spark, table, store, folder):
    store(
        "noteevents",
        "row_id text",
        (1, "STAT! Allergy: 2.5\xa0statin, stat."),
        (2, None),
        (3, " ... "),
    )
    expected = [
        (1, 5, 28 / 5, 5 / 3, 1 / 3, 2),
        (2, 0, 0.0, 0.0, 0.0, 0),
        (3, 1, 3.0, 0.0, 0.0, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(text.text_quality_features(spark, folder)), expected
    )
    scored_df = with_wording_scores(
        table("t STRING", ("code blue, barcode blue",)), "t", urgency_cues=["code blue"]
    )
    assert scored_df.first().urgency_hits == 1


def test_cohort_attrition(spark, store, folder):
    store("patients", "subject_id", (1,), (2,))
    store("admissions", "hadm_id subject_id", (10, 1), (20, 2), (30, 3), (40, 1))
    notes = [
        (9, 10, "Nursing", "other category"),
        (None, None, SUMMARY_CATEGORY, "no admission id"),
        (1, 10, SUMMARY_CATEGORY, "x" * 50),
        (8, 10, SUMMARY_CATEGORY, "y" * 50),
        (2, 20, SUMMARY_CATEGORY, None),
        (2, 20, SUMMARY_CATEGORY, "x" * 49 + " [**Name**]"),
        (3, 30, SUMMARY_CATEGORY, "unknown patient"),
        (2, 40, SUMMARY_CATEGORY, "filed under another patient"),
    ]
    store(
        "noteevents",
        "row_id subject_id hadm_id category text",
        *[(i, *note) for i, note in enumerate(notes)],
    )
    assert collect_sorted_rows(
        cohort.cohort_attrition(spark, folder).drop("step_name")
    ) == [
        (1, 8, 5, 0),
        (2, 7, 4, 1),
        (3, 6, 4, 1),
        (4, 4, 3, 2),
        (5, 3, 3, 1),
        (6, 2, 2, 1),
        (7, 1, 1, 1),
    ]
    store("noteevents", "row_id")
    assert (
        collect_sorted_rows(
            cohort.cohort_attrition(spark, folder),
            "note_count",
            "patient_count",
            "dropped",
        )
        == [(0, 0, 0)] * 7
    )


def test_identifier_integrity(spark, store, folder):
    store("patients", "subject_id", (1,))
    store("admissions", "hadm_id subject_id", (10, 1), (20, 2), (30, 2))
    store(
        "noteevents",
        "hadm_id subject_id",
        (10, 1),
        (10, 2),
        (10, None),
        (None, 1),
        (99, 1),
    )
    store(
        "labevents", "hadm_id itemid", (10, 5), (None, 6), (98, None), (99, 6), (99, 6)
    )
    store("d_labitems", "itemid", (5,))
    store("diagnoses_icd", "hadm_id")
    assert collect_sorted_rows(quality.identifier_integrity(spark, folder)) == [
        ("admission_patient", 3, 0, 2, 1),
        ("diagnosis_admission", 0, 0, 0, 0),
        ("lab_admission", 5, 1, 3, 2),
        ("lab_test", 5, 1, 3, 1),
        ("note_admission", 5, 1, 1, 1),
        ("note_owner", 5, 2, 2, 2),
    ]


@pytest.fixture
def ward(store):
    """Four stays of known patients, at ages 24, 25, unknown and 89, and one of an unknown patient."""
    store(
        "patients",
        "subject_id gender dob",
        (1, "F", BORN),
        (2, None, None),
        (3, "f", datetime(1820, 1, 1)),
    )
    admissions = [
        (10, 1, EARLY),
        (11, 1, LATE),
        (20, 2, LATE),
        (30, 3, LATE),
        (90, 9, LATE),
    ]
    store("admissions", "hadm_id subject_id admittime", *admissions)
    store("d_labitems", "itemid", (5,))


def test_lab_testing_by_group(spark, store, ward, folder):
    labs = [
        (10, 5, "abnormal"),
        (10, 5, "abnormal"),
        (10, 5, "ABNORMAL"),
        (11, 6, "abnormal"),
        (20, 5, None),
    ]
    store("labevents", "hadm_id itemid flag", *labs, (90, 5, None))
    assert collect_sorted_rows(
        bias.lab_testing_by_group(spark, folder).filter("dimension <> 'insurance'")
    ) == [
        ("ethnicity", "UNKNOWN", 4, 0.5, 1.0, 0.5, 0.5),
        ("gender", "F", 2, 0.5, 1.5, 1.5, 2 / 3),
        ("gender", "UNKNOWN", 1, 1.0, 1.0, 1.0, 0.0),
        ("gender", "f", 1, 0.0, 0.0, 0.0, None),
    ]


def test_age_lab_density(spark, store, ward, folder):
    abnormal_labs = [
        (hadm_id, 5, "abnormal")
        for hadm_id, count in {10: 9, 11: 10, 20: 1, 90: 1}.items()
        for _ in range(count)
    ]
    store(
        "labevents",
        "hadm_id itemid flag",
        *abnormal_labs,
        (10, 6, "abnormal"),
        (30, 5, "delta"),
    )
    assert collect_sorted_rows(bias.age_lab_density(spark, folder)) == [
        (20, 0, 1),
        (25, 10, 1),
        (85, 0, 1),
    ]


def test_keyword_rates_by_group(spark, store, ward, folder):
    notes = [
        (1, 10, "chest\n pain [**asthma**] insulin"),
        (1, 11, "CHF ok"),
        (1, 11, "fever."),
        (2, 20, None),
        (1, 30, "fever, but filed under another patient"),
    ]
    store(
        "noteevents",
        "row_id category subject_id hadm_id text",
        *[(i, SUMMARY_CATEGORY, *note) for i, note in enumerate(notes)],
    )
    assert collect_sorted_rows(
        bias.keyword_rates_by_group(spark, folder).filter("dimension = 'gender'")
    ) == [
        ("gender", "F", 2, 5, 200.0, 400.0, 200.0),
        ("gender", "UNKNOWN", 1, 0, None, None, None),
    ]


def test_split_leakage(spark, store, folder):
    store("frozen_splits", "subject_id split", (1, "train"), (2, "test"), (3, "train"))
    rows = [
        (10, 1),
        (10, 2),
        (10, 2),
        (20, 1),
        (20, 3),
        (30, 9),
        (30, None),
        (40, 1),
        (None, 1),
        (None, 2),
    ]
    store("feature_extract", "hadm_id subject_id", *rows)
    assert collect_sorted_rows(splits.split_leakage(spark, folder)) == [
        (10, 3, 2, 0, ["test", "train"], True),
        (20, 2, 2, 0, ["train"], False),
        (30, 2, 1, 2, [], False),
    ]


def test_split_feature_balance(spark, store, folder):
    def collect_balance_rows():
        return collect_sorted_rows(
            splits.split_feature_balance(spark, folder).filter(
                "feature IN ('chars_per_token', 'sentences')"
            )
        )

    rows = [
        (1, math.nan, 7),
        (1, 4.0, 7),
        (2, math.inf, 1),
        (2, 10.0, None),
        (9, 99.0, 99),
    ]
    store("feature_extract", "subject_id chars_per_token sentences", *rows)
    store("frozen_splits", "subject_id split", (1, "train"), (2, "val"), (3, "test"))
    assert collect_balance_rows() == [
        ("val", "chars_per_token", 2, 5.0, 2.0, 1.5),
        ("val", "sentences", 2, 0.5, 7.0, 0.0),
    ]
    store("frozen_splits", "subject_id split", (2, "val"))
    assert collect_balance_rows()[0] == ("val", "chars_per_token", 2, 5.0, None, 0.0)


def test_one_to_one_violations(spark, store, folder):
    store(
        "cohort_extract",
        "hadm_id subject_id",
        *[(1, 1), (2, 1), (None, 1)] * 2,
        (3, 1),
        (4, 1),
        (4, 2),
    )
    store(
        "feature_extract",
        "hadm_id subject_id",
        *[(2, 1), (3, 1), (5, None)] * 3,
        (4, 1),
    )
    assert collect_sorted_rows(quality.one_to_one_violations(spark, folder)) == [
        (1, 1, 2, 0, 0, "cohort"),
        (2, 1, 2, 3, 6, "both"),
        (3, 1, 1, 3, 3, "features"),
    ]


def test_patient_main_admission_type(spark, store, folder):
    admissions = [
        *[(1, "B", EARLY), (1, None, LATE), (1, "UNKNOWN", None)],
        *[(2, "A", None), (2, "B", LATE)],
        *[(3, "b", EARLY), (3, "B", EARLY)],
    ]
    store(
        "admissions",
        "hadm_id subject_id admission_type admittime",
        *[(i, *admission) for i, admission in enumerate(admissions)],
    )
    assert collect_sorted_rows(splits.patient_main_admission_type(spark, folder)) == [
        (1, "UNKNOWN", 2, 3),
        (2, "B", 1, 2),
        (3, "b", 1, 2),
    ]
