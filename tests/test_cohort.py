"""Tests for building, storing and refreshing the cohort. All records are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from chartprep.errors import DuplicateKeyError
from chartprep.operators import cohort
from chartprep.operators.joins import join_one_to_one
from chartprep.plans.acquire import acquire
from chartprep.plans.refresh import correct, read_refreshed_cohort, refresh
from chartprep.sources.schemas import TABLE_SCHEMAS
from chartprep.sources.store import get_current_version, read_table
from chartprep.sources.tables import Hospital
from tests.helpers import read_csv_records, collect_sorted_rows, load_json


def make_summary_row(row_id, subject_id, hadm_id, text):
    return row_id, subject_id, hadm_id, None, "Discharge summary", text


def make_lab_row(hadm_id, itemid, day=None, flag=None):
    return hadm_id, itemid, "1", None, flag, day and datetime(2121, 1, day)


@pytest.fixture
def source(table):
    return lambda name, *rows: table(TABLE_SCHEMAS[name], *rows)


@pytest.fixture
def hospital(source):
    """Return source tables with admissions 10 to 40 for patient 1.

    One note references nonexistent admission 5, and the longest note for admission 40 references patient 2.
    """
    notes = [
        make_summary_row(1, 1, None, "no stay"),
        make_summary_row(2, 1, 5, "unknown stay"),
        make_summary_row(4, 1, 10, "[**x**]tie B"),
        make_summary_row(3, 1, 10, "[**x**]tie A"),
        make_summary_row(5, 1, 20, None),
        make_summary_row(6, 1, 20, ""),
        make_summary_row(7, 1, 30, 'said "ok",\r\nthen left'),
        make_summary_row(8, 1, 40, "short"),
        make_summary_row(9, 2, 40, "wrong patient"),
    ]
    return Hospital(
        source("noteevents", *notes),
        source(
            "admissions",
            *[
                (hadm_id, 1, *"abcde", datetime(2121, 1, 1))
                for hadm_id in (10, 20, 30, 40)
            ],
        ),
        source("patients", (1, "F", datetime(2100, 6, 1)), (2, "M", None)),
        source(
            "labevents",
            make_lab_row(10, 1, 2, "abnormal"),
            make_lab_row(10, 99, 1),
            make_lab_row(None, 1, 1),
        ),
        source("d_labitems", (1, "Sodium"), (2, "Urea")),
        source("diagnoses_icd", (10, "0401", 1)),
    )


def test_cohort_has_longest_note_and_aggregates_per_admission(hospital):
    columns = [
        "hadm_id",
        "cleaned_text",
        "original_length",
        "lab_summary",
        "total_labs",
        "top_diagnoses",
    ]
    assert collect_sorted_rows(cohort.build_cohort(hospital), *columns) == [
        (10, "tie A", 12, "Sodium", 1, "0401"),
        (20, "", 0, None, None, None),
        (30, 'said "ok",\r\nthen left', 21, None, None, None),
    ]


@pytest.mark.parametrize(
    ("limit", "stays"), [(0, []), (1, []), (3, [10, 20]), (99, [10, 20, 30])]
)
def test_limit_counts_unmatched_ids_but_not_null_ids(hospital, limit, stays):
    assert collect_sorted_rows(cohort.build_cohort(hospital, limit), "hadm_id") == [
        (hadm_id,) for hadm_id in stays
    ]


def test_lab_summary_skips_null_labels_and_sorts_null_timestamps_last(source):
    items = source(
        "d_labitems",
        (1, "late"),
        (2, None),
        (3, "shared"),
        (4, "shared"),
        (5, "tied"),
        (6, "cut"),
    )
    labs = source(
        "labevents",
        make_lab_row(1, 1),
        make_lab_row(1, 6),
        make_lab_row(1, 2, 1),
        make_lab_row(1, 5, 2),
        make_lab_row(1, 4, 2),
        make_lab_row(1, 3, 3),
        make_lab_row(2, 2, 1),
    )
    assert collect_sorted_rows(cohort.summarize_labs(labs, items, listed=3)) == [
        (1, "shared; tied; late", 0, 6),
        (2, "", 0, 1),
    ]


def test_diagnosis_summary_skips_null_codes_but_keeps_empty_strings(source):
    rows = [
        (1, None, 1),
        (1, "z", 2),
        (1, "z", 3),
        (1, "a", 4),
        (2, None, None),
        (3, "b", None),
        (3, "", 1),
    ]
    assert collect_sorted_rows(
        cohort.summarize_diagnoses(source("diagnoses_icd", *rows))
    ) == [(1, "z, a", 4), (2, "", 0), (3, ", b", 1)]


def test_one_to_one_join_rejects_duplicate_keys_on_either_side(table):
    unique_df = table("k BIGINT", (1,), (None,), (None,))
    duplicate_df = table("k BIGINT", (2,), (2,))
    assert join_one_to_one(unique_df, unique_df, ["k"]).count() == 1
    for left, right, side in [
        (duplicate_df, unique_df, "left"),
        (unique_df, duplicate_df, "right"),
    ]:
        with pytest.raises(DuplicateKeyError, match=f"{side} side has 2 rows for k=2"):
            join_one_to_one(left, right, ["k"])


def test_acquire_writes_quoted_csv_and_only_warns_on_empty_notes(
    spark, hospital, folder, caplog
):
    acquire(spark, hospital, folder)
    csv_dir = get_current_version(spark, f"{folder}/cohort").folder("csv")
    assert {record["cleaned_text"] for record in read_csv_records(csv_dir)} == {
        "tie A",
        "",
        'said "ok",\r\nthen left',
    }
    assert (
        next(Path(csv_dir).glob("*.csv"))
        .read_text()
        .startswith('"subject_id","hadm_id","cleaned_text"')
    )
    assert load_json(f"{folder}/ingest_report.json")["empty_texts"] == 1
    assert "'is_valid': False" in caplog.text


def test_rerun_overwrites_cohort_only_on_success(spark, hospital, folder):
    acquire(spark, hospital, folder)
    acquire(spark, hospital, folder, limit=2)
    with pytest.raises(DuplicateKeyError):
        acquire(
            spark,
            replace(hospital, patients=hospital.patients.union(hospital.patients)),
            folder,
        )
    assert collect_sorted_rows(read_table(spark, f"{folder}/cohort"), "hadm_id") == [
        (10,)
    ]


def test_builds_cohort_from_catalog_tables(spark, hospital):
    table_names = [
        "noteevents",
        "admissions",
        "patients",
        "labevents",
        "d_labitems",
        "diagnoses_icd",
    ]
    for name, df in zip(table_names, vars(hospital).values(), strict=True):
        df.selectExpr("'unused' AS extra", "*").createOrReplaceGlobalTempView(name)
    catalog_hospital = Hospital.from_catalog(spark, "global_temp")
    assert collect_sorted_rows(
        cohort.build_cohort(catalog_hospital)
    ) == collect_sorted_rows(cohort.build_cohort(hospital))


def test_refresh_is_idempotent_and_failed_merge_leaves_cohort_unchanged(
    spark, source, hospital, folder
):
    initial_rows = collect_sorted_rows(refresh(spark, hospital, folder, "first"))
    notes = source(
        "noteevents",
        make_summary_row(10, 2, 20, "now under another patient"),
        make_summary_row(11, 1, 40, "now under the right one"),
    )
    batch = replace(
        hospital,
        notes=notes,
        labs=source(
            "labevents", make_lab_row(10, 2, 1), make_lab_row(10, 1, 2, "abnormal")
        ),
    )

    # Duplicate patients fail the merge after the batch has been written to both state tables.
    with pytest.raises(DuplicateKeyError):
        refresh(
            spark,
            replace(batch, patients=hospital.patients.union(hospital.patients)),
            folder,
            "second",
        )
    assert collect_sorted_rows(read_refreshed_cohort(spark, folder)) == initial_rows

    merged_df = refresh(spark, batch, folder, "second")
    full_history = replace(
        hospital,
        notes=hospital.notes.union(notes),
        labs=hospital.labs.union(batch.labs),
    )
    assert collect_sorted_rows(merged_df.drop("merge_action")) == collect_sorted_rows(
        cohort.build_cohort(full_history)
    )
    assert collect_sorted_rows(merged_df, "hadm_id", "merge_action") == [
        (10, "updated"),
        (30, "unchanged"),
        (40, "inserted"),
    ]
    assert collect_sorted_rows(
        refresh(spark, batch, folder, "second")
    ) == collect_sorted_rows(merged_df)

    reinsert_batch = replace(
        hospital,
        notes=source("noteevents", make_summary_row(12, 1, 20, "x" * 99)),
        labs=source("labevents"),
    )
    actions = collect_sorted_rows(
        refresh(spark, reinsert_batch, folder, "third"), "hadm_id", "merge_action"
    )
    assert actions == [
        (10, "unchanged"),
        (20, "inserted"),
        (30, "unchanged"),
        (40, "unchanged"),
    ]


def test_corrections_persist_and_are_idempotent(spark, source, hospital, folder):
    def make_corrections(**tables):
        return {
            f"{name}_corrections": source(f"{name}_corrections", *rows)
            for name, rows in tables.items()
        }

    def collect_state(merged_df):
        return collect_sorted_rows(
            merged_df, "hadm_id", "gender", "diagnosis_count", "merge_action"
        )

    diagnosis_changes = [
        (5, 10, "250", 1, None),
        (5, 10, "250", 1, False),
        (5, 10, "struck", 2, True),
        (4, 10, "old", 1, None),
    ]
    first_batch = make_corrections(
        patient=[
            (9, 1, None, None, None),
            (3, 1, "U", None, None),
            (8, None, "X", None, None),
        ],
        admission=[(1, 20, *[None] * 7, True), (2, 40, 2, *[None] * 7)],
        diagnosis=diagnosis_changes,
    )
    with pytest.raises(FileNotFoundError):
        correct(spark, hospital, first_batch, folder)
    initial_state = collect_state(refresh(spark, hospital, folder, "history"))
    with pytest.raises(DuplicateKeyError):
        correct(
            spark,
            replace(
                hospital, admissions=hospital.admissions.union(hospital.admissions)
            ),
            first_batch,
            folder,
        )
    assert collect_state(read_refreshed_cohort(spark, folder)) == initial_state

    expected = [
        (10, None, 2, "updated"),
        (30, None, None, "updated"),
        (40, "M", None, "inserted"),
    ]
    assert [
        collect_state(correct(spark, hospital, first_batch, folder)) for _ in range(2)
    ] == [expected] * 2

    second_batch = make_corrections(
        patient=[(7, 1, "older", None, None), (10, 2, None, None, True)],
        diagnosis=diagnosis_changes,
    )
    assert collect_state(correct(spark, hospital, second_batch, folder)) == [
        (*row[:3], "unchanged") for row in expected[:2]
    ]
    lab_batch = replace(
        hospital,
        notes=source("noteevents"),
        labs=source("labevents", make_lab_row(10, 2)),
    )
    assert collect_state(refresh(spark, lab_batch, folder, "new lab"))[0] == (
        10,
        None,
        2,
        "updated",
    )
