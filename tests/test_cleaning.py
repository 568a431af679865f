"""Tests for the note cleaning job. All notes are synthetic."""

import pytest

from chartprep.errors import MissingColumnsError
from chartprep.operators.cleaning import clean_notes
from chartprep.plans.preprocess import preprocess
from chartprep.sources.store import get_current_version, read_table
from chartprep.sources.tables import read_source
from tests.helpers import read_csv_records, collect_sorted_rows, load_json

RAW_SCHEMA = "row_id BIGINT, hadm_id BIGINT, cleaned_text STRING"


def test_drops_short_notes_before_deduplicating_and_treats_null_keys_as_equal(table):
    raw_df = table(
        RAW_SCHEMA,
        (1, 7, "s" * 49 + "  "),
        (3, 7, "c" * 50),
        (2, 7, "b" * 50),
        (5, None, "e" * 50),
        (4, None, "d" * 50),
    )
    assert collect_sorted_rows(clean_notes(raw_df)) == [
        (7, "b" * 50, 50, 1),
        (None, "d" * 50, 50, 1),
    ]


def test_clean_notes_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_notes(read_source(spark, awkward_dir, "cohort_extract"))
    assert collect_sorted_rows(clean_notes(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_preprocess_reads_multiline_csv_and_reconciles_row_counts(
    spark, tmp_path, folder, caplog
):
    note = 'Line one, with ""quotes"" and a back\\slash\nand a second line of the note'
    lines = [
        "hadm_id,cleaned_text,language,total_labs",
        f'7.0,"{note}",NA,12.0',
        f'7,"{note} again",,1',
        "8,stub,,",
        f'9,"{note}",,x',
    ]
    (tmp_path / "raw.csv").write_bytes("\r\n".join([*lines, ""]).encode())

    cleaned_df = preprocess(spark, f"{folder}/raw.csv", folder)
    expected_text = (
        'Line one, with "quotes" and a back\\slash and a second line of the note'
    )
    assert collect_sorted_rows(
        cleaned_df, "hadm_id", "cleaned_text", "language", "total_labs"
    ) == [(7, expected_text, "NA", 12), (9, expected_text, "UNKNOWN", None)]
    assert read_table(spark, f"{folder}/deduplicated").count() == 2
    assert (
        len(
            read_csv_records(
                get_current_version(spark, f"{folder}/cleaned").folder("csv")
            )
        )
        == 2
    )

    report = load_json(f"{folder}/cleaning_report.json")
    failed_checks = [
        check["check_name"]
        for check in report.pop("health_checks")
        if not check["passed"]
    ]
    assert report == {
        "rows_in": 4,
        "dropped_short": 1,
        "dropped_duplicates": 1,
        "rows_out": 2,
    }
    assert failed_checks == ["mean_tokens"] and "mean_tokens failed" in caplog.text


def test_preprocess_requires_only_text_column(spark, table, folder):
    assert (
        preprocess(
            spark, table("cleaned_text STRING", ("a" * 50,), ("a" * 50,)), folder
        ).count()
        == 2
    )
    checks = load_json(f"{folder}/cleaning_report.json")["health_checks"]
    assert {"check_name": "missing_columns", "observed": 1, "passed": False} in checks
    with pytest.raises(MissingColumnsError, match="cleaned_text"):
        preprocess(spark, table("hadm_id BIGINT", (1,)), folder)


def test_deduplication_prefers_first_file_by_name_regardless_of_size(
    spark, tmp_path, folder
):
    (tmp_path / "raw").mkdir()
    for file_index, text_length in enumerate([60, 5_000]):
        (tmp_path / f"raw/part-{file_index}.csv").write_text(
            f"hadm_id,cleaned_text\n7,{'x' * text_length}\n7,{'y' * 70}\n"
        )
    assert collect_sorted_rows(
        preprocess(spark, f"{folder}/raw", folder), "text_chars"
    ) == [(60,)]
