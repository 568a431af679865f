"""Tests for splitting by a saved assignment and verifying copied splits. Notes and data corruption are synthetic."""

import csv
import shutil
from pathlib import Path

import pytest

from chartprep.cli import UNUSABLE_INPUT, VALIDATION_FAILED, main
from chartprep.errors import DuplicateKeyError
from chartprep.operators.splitting import SplitRatios
from chartprep.plans.pack import publish
from chartprep.plans.split import split, split_as_assigned, verify_handover
from chartprep.presets import SPLITS
from chartprep.sources.csv import read_csv_as_text
from chartprep.sources.tables import read_source
from tests.helpers import read_csv_records, collect_sorted_rows, load_json

ASSIGNMENT_SCHEMA = "subject_id BIGINT, split STRING"


def make_stays(spark, num_stays):
    """Build a DataFrame with two stays per patient and multiline notes."""
    note_expr = """'He said "no",\\nthen left ' || id AS text"""
    return spark.range(0, num_stays, 1, 2).selectExpr(
        "id div 2 AS subject_id", "id AS hadm_id", note_expr, "'x' AS malformed"
    )


def patients(folder):
    return {
        name: {
            record["subject_id"] for record in read_csv_records(f"{folder}/{name}.csv")
        }
        for name in SPLITS
    }


def collect_findings_by_split(spark, folder):
    return {
        row.split: row
        for row in verify_handover(spark, str(folder), strict=False).collect()
    }


@pytest.fixture(scope="module")
def sent(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sent")
    split(spark, make_stays(spark, 200), str(folder), checksums=True)
    return folder


@pytest.fixture
def received(sent, tmp_path):
    """Copy only the CSV part files and the split report to a new directory."""
    return Path(
        shutil.copytree(
            sent,
            tmp_path / "copy [1]",
            ignore=shutil.ignore_patterns("splits", ".*", "_*"),
        )
    )


def test_verify_handover_accepts_merged_part_files_and_reordered_rows(
    spark, sent, tmp_path
):
    shutil.copy(sent / "split_report.json", tmp_path)
    assert main(["verify-handover", str(tmp_path)]) == UNUSABLE_INPUT
    for name in SPLITS:
        records = read_csv_records(f"{sent}/{name}.csv")
        with (tmp_path / f"{name}.csv").open("w", newline="") as csv_file:
            writer = csv.DictWriter(
                csv_file, list(records[0]), quoting=csv.QUOTE_ALL, lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(reversed(records))
    assert collect_sorted_rows(verify_handover(spark, str(tmp_path))) == [
        (name, 2 * size, 2 * size, size, size, 0, 0, 0, True, True)
        for name, size in [("test", 15), ("train", 70), ("val", 15)]
    ]


def test_verify_handover_detects_modified_value_truncated_file_and_missing_rows(
    spark, received
):
    corruptions = {
        "train": lambda text: text.replace("then left", "then fell", 1),
        "val": lambda text: text[:-8],
        "test": lambda text: text.splitlines(keepends=True)[0],
    }
    for name, corrupt in corruptions.items():
        part_file = next((received / f"{name}.csv").glob("*.csv"))
        part_file.write_text(corrupt(part_file.read_text()))
    train, val, test = map(collect_findings_by_split(spark, received).get, SPLITS)
    assert (train.row_count, train.malformed_rows, train.checksum_matches) == (
        140,
        0,
        False,
    )
    assert (val.row_count, val.malformed_rows) == (
        30,
        1,
    ) and test.row_count < test.report_rows
    assert not (train.is_intact or val.is_intact or test.is_intact)


def test_part_file_in_wrong_split_is_reported_as_patient_leakage(spark, received):
    shutil.copy(
        next((received / "test.csv").glob("*.csv")), received / "train.csv/stray.csv"
    )
    train, val, test = map(collect_findings_by_split(spark, received).get, SPLITS)
    assert (
        2 * train.shared_patients
        == 2 * test.shared_patients
        == test.shared_admissions
        == train.row_count - 140
        > 0
    )
    assert (train.is_intact, val.is_intact, test.is_intact, test.checksum_matches) == (
        False,
        True,
        False,
        True,
    )
    assert main(["verify-handover", str(received)]) == VALIDATION_FAILED


@pytest.mark.parametrize(("checksums", "matches"), [(True, True), (False, None)])
def test_verify_handover_accepts_empty_splits_and_missing_hadm_id_column(
    spark, folder, checksums, matches
):
    split(
        spark,
        make_stays(spark, 6).drop("hadm_id"),
        folder,
        SplitRatios(1.0, 0.0, 0.0),
        formats=["csv"],
        checksums=checksums,
    )
    actual = collect_sorted_rows(
        verify_handover(spark, folder), "row_count", "checksum_matches", "is_intact"
    )
    assert actual == [(0, matches, True), (0, matches, True), (6, matches, True)]


def test_read_csv_as_text_handles_bom_and_multiline_header(spark, tmp_path):
    (tmp_path / "a, b.csv").write_bytes('\ufeffid,"two\nlines",\n007,x,y\n'.encode())
    [row] = read_csv_as_text(spark, str(tmp_path / "a, b.csv")).collect()
    assert row.asDict() == {"id": "007", "two\nlines": "x", "unnamed": "y"}


def test_checksums_require_csv_format(spark, folder):
    with pytest.raises(ValueError, match="CSV"):
        split(spark, make_stays(spark, 6), folder, formats=["parquet"], checksums=True)


def test_split_as_assigned_reuses_previous_splits_and_rejects_new_patients(
    spark, sent, folder
):
    assert (
        split_as_assigned(
            spark, make_stays(spark, 260), f"{sent}/splits", folder
        ).count()
        == 200
    )
    assert (
        patients(folder) == patients(sent)
        and load_json(f"{folder}/split_report.json")["rejected_rows"] == 60
    )


def test_conflicting_assignment_raises_and_preserves_previous_export(
    spark, table, folder
):
    pairs = [
        (0, "train"),
        (0, "train"),
        (0, None),
        (1, "holdout"),
        (2, "test"),
        (None, "val"),
    ]
    split_as_assigned(
        spark, make_stays(spark, 8), table(ASSIGNMENT_SCHEMA, *pairs), folder, ["csv"]
    )
    with pytest.raises(DuplicateKeyError, match="subject_id=2 in 2 splits"):
        split_as_assigned(
            spark,
            make_stays(spark, 8),
            table(ASSIGNMENT_SCHEMA, *pairs, (2, "train")),
            folder,
            ["csv"],
        )
    assert patients(folder) == {"train": {"0"}, "val": set(), "test": {"2"}}
    assert load_json(f"{folder}/split_report.json")["rejected_rows"] == 4


def test_publish_deduplicates_assignments_and_rejects_conflicts(
    spark, table, tiny_dir, folder
):
    features = table(
        "subject_id BIGINT, hadm_id BIGINT, age BIGINT",
        (1, 10, 30),
        (1, 11, 31),
        (2, 12, 50),
    )
    pairs = [(1, "train"), (1, "train"), (2, "test")]
    cohort = read_source(spark, tiny_dir, "cohort_extract")
    published = publish(
        spark, features, table(ASSIGNMENT_SCHEMA, *pairs), cohort, folder
    )
    assert collect_sorted_rows(published, "hadm_id", "split") == [
        (10, "train"),
        (11, "train"),
        (12, "test"),
    ]
    with pytest.raises(DuplicateKeyError):
        publish(
            spark,
            features,
            table(ASSIGNMENT_SCHEMA, *pairs, (1, "test")),
            cohort,
            folder,
        )
