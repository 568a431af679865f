from pathlib import Path

import pytest

from chartprep.errors import MissingColumnsError, ValidationError
from chartprep.operators import integrity, validation
from chartprep.operators.validation import ValidationRules
from chartprep.plans.validate import audit, validate
from chartprep.presets import CRITICAL_FEATURE_COLUMNS, Bounds
from chartprep.sources.store import get_current_version
from tests.helpers import read_csv_records, collect_sorted_rows, load_json


@pytest.fixture
def features(table):
    """Return a factory that builds one feature row per dict of overrides, using valid defaults for other columns."""
    columns = [*CRITICAL_FEATURE_COLUMNS, "adm_urgent"]
    schema = ", ".join(f"{name} BIGINT" for name in columns)
    return lambda *row_overrides: table(
        schema,
        *[[overrides.get(name, 1) for name in columns] for overrides in row_overrides],
    )


@pytest.fixture
def run(spark, folder):
    return lambda source: validate(
        spark, source, f"{folder}/report.json", f"{folder}/issues", strict=True
    )


def test_range_check_supports_exclusive_bounds_and_flags_unparseable_values(table):
    df = table(
        "closed STRING, open STRING",
        *[(value, value) for value in ["0.5", "20", "3", "0.49", "NaN", "x", None]],
    )
    rules = ValidationRules(
        bounds={
            "closed": Bounds(0.5, 20),
            "open": Bounds(0.5, 20, True, True),
            "absent": Bounds(0, 1),
        }
    )
    report = validation.validate(df, rules)
    assert (report.range_issues, report.duplicate_keys) == (
        {"closed": 4, "open": 6},
        None,
    )
    assert validation.find_row_issues(df, rules).count() == 6


def test_null_indicator_counts_as_both_non_binary_and_null(table):
    report = validation.validate(
        table("adm_a DOUBLE", (0.0,), (1.0,), (2.0,), (0.5,), (None,), (float("nan"),))
    )
    assert (report.indicator_columns, report.non_binary_cells, report.null_cells) == (
        1,
        4,
        2,
    )


def test_all_rows_with_duplicate_keys_are_flagged(table):
    keys_df = table("hadm_id BIGINT", (1,), (1,), (1,), (2,), (None,), (None,))
    assert validation.validate(keys_df).duplicate_keys == 3
    assert (
        collect_sorted_rows(validation.find_row_issues(keys_df))
        == [(1, 1)] * 3 + [(None, 1)] * 2
    )


def test_valid_input_produces_report_but_no_issues_table(run, features, folder):
    assert not run(features({}, {"hadm_id": 2})).has_failing_rows
    assert load_json(f"{folder}/report.json")["issues_table"] is None
    assert not Path(f"{folder}/issues").exists()


def test_strict_mode_flags_invalid_values_without_raising(run, spark, features, folder):
    run(features({"text_chars": 0, "adm_urgent": None}, {"hadm_id": 2}))
    [record] = read_csv_records(get_current_version(spark, f"{folder}/issues").folder())
    failed_checks = {
        name for name, value in record.items() if "__" in name and value == "1"
    }
    assert failed_checks == {
        "text_chars__bad",
        "adm_urgent__nonbinary",
        "adm_urgent__nan",
    }


def test_strict_mode_writes_outputs_before_raising(run, features, folder):
    with pytest.raises(ValidationError, match="1 repeats of hadm_id"):
        run(features({}, {}))
    assert Path(f"{folder}/issues").exists()
    with pytest.raises(ValidationError) as exc_info:
        run(features({}).drop("sentences"))
    assert (
        exc_info.value.report.missing_columns
        == load_json(f"{folder}/report.json")["missing_columns"]
        == ["sentences"]
    )


def test_missing_input_raises_file_not_found(run, folder):
    with pytest.raises(FileNotFoundError):
        run(f"{folder}/absent.csv")


def test_quality_score_decreases_with_each_issue(spark, table, folder):
    schema = "subject_id BIGINT, hadm_id BIGINT, cleaned_text STRING"
    valid_rows = [(i, i, "x" * 100) for i in range(3)]

    def compute_score(*rows):
        return integrity.quality_score(table(schema, *rows)).first().quality_score

    assert (compute_score(*valid_rows), compute_score()) == (100, 0)
    assert compute_score(*valid_rows, (9, 9, "short")) == 95
    assert compute_score(*valid_rows, (None, None, None)) == 92.5
    assert compute_score(*valid_rows, (9, 0, "x" * 100)) == 87.5

    audit(spark, table(schema, *valid_rows, valid_rows[0]), folder)
    assert load_json(f"{folder}/integrity_report.json")["scores"]["uniqueness"] == 75
    summary = read_csv_records(
        get_current_version(spark, f"{folder}/integrity_summary").folder()
    )
    assert {"metric": "duplicate_records", "observed": "1"} in summary
    with pytest.raises(MissingColumnsError, match="subject_id"):
        audit(spark, table(schema).drop("subject_id"), folder)


def test_rerun_with_valid_input_clears_previous_issues(run, spark, features, folder):
    run(features({"text_chars": 0}))
    run(features({}))
    version = get_current_version(spark, f"{folder}/issues")
    assert version.read(spark).isEmpty() and not list(Path(version.root).rglob("*.csv"))
    assert not Path(f"{folder}/issues.csv").exists()
