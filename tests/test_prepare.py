"""Tests for preparing new stays from saved preprocessing state. All records are synthetic."""

from pathlib import Path

import pytest

from chartprep.cli import main
from chartprep.errors import MissingColumnsError
from chartprep.operators.scaling import Scaler
from chartprep.plans.prepare import Preparation, fit_preparation, prepare_stays
from chartprep.sources.store import read_table
from tests.helpers import collect_sorted_rows

STAYS_SCHEMA = "subject_id BIGINT, hadm_id BIGINT, cleaned_text STRING, gender STRING, age_at_admission STRING"
NOTE = "no fever " * 9


@pytest.fixture
def fit(spark, table, folder):
    stays = table(
        STAYS_SCHEMA,
        (1, 10, NOTE, "F", "30"),
        (2, 20, NOTE, "M", "50"),
        (3, 30, NOTE, "X", "90"),
    )
    assignment = table(
        "subject_id BIGINT, split STRING", (1, "train"), (2, "train"), (3, "val")
    )
    return lambda **kwargs: fit_preparation(
        spark, stays, assignment, f"{folder}/state", **kwargs
    )


def test_prepare_stays_applies_training_columns_and_scaling(spark, table, fit, folder):
    state = fit()
    new_stays = table(
        STAYS_SCHEMA, (9, 90, f" {NOTE}", "X", "60.5"), (9, 91, "stub", "F", "1")
    )
    prepared = prepare_stays(spark, new_stays, f"{folder}/state", folder)
    assert prepared.columns == [
        "subject_id",
        "hadm_id",
        "cleaned_text",
        *state.scaler.features,
    ]
    assert collect_sorted_rows(prepared, "cleaned_text", *prepared.columns[-3:]) == [
        (NOTE.strip(), 2.0, -1.0, -1.0)
    ]
    with pytest.raises(MissingColumnsError, match="age_at_admission"):
        prepare_stays(
            spark, new_stays.drop("age_at_admission"), f"{folder}/state", folder
        )


def test_state_is_replaced_atomically(spark, fit, folder, monkeypatch):
    def fit_with_injected_failure():
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Scaler, "save", lambda *args: 1 / 0)
            fit(one_hot_sizes={"gender": 1})

    fit_with_injected_failure()
    assert Path(folder, "state/v00000001/vocabulary.json").exists()
    with pytest.raises(FileNotFoundError):
        Preparation.current(spark, f"{folder}/state")
    state = fit()
    fit_with_injected_failure()
    assert Preparation.current(spark, f"{folder}/state") == state


def test_cli_forwards_one_hot_sizes(spark, tiny_dir, folder):
    stays_path = f"{tiny_dir}/cohort_extract.parquet"
    assignment_path = f"{tiny_dir}/frozen_splits.parquet"
    assert (
        main(
            [
                "fit-preparation",
                stays_path,
                assignment_path,
                f"{folder}/state",
                "--one-hot-sizes",
                "ethnicity=1",
            ]
        )
        == 0
    )
    assert main(["prepare", stays_path, f"{folder}/state", folder]) == 0
    assert (
        sum(
            name.startswith("eth_")
            for name in read_table(spark, f"{folder}/prepared").columns
        )
        == 2
    )
