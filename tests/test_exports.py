"""Tests that fixed-path exports stay consistent for downstream tools after reruns, failures and process kills."""

import json
import math
import shutil
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartprep.cli import UNUSABLE_INPUT, main
from chartprep.errors import MissingColumnsError
from chartprep.operators.splitting import SplitRatios
from chartprep.plans.bias import analyze_bias, report_bias
from chartprep.plans.chain import ChainSettings, run_pipeline
from chartprep.plans.preprocess import preprocess
from chartprep.plans.split import read_exported_splits, split, split_linked
from chartprep.plans.structure import structure
from chartprep.plans.validate import validate
from chartprep.presets import SPLITS
from chartprep.sources import files
from chartprep.sources.reports import JsonObjectRows, write_report
from chartprep.sources.store import (
    Exports,
    PartitionSpec,
    read_table,
    require_version,
    stage_empty_version,
    write_table,
)
from tests.helpers import read_csv_records, collect_sorted_rows, load_json


class InjectedFailure(Exception):
    """Raised to simulate a failure that interrupts a job."""


def stop_at(patch, function_name, should_fail):
    """Patch a ``files`` function to raise when ``should_fail`` is true for its last path argument."""
    original = getattr(files, function_name)

    def wrapper(spark, *args):
        if should_fail([arg for arg in args if isinstance(arg, str)][-1]):
            raise InjectedFailure
        original(spark, *args)

    patch.setattr(files, function_name, wrapper)


@pytest.fixture
def stays(spark):
    """Return a factory that builds a DataFrame with the given number of stays, one per patient."""
    columns = [
        "id AS subject_id",
        "id AS hadm_id",
        "if(id % 4 = 0, 'F', 'M') AS gender",
        "'A' AS ethnicity",
        "'B' AS insurance",
        "40L AS age_at_admission",
        "-id AS text_chars",
        "0L AS abnormal_lab_count",
    ]
    return lambda num_rows: spark.range(0, num_rows, 1, 2).selectExpr(*columns)


def verify_exported_splits(folder):
    """Count rows per split with a plain CSV reader, assert that the counts match the report, and return them."""
    row_counts = [len(read_csv_records(f"{folder}/{name}.csv")) for name in SPLITS]
    assert row_counts == [
        load_json(f"{folder}/split_report.json")["splits"][name]["row_count"]
        for name in SPLITS
    ]
    return row_counts


@pytest.mark.parametrize(
    ("job", "formats"),
    [(split, ["csv"]), (split, ["parquet", "csv"]), (split_linked, ["csv"])],
)
def test_reruns_export_splits_to_same_paths(spark, stays, folder, job, formats):
    first_run_rows = collect_sorted_rows(job(spark, stays(20), folder, formats=formats))
    assert verify_exported_splits(folder) == [14, 3, 3]
    second_run_df = job(
        spark, stays(10), folder, SplitRatios(0.6, 0.4, 0), formats=formats
    )
    assert verify_exported_splits(folder) == [6, 4, 0]
    train_ids = duckdb.sql(
        f"SELECT subject_id FROM '{folder}/train.csv/*.csv' ORDER BY 1"
    ).fetchall()
    assert train_ids == collect_sorted_rows(
        second_run_df.filter("split = 'train'"), "subject_id"
    )
    assert (
        duckdb.read_csv(f"{folder}/test.csv/*.csv", header=True).columns[:8]
        == stays(0).columns
    )

    first_version = require_version(spark, f"{folder}/splits", 1)
    assert collect_sorted_rows(first_version.read(spark)) == first_run_rows
    assert (
        load_json(first_version.locate("split_report.json"))["splits"]["all"][
            "row_count"
        ]
        == 20
    )


def test_failed_data_or_report_write_preserves_previous_export(
    spark, stays, folder, monkeypatch
):
    split(spark, stays(20), folder, formats=["csv"])
    failing_df = stays(40).withColumn(
        "note", F.when(F.col("hadm_id") == 39, F.raise_error("stop")).otherwise("fine")
    )
    with pytest.raises(PySparkException):
        split(spark, failing_df, folder, formats=["csv"])
    assert verify_exported_splits(folder) == [14, 3, 3]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        stop_at(patch, "write_bytes", lambda path: path.endswith("split_report.json"))
        split(spark, stays(40), folder, formats=["csv"])
    assert verify_exported_splits(folder) == [14, 3, 3]
    split(spark, stays(40), folder, formats=["csv"])
    assert verify_exported_splits(folder) == [28, 6, 6]


@pytest.mark.parametrize(
    "is_killed", [False, True], ids=["one rename fails", "the process is killed"]
)
def test_interrupted_commit_never_mixes_exports_from_two_runs(
    spark, table, folder, monkeypatch, is_killed
):
    def export(run_id):
        df = table("part STRING, run BIGINT", ("a", run_id), ("b", run_id)).coalesce(1)
        write_table(
            df,
            f"{folder}/table",
            ["csv"],
            PartitionSpec("part", "ab"),
            save_state=lambda session, root: files.write_json(
                session, f"{root}/report.json", run_id
            ),
            exports=Exports.into(folder, "report.json", formats=["csv"]),
        )

    def read_run_ids():
        run_ids = [
            int(record["run"])
            for partition in "ab"
            for record in read_csv_records(f"{folder}/{partition}.csv")
        ]
        return run_ids + [load_json(path) for path in Path(folder).glob("report.json")]

    export(0)
    # Fail each of the nine renames in turn: two save files, three move the old exports out,
    # one switches the current version, and three move the new exports in.
    for failing_step in range(1, 10):
        previous_run_ids, rename_counter = read_run_ids(), count(1)
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            for function_name in ("move", "replace_file"):
                stop_at(
                    patch,
                    function_name,
                    lambda _: next(rename_counter)
                    in range(failing_step, 99 if is_killed else failing_step + 1),
                )
            export(failing_step)
        if is_killed:
            assert len(set(read_run_ids())) <= 1 and (
                len(read_run_ids()) == 3 or not Path(folder, "report.json").exists()
            )
            assert read_table(spark, f"{folder}/table").count() == 2
            if failing_step % 2:
                assert main(["restore-exports", f"{folder}/table"]) == 0
            else:
                stage_empty_version(spark, f"{folder}/table")
        assert read_run_ids() == (
            previous_run_ids if failing_step <= 6 else [failing_step] * 3
        )


@pytest.mark.parametrize(
    "last_file", ["_report.json", "_manifest.json", "_current.json"]
)
def test_reports_are_committed_with_their_tables(
    spark, stays, folder, monkeypatch, last_file
):
    jobs = [
        lambda df: split(spark, df, folder),
        lambda df: validate(
            spark, df, f"{folder}/checks/report.json", f"{folder}/issues"
        ),
        lambda df: report_bias(spark, df, f"{folder}/bias"),
    ]

    def read_row_counts():
        by_ethnicity = load_json(f"{folder}/bias/bias_report.json")["groups"][
            "ethnicity"
        ]
        return {
            sum(verify_exported_splits(folder)),
            read_table(spark, f"{folder}/splits").count(),
            load_json(f"{folder}/checks/report.json")["metrics"]["range_text_chars"],
            read_table(spark, f"{folder}/issues").count(),
            len(read_csv_records(f"{folder}/issues.csv")),
            by_ethnicity["A"]["row_count"],
            read_table(spark, f"{folder}/bias/bias_groups")
            .filter("group_value = 'A'")
            .first()
            .row_count,
        }

    for job in jobs:
        job(stays(5))
    summary = read_csv_records(f"{folder}/bias")
    for job in jobs:
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            stop_at(patch, "replace_file", lambda path: path.endswith(last_file))
            job(stays(8))
    assert read_row_counts() == {5} and read_csv_records(f"{folder}/bias") == summary
    for job in jobs:
        job(stays(8))
    assert read_row_counts() == {8} and read_csv_records(f"{folder}/bias") != summary


def test_bias_plot_data_is_exported_to_fixed_paths(spark, stays, folder):
    for length in (100, 200):
        analyze_bias(spark, stays(8).withColumn("text_chars", F.lit(length)), folder)
        for name in ("length_by_gender", "length_by_ethnicity"):
            medians = {
                row["observed"]
                for row in read_csv_records(f"{folder}/{name}.csv")
                if row["statistic"] == "median"
            }
            assert medians == {f"{length}.0"}
        assert read_csv_records(f"{folder}/labs_by_age.csv")


def test_structured_note_exports_are_committed_with_their_report(
    spark, table, folder, monkeypatch
):
    def run_structure(allergy):
        schema = "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, category STRING, text STRING"
        notes = table(schema, (1, 1, 1, "Discharge summary", f"Allergies: {allergy}"))
        structure(
            spark,
            notes,
            table("abbreviation STRING, expansion STRING", ("pcn", "penicillin")),
            folder,
            formats,
        )

    def read_exported_allergies():
        patterns = [
            f"{folder}/structured.{file_format}/*.{file_format}"
            for file_format in formats
        ]
        return [
            duckdb.sql(f"SELECT allergies FROM '{pattern}'").fetchall()
            for pattern in patterns
        ]

    formats = ["parquet", "csv"]
    run_structure("tape")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        stop_at(
            patch, "replace_file", lambda path: path.endswith("structure_report.json")
        )
        run_structure("latex")
    assert read_exported_allergies() == [[("tape",)]] * 2
    run_structure("pcn")
    assert read_exported_allergies() == [[("penicillin",)]] * 2


def test_first_issues_export_never_coexists_with_stale_report(
    spark, stays, folder, monkeypatch
):
    report_path = Path(folder, "report.json")
    validate(spark, stays(0), str(report_path), f"{folder}/issues")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        stop_at(patch, "replace_file", lambda path: path == str(report_path))
        validate(spark, stays(3), str(report_path), f"{folder}/issues")
    assert (
        len(read_csv_records(f"{folder}/issues.csv")) == 3 and not report_path.exists()
    )
    assert (
        main(["restore-exports", f"{folder}/issues"]) == 0
        and load_json(report_path)["metrics"]["rows"] == 3
    )


def test_deduplicated_export_is_committed_with_cleaned_table(
    spark, stays, folder, monkeypatch
):
    def run_preprocess(num_rows):
        preprocess(
            spark,
            stays(num_rows).withColumn("cleaned_text", F.lit("word " * 20)),
            folder,
        )

    def read_row_counts():
        [(deduplicated_count,)] = duckdb.sql(
            f"SELECT count(*) FROM '{folder}/deduplicated.parquet/*.parquet'"
        ).fetchall()
        reported_count = load_json(f"{folder}/cleaning_report.json")["rows_out"]
        return {
            deduplicated_count,
            len(read_csv_records(f"{folder}/cleaned.csv")),
            reported_count,
        }

    run_preprocess(3)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        stop_at(
            patch, "replace_file", lambda path: path.endswith("cleaning_report.json")
        )
        run_preprocess(5)
    assert read_row_counts() == {3}
    run_preprocess(5)
    assert read_row_counts() == {5}


def test_rerun_with_new_report_path_preserves_previous_report(spark, stays, folder):
    for day, num_rows in {"monday": 2, "tuesday": 3}.items():
        validate(spark, stays(num_rows), f"{folder}/{day}.json", f"{folder}/issues")
    assert [
        load_json(f"{folder}/{day}.json")["metrics"]["rows"]
        for day in ("monday", "tuesday")
    ] == [2, 3]


def test_parquet_only_rerun_removes_stale_csv_exports(spark, stays, folder):
    split(spark, stays(20), folder)
    split(spark, stays(10), folder, formats=["parquet"])
    assert not list(Path(folder).glob("*.csv"))


def test_export_does_not_overwrite_unmanaged_files(spark, stays, tmp_path, folder):
    (tmp_path / "val.csv").write_text("somebody else's")
    with pytest.raises(FileExistsError, match="val.csv"):
        split(spark, stays(20), folder)
    assert [path.read_text() for path in tmp_path.iterdir()] == ["somebody else's"]


def test_copied_output_directory_is_independent_of_original(spark, stays, folder):
    split(spark, stays(20), f"file://{folder}/first [1]", formats=["csv"])
    shutil.copytree(f"{folder}/first [1]", f"{folder}/copy")
    split(spark, stays(40), f"{folder}/copy/", formats=["csv"])
    assert (
        verify_exported_splits(f"{folder}/first [1]"),
        verify_exported_splits(f"{folder}/copy"),
    ) == ([14, 3, 3], [28, 6, 6])


def test_cli_stratifies_by_arbitrary_column(spark, stays, folder):
    null_subject_df = stays(3).withColumn("subject_id", F.lit(None).cast("long"))
    stays(40).union(null_subject_df).withColumnRenamed(
        "gender", "sex.at birth"
    ).write.parquet(f"{folder}/stays")
    args = [
        "split",
        f"{folder}/stays",
        f"{folder}/out",
        "--ratios",
        "0.6,0.2,0.2",
        "--stratify",
    ]
    assert (main([*args, "sex.at birth"]), main([*args, "absent"])) == (
        0,
        UNUSABLE_INPUT,
    )
    female_counts = (
        read_exported_splits(spark, f"{folder}/out")
        .filter("stratum = 'F'")
        .groupBy("split", "report_patients")
        .count()
    )
    assert collect_sorted_rows(female_counts) == [
        ("test", 8, 2),
        ("train", 24, 6),
        ("val", 8, 2),
    ]
    report = load_json(f"{folder}/out/split_report.json")
    assert (report["stratified_by"], report["rejected_rows"]) == ("sex.at birth", 3)
    with pytest.raises(MissingColumnsError, match="absent"):
        split(spark, stays(4), folder, stratify="absent")


def test_pipeline_stratifies_by_one_hot_encoded_column(spark, tiny_dir, folder):
    settings = ChainSettings.under(tiny_dir, folder, stratify="insurance")
    run_pipeline(spark, settings)
    patients = (
        read_table(spark, settings.tables["splits"])
        .select("subject_id", "stratum", "split")
        .distinct()
    )
    stratum_counts = (
        patients.groupBy("stratum")
        .agg(F.count("*"), F.count_if(F.col("split") == "val"))
        .collect()
    )
    assert len(stratum_counts) > 2
    assert all(
        name.startswith("ins_") and abs(val_count - 0.15 * size) <= 2
        for name, size, val_count in stratum_counts
    )
    assert (
        load_json(f"{settings.processed_dir}/split_report.json")["stratified_by"]
        == "insurance"
    )


@pytest.mark.parametrize("stratify", [False, "gender"])
def test_counts_rejected_rows_without_separate_count_action(
    spark, stays, folder, monkeypatch, stratify
):
    monkeypatch.setattr(type(stays(0)), "count", None)
    for num_rows in (3, 0):
        split(
            spark,
            stays(num_rows).withColumn("subject_id", F.lit(None).cast("long")),
            folder,
            stratify=stratify,
        )
        assert (
            load_json(f"{folder}/split_report.json")["rejected_rows"],
            verify_exported_splits(folder),
        ) == (num_rows, [0] * 3)


@pytest.mark.parametrize(
    "is_local", [True, False], ids=["plain rename", "overwriting rename"]
)
def test_write_json_replaces_file_atomically(spark, folder, monkeypatch, is_local):
    monkeypatch.setattr(files, "_is_local", lambda file_system: is_local)
    path = f"{folder}/state.json"
    for content in ("first", "second"):
        files.write_json(spark, path, content)
    stop_at(monkeypatch, "replace_file", bool)
    with pytest.raises(InjectedFailure):
        files.write_json(spark, path, "third")
    assert load_json(path) == files.read_json(spark, path) == "second"


def test_json_object_rows_serialize_special_keys_and_values_as_valid_json(
    spark, table, folder
):
    # Synthetic keys that cover JSON escaping edge cases.
    values = {"": 1.5, 'a "b" \\': None, "line\nbreak\0": math.inf, "😀": -0.0}
    df = table("name STRING, value DOUBLE", *values.items()).repartition(3)
    sections = {
        "all": JsonObjectRows(df, "name", "value"),
        "more": [JsonObjectRows(df.limit(0), "name", "value"), math.nan],
    }
    write_report(spark, f"{folder}/report.json", sections)
    assert [path.name for path in Path(folder).iterdir()] == ["report.json"]
    text = Path(folder, "report.json").read_text()
    report = json.loads(text, parse_constant=pytest.fail)
    assert '\n  "all": {\n    "": 1.5,\n' in text and '\n  },\n  "more"' in text
    assert report == {
        "all": {**values, "line\nbreak\0": "Infinity"},
        "more": [{}, "nan"],
    }
