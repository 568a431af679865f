"""Tests for late-arriving data, query restarts and replayed batches. All records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from chartprep.errors import MissingColumnsError
from chartprep.operators.scaling import Scaler
from chartprep.operators.validation import ValidationRules
from chartprep.presets import Bounds
from chartprep.sources import store
from chartprep.sources.keyed import KeyedTable
from chartprep.sources.schemas import TABLE_SCHEMAS
from chartprep.streaming import features, monitors, notes
from chartprep.streaming.io import append_stream, read_parquet_stream
from chartprep.streaming.replay import replay
from tests.helpers import collect_sorted_rows


class FileStreamSource:
    """A streaming source backed by a folder of Parquet files."""

    def __init__(self, spark, table, path, schema):
        self.send = (
            lambda *rows: table(schema, *rows)
            .coalesce(1)
            .write.mode("append")
            .parquet(str(path))
        )
        path.mkdir()
        self.stream = read_parquet_stream(spark, str(path), schema)


@pytest.fixture
def inbox(spark, table, tmp_path):
    return lambda name, schema=None: FileStreamSource(
        spark, table, tmp_path / name, schema or TABLE_SCHEMAS[name]
    )


@pytest.fixture
def output(folder):
    return f"{folder}/output"


def make_summary_row(row_id, hadm_id, text, timestamp=None):
    return row_id, 1, hadm_id, timestamp, "Discharge summary", text


def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, table, inbox, output, monkeypatch
):
    labs_source = inbox("labevents")
    lab_items_df = table(TABLE_SCHEMAS["d_labitems"], (1, "Sodium"))
    abnormal_row = (7, 1, "1", None, "abnormal", None)
    original_upsert = KeyedTable.upsert

    def crash_after_upsert(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("lost before the batch was acknowledged")

    labs_source.send(abnormal_row, abnormal_row)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        monitors.track_lab_counts(
            labs_source.stream, lab_items_df, output
        ).awaitTermination()
    labs_source.send(abnormal_row, (7, 1, "1", None, None, datetime(2121, 1, 1)))
    monitors.track_lab_counts(
        labs_source.stream, lab_items_df, output
    ).awaitTermination()
    assert collect_sorted_rows(monitors.lab_count_table(output).read(spark)) == [
        (7, 4, 3, 0.75, datetime(2121, 1, 1))
    ]


def test_longest_summary_breaks_ties_by_lowest_row_id_across_batches(
    spark, inbox, output
):
    notes_source = inbox("noteevents")
    query = notes.track_longest_summaries(
        notes_source.stream, output, every="100 milliseconds"
    )
    try:
        for note, expected_row_id in [
            (make_summary_row(9, 7, None), 9),
            (make_summary_row(5, 7, "abc"), 5),
            (make_summary_row(2, 7, "xyz"), 2),
            (make_summary_row(1, 7, "a"), 2),
        ]:
            notes_source.send(note)
            query.processAllAvailable()
            assert collect_sorted_rows(
                notes.longest_summary_table(output).read(spark), "hadm_id", "row_id"
            ) == [(7, expected_row_id)]
    finally:
        query.stop()


def test_late_note_updates_its_event_time_month(spark, table, inbox, output):
    notes_source = inbox("noteevents")
    patients_df = table(TABLE_SCHEMAS["patients"], (1, "F", None))
    for year, length in [(2121, 1), (2124, 9), (2121, 3), (2121, 5)]:
        notes_source.send(
            make_summary_row(length, 7, "x" * length, datetime(year, 1, 31, 23, 59))
        )
        monitors.track_monthly_lengths(
            notes_source.stream, patients_df, output
        ).awaitTermination()
    monthly_stats = collect_sorted_rows(
        monitors.monthly_length_table(output).read(spark),
        "month_start",
        "note_count",
        "mean_length",
        "std_length",
    )
    assert monthly_stats == [
        (date(2121, 1, 1), 3, 3.0, 2.0),
        (date(2124, 1, 1), 1, 9.0, None),
    ]


@pytest.mark.parametrize(
    "stop_after", [None, "output_stays", "output", "output_waiting"]
)
def test_notes_join_admissions_exactly_once_in_either_arrival_order(
    spark, table, inbox, output, monkeypatch, stop_after
):
    notes_source = inbox("noteevents")
    admissions_source = inbox("admissions")
    patients_df = table(TABLE_SCHEMAS["patients"], (1, "F", None))
    original_commit = store.commit

    def run_query():
        notes.pair_with_admissions(
            admissions_source.stream, notes_source.stream, patients_df, output
        ).awaitTermination()

    def crash_after_commit(session, version):
        original_commit(session, version)
        if version.table.endswith(stop_after):
            raise OSError("lost before the batch was acknowledged")

    admissions_source.send((10, 1, *[None] * 6))
    notes_source.send(
        make_summary_row(1, 20, "early"), make_summary_row(0, 30, "never admitted")
    )
    run_query()
    admissions_source.send((20, 1, *[None] * 6))
    notes_source.send(*[make_summary_row(row_id, 10, None) for row_id in range(2, 30)])
    if stop_after:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(store, "commit", crash_after_commit)
            run_query()
    run_query()
    assert collect_sorted_rows(
        notes.append_only_table(output).read(spark), "row_id", "hadm_id"
    ) == [(1, 20), *[(row_id, 10) for row_id in range(2, 30)]]
    assert collect_sorted_rows(
        notes.append_only_table(f"{output}_stays").read(spark), "hadm_id"
    ) == [(10,), (20,)]
    assert collect_sorted_rows(
        store.read_table(spark, f"{output}_waiting"), "row_id"
    ) == [(0,)]


def test_admission_join_supports_processing_time_trigger(spark, table, inbox, output):
    notes_source = inbox("noteevents")
    admissions_source = inbox("admissions")
    patients_df = table(TABLE_SCHEMAS["patients"], (1, "F", None))
    query = notes.pair_with_admissions(
        admissions_source.stream,
        notes_source.stream,
        patients_df,
        output,
        every="100 milliseconds",
    )
    try:
        notes_source.send(make_summary_row(1, 10, "text"))
        admissions_source.send((10, 1, *[None] * 6))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        notes.append_only_table(output).read(spark),
        "row_id",
        "gender",
        "original_length",
    ) == [(1, "F", 4)]


def test_rows_are_accepted_or_quarantined_with_all_columns(spark, inbox, output):
    features_source = inbox(
        "features", "row_id BIGINT, size BIGINT, adm_a TINYINT, remark STRING"
    )
    with pytest.raises(MissingColumnsError):
        features.screen_features(
            features_source.stream, f"{output}/accepted", f"{output}/quarantine"
        )
    features_source.send((1, 5, 1, "sound"), (2, 0, None, "faulty"))
    rules = ValidationRules(critical_columns=["size"], bounds={"size": Bounds(1, 9)})
    for query in features.screen_features(
        features_source.stream,
        f"{output}/accepted",
        f"{output}/quarantine",
        rules=rules,
    ):
        query.awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{output}/accepted")) == [
        (1, 5, 1, "sound")
    ]
    failed_checks = ["adm_a__nan", "adm_a__nonbinary", "size__bad"]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        (2, 0, None, "faulty", 1, 1, failed_checks)
    ]


def test_scaling_requires_all_fitted_feature_columns(
    spark, table, inbox, folder, output
):
    Scaler(["size"], 2, {"size": 1.0}, {"size": 2.0}).save(spark, folder)
    with pytest.raises(MissingColumnsError, match="size"):
        features.scale_new_patients(
            inbox("features", "subject_id BIGINT").stream,
            table("subject_id BIGINT"),
            folder,
            output,
        )


@pytest.mark.parametrize("file_count", [1, 63, 70])
def test_replay_processes_new_rows_on_each_run(spark, folder, output, file_count):
    spark.range(0, 140, 1, file_count).write.parquet(f"{folder}/history.parquet")
    queries = []
    replay(
        spark,
        folder,
        ["history"],
        lambda stream_df: queries.append(append_stream(stream_df, output))
        or queries[-1],
    )
    rows_per_run = [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ]
    assert len(rows_per_run) == 3 and min(rows_per_run) > 30
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (row_id,) for row_id in range(140)
    ]
