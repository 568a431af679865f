"""Tests for the volume of data that stages shuffle, sort and store. All records are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from chartprep.operators.cohort import summarize_labs
from chartprep.plans.pack import with_cleaned_text
from chartprep.sources import store
from chartprep.sources.store import PartitionSpec, write_table
from tests.helpers import get_executed_plan, collect_sorted_rows, get_shuffled_columns


def read_parquet_codecs(folder):
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in Path(folder).rglob("*.parquet")
    }


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, folder):
    session = spark.newSession()
    write_table(session.range(0, 3, 1, 1), f"{folder}/default")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    write_table(session.range(0, 3, 1, 1), f"{folder}/chosen")
    assert (
        read_parquet_codecs(f"{folder}/default"),
        read_parquet_codecs(f"{folder}/chosen"),
    ) == ({"ZSTD"}, {"SNAPPY"})


def test_partitioned_write_uses_concurrent_writers_and_restores_config(
    spark, table, folder, configure, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = store._write_files
    configure({config_key: "0"})
    monkeypatch.setattr(
        store,
        "_write_files",
        lambda *args: writer_limits.append(spark.conf.get(config_key))
        or original_write(*args),
    )
    rows = [(1, "a"), (2, "b"), (3, "a")]
    stored_df = write_table(
        table("id BIGINT, part STRING", *rows),
        folder,
        ["parquet", "csv"],
        PartitionSpec("part", ["a", "b"]),
    )
    assert (
        collect_sorted_rows(stored_df),
        writer_limits,
        spark.conf.get(config_key),
    ) == (rows, ["3", "3"], "0")


def test_lab_labels_are_not_shuffled(table, capsys):
    lab_rows = [
        (1, 1, 5, None),
        (1, 2, 4, "abnormal"),
        (1, 3, 6, None),
        (1, 9, 1, None),
        (2, 9, 1, None),
    ]
    labs = table(
        "hadm_id BIGINT, itemid BIGINT, charttime BIGINT, flag STRING", *lab_rows
    )
    items = table(
        "itemid BIGINT, label STRING", (1, "Sodium"), (2, "Urea"), (3, "Sodium")
    )
    summaries = summarize_labs(labs, items)
    shuffles = get_shuffled_columns(summaries, capsys)
    assert len(shuffles) == 2 and not any("label" in columns for columns in shuffles)
    assert collect_sorted_rows(summaries) == [(1, "Urea; Sodium", 1, 3)]


def test_packing_does_not_broadcast_notes(table):
    cleaned_df = table("hadm_id BIGINT, cleaned_text STRING", (1, "pain"), (3, "fever"))
    packed_df = with_cleaned_text(table("hadm_id BIGINT", (1,), (2,)), cleaned_df)
    assert "Broadcast" not in get_executed_plan(packed_df)
    assert collect_sorted_rows(packed_df) == [(1, "pain"), (2, None)]
