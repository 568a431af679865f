from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartprep.errors import MissingColumnsError
from chartprep.sources import files
from chartprep.sources.csv import read_csv, read_external_csv, write_csv
from chartprep.sources.keyed import KeyedTable
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.store import (
    PartitionSpec,
    get_current_version,
    read_table,
    list_superseded_folders,
    write_table,
)
from tests.awkward_data import random_texts
from tests.helpers import read_csv_records, collect_sorted_rows

# Synthetic values that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    "NA",
    " padded ",
    '"',
    '""',
    '\\"',
    "ends in \\",
    "a\r\nb\r",
    "\n",
    "#comment",
    "\ufeffmark",
    "a,b",
    "é" * 200_000,
]


@pytest.mark.parametrize("quote_all", [True, False])
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, table, folder, quote_all
):
    texts = EDGE_CASE_STRINGS + random_texts(200)
    rows = [
        (row_id, text, datetime(2121, 1, 2, 3, 4, 5, row_id) if row_id % 2 else None)
        for row_id, text in enumerate(texts)
    ]
    notes_df = table("id BIGINT, text STRING, at TIMESTAMP_NTZ", *rows).select(
        "text", "id", "at", F.col("text").alias("last")
    )
    write_csv(notes_df, f"{folder}/notes", quote_all)
    expected = [
        (row_id, text or None, timestamp, text or None)
        for row_id, text, timestamp in rows
    ]
    assert (
        collect_sorted_rows(
            read_csv(spark, f"{folder}/notes", notes_df.schema),
            "id",
            "text",
            "at",
            "last",
        )
        == expected
    )
    assert collect_sorted_rows(
        read_csv(spark, f"{folder}/notes", notes_df.schema, ["id", "at"])
    ) == [(row[0], row[2]) for row in rows]
    assert sorted(
        record["text"] for record in read_csv_records(f"{folder}/notes")
    ) == sorted(text or "" for text in texts)


def test_external_csv_is_cast_to_declared_types(spark, tmp_path, folder):
    (tmp_path / "stays.csv").write_text(
        "hadm_id,top_diagnoses,eth_N.A.,admittime,negation_density\n7.0,0401,1,2121-01-02 03:04:05,x\n"
    )
    for source in (f"{folder}/stays.csv", folder):
        assert collect_sorted_rows(read_table(spark, source)) == [
            (7, "0401", 1, datetime(2121, 1, 2, 3, 4, 5), None)
        ]


def test_external_csv_handles_column_case_collisions_and_custom_types(
    spark, tmp_path, folder
):
    (tmp_path / "features.csv").write_text(
        ",ins_Private,ins_private,weight\n0,1.0,0.5,71.5\n"
    )
    df = read_external_csv(spark, folder, {"weight": "double"})
    assert df.first().asDict() == {
        "unnamed": "0",
        "ins_Private": 1,
        "ins_private__2": None,
        "weight": 71.5,
    }


def test_csv_rejects_missing_or_mismatched_headers(spark, tmp_path, folder):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(MissingColumnsError):
        read_table(spark, folder)
    (tmp_path / "a.csv").write_text("hadm_id,subject_id\n1,2\n")
    (tmp_path / "b.csv").write_text("subject_id,hadm_id\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_table(spark, folder).collect()


def test_write_table_rejects_folder_with_unrelated_data(spark, folder):
    spark.range(1).write.parquet(f"{folder}/theirs")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), f"{folder}/theirs")


def test_failed_write_keeps_previous_version_current(spark, folder):
    table_path = f"{folder}/numbers [1]"
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, table_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, table_path)
    write_table(spark.range(2), table_path)
    with pytest.raises(PySparkException):
        write_table(failing_df, table_path)
    assert read_table(spark, table_path).count() == 2
    write_table(spark.range(3), table_path, ["csv", "json"])
    assert read_table(spark, table_path).count() == 3
    assert list_superseded_folders(spark, table_path) == [
        f"{table_path}/v0000000{version}" for version in (3, 2, 1)
    ]


def test_version_with_truncated_manifest_is_ignored(spark, folder):
    for row_count in (1, 2):
        write_table(spark.range(row_count), folder)
    Path(f"{folder}/v00000002/_manifest.json").write_text('{"columns": {')
    assert read_table(spark, folder).count() == 1


def test_partitioned_write_preserves_partition_values_and_column_order(table, folder):
    df = table("part STRING, n BIGINT", ("007", 1), ("", 2), ("a/b", 3))
    assert collect_sorted_rows(
        write_table(df, folder, ["csv"], PartitionSpec("part", ["empty"]))
    ) == collect_sorted_rows(df)


def test_keyed_table_upserts_idempotently_and_compacts_versions(spark, table, folder):
    counts_table = KeyedTable(
        folder, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    for batch_id in [*range(7), 6, 0]:
        counts_table.upsert(
            table("key BIGINT, n BIGINT", (None, 1), (None, 1), (batch_id % 2, 1)),
            f"day {batch_id}",
        )
    expected = [(0, 4), (1, 3), (None, 14)]
    assert collect_sorted_rows(counts_table.read(spark)) == expected
    assert collect_sorted_rows(counts_table.read(spark, table("key BIGINT", (1,)))) == [
        (1, 3)
    ]
    assert get_current_version(spark, folder).details["builds_on"] == {
        "v00000004": 4,
        "v00000006": 2,
    }
    assert list_superseded_folders(spark, folder) == [
        f"{folder}/v0000000{version}" for version in (5, 3, 2, 1)
    ]

    with pytest.raises(ValueError, match="KeyedTable"):
        read_table(spark, folder)
    counts_table.compact(spark)
    assert collect_sorted_rows(read_table(spark, folder)) == expected


def test_upsert_resolves_current_version_without_listing_folders(
    spark, folder, monkeypatch
):
    keyed_table = KeyedTable(folder, lambda df: df.distinct())
    keyed_table.upsert(spark.range(2), "first")
    monkeypatch.setattr(files, "_glob", None)
    keyed_table.upsert(spark.range(3), "second")
    assert keyed_table.read(spark).count() == 3


def test_truncated_pointer_falls_back_to_latest_committed_version(spark, folder):
    for row_count in (1, 2):
        write_table(spark.range(row_count), folder)
    Path(f"{folder}/_current.json").write_text('{"vers')
    assert read_table(spark, folder).count() == 2


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, folder):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path and (
        checkpoint_dir is None or first_path.startswith(checkpoint_dir)
    )
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, *folder.rsplit("/", 1))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
