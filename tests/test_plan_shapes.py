"""Tests for physical plan properties that matter at cluster scale, where large tables cannot be broadcast."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chartprep.operators import cohort, splitting, validation
from chartprep.operators.cleaning import clean_notes, with_first_note
from chartprep.operators.encoding import Vocabulary
from chartprep.operators.features import build_features
from chartprep.operators.integrity import check_record_integrity
from chartprep.operators.lexicon import count_term_hits
from chartprep.operators.structuring import (
    expand_abbreviations,
    extract_sections,
    structure_notes,
)
from chartprep.plans.corrections import latest_revisions
from chartprep.plans.refresh import refresh
from chartprep.queries import bias, profiling, quality, splits, text
from chartprep.sources.keyed import KeyedTable
from chartprep.sources.tables import Hospital, read_source, spread
from chartprep.streaming.io import read_parquet_stream
from chartprep.streaming.notes import pair_with_admissions
from tests.helpers import get_executed_plan, get_shuffled_columns


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )


@pytest.fixture
def hospital(spark, tiny_dir):
    return Hospital.from_folder(spark, tiny_dir)


def test_cohort_shuffles_note_text_once_after_partial_window_group_limit(
    hospital, capsys
):
    cohort_df = cohort.build_cohort(hospital)
    assert (
        len(
            [
                columns
                for columns in get_shuffled_columns(cohort_df, capsys)
                if columns & {"text", "cleaned_text"}
            ]
        )
        == 1
    )
    assert re.search(
        r"WindowGroupLimit .*original_length.* Partial", get_executed_plan(cohort_df)
    )
    assert "EqualTo(category,Discharge summary)" in get_executed_plan(
        cohort_df
    ) and "valueuom" not in get_executed_plan(cohort_df)


def test_admission_limit_is_pushed_down_to_scans(hospital):
    scans = [
        line
        for line in get_executed_plan(cohort.build_cohort(hospital, 5)).splitlines()
        if "FileScan" in line and "hadm_id" in line
    ]
    assert len(scans) >= 4 and all("LessThanOrEqual(hadm_id" in scan for scan in scans)


def test_note_metrics_do_not_shuffle_text(spark, hospital, tiny_dir, capsys):
    stays = read_source(spark, tiny_dir, "cohort_extract")
    attrition = cohort.compute_attrition(
        hospital.notes, hospital.admissions, hospital.patients
    )
    for metrics in (
        attrition,
        check_record_integrity(stays),
        clean_notes(stays).select("gender", "text_chars"),
    ):
        shuffles = get_shuffled_columns(metrics, capsys)
        assert shuffles and not any(
            columns & {"text", "cleaned_text"} for columns in shuffles
        )


def test_build_features_and_split_by_patient_do_not_shuffle(spark, tiny_dir, capsys):
    stays = read_source(spark, tiny_dir, "cohort_extract")
    assert (
        get_shuffled_columns(
            build_features(stays, Vocabulary({}, []), with_sections=True), capsys
        )
        == []
    )
    assert get_shuffled_columns(splitting.split_by_patient(stays), capsys) == []
    assert (
        get_shuffled_columns(spread(spark.range(0, 10, 1, 1000).toDF("row_id")), capsys)
        == []
    )


def test_expensive_text_expressions_are_not_duplicated_in_filters(
    spark, hospital, tiny_dir
):
    assert (
        get_executed_plan(
            clean_notes(read_source(spark, tiny_dir, "cohort_extract"))
        ).count("regexp_replace(")
        == 1
    )
    assert get_executed_plan(extract_sections(hospital.notes)).count("split(") == 1
    assert (
        get_executed_plan(text.expand_abbreviations(spark, tiny_dir)).count(r"(?i)\b")
        == 1
    )
    assert get_executed_plan(text.lexicon_counts(spark, tiny_dir)).count(r"\w{3,}") == 1


def test_plans_have_no_redundant_scans_or_shuffles(spark, hospital, tiny_dir, capsys):
    features, stays = (
        read_source(spark, tiny_dir, name)
        for name in ("feature_extract", "cohort_extract")
    )
    assert (
        get_executed_plan(cohort.summarize_diagnoses(hospital.diagnoses)).count(
            "FileScan"
        )
        == 1
    )
    assert (
        get_executed_plan(validation.find_row_issues(features)).count("FileScan") == 2
    )
    assert (
        sum(
            "cleaned_text" in columns
            for columns in get_shuffled_columns(
                with_first_note(features, stays), capsys
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (0, "A7 a5000 a4999"),
        (5_000, "long 7 a5000 long 4999"),
        (100_000, "long 7 long 5000 long 4999"),
    ],
)
def test_abbreviation_expansion_uses_one_scan_and_no_shuffle(
    spark, hospital, count, expected, capsys
):
    abbreviations = spark.range(count).selectExpr(
        "'a' || id AS abbreviation", "'long ' || id AS expansion"
    )
    notes = hospital.notes.withColumn(
        "text", F.expr("regexp_replace(row_id, '.+', 'Allergies: A7 a5000 a4999')")
    )
    expanded = expand_abbreviations(notes, abbreviations)
    structured = structure_notes(notes, abbreviations)
    for result in (expanded, structured):
        assert (
            get_shuffled_columns(result, capsys) == []
            and get_executed_plan(result).count("FileScan") == 1
        )
        assert (
            "_long_forms" not in get_executed_plan(result)
            and len(get_executed_plan(result)) < 10_000
        ), "the list is in the rows or the plan"
    assert (expanded.first().expanded_text, structured.first().allergies) == (
        f"Allergies: {expected}",
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_token_loop_codegen_stays_below_jit_method_size_limit(
    hospital, table, configure, capsys, broadcast_bytes
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        }
    )
    lexicon = table("term STRING", ("pain",), ("so on " * 200,))
    hits = count_term_hits(
        hospital.notes, lexicon, ["row_id", "subject_id"], max_inline=0
    )
    assert not any(
        columns & {"text", "cells"} for columns in get_shuffled_columns(hits, capsys)
    )
    assert len(re.findall(r"\*\(\d+\) Generate", get_executed_plan(hits))) == 2
    hits.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize(
    "query",
    [
        text.custom_lexicon_counts,
        text.text_quality_features,
        profiling.category_counts,
        profiling.describe_numeric,
        profiling.approx_frequent_diagnoses,
        quality.note_length_outliers,
        quality.health_checks,
        bias.age_lab_trend,
        bias.group_variation,
        bias.gender_length_test,
        splits.split_feature_balance,
    ],
)
def test_queries_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, tiny_dir, query
):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.fixture
def rows(spark, configure):
    """Put a third of the rows on one admission and patient, and lower AQE thresholds so this counts as skew."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    events = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS row_id", "if(id % 3 = 0, 0, id) AS hadm_id"
    )
    return events.selectExpr("*", "hadm_id AS subject_id")


@pytest.fixture
def stays(rows, hospital):
    return rows.selectExpr("row_id AS hadm_id", "subject_id").to(
        hospital.admissions.schema
    )


def test_hot_key_triggers_skew_join_optimization(spark, rows, stays, hospital):
    assignment = spark.range(1000).selectExpr("id AS subject_id", "'train' AS split")
    joins = {
        "scoping": cohort.filter_to_admissions(
            rows, spark.range(1000).selectExpr("id DIV 2 AS hadm_id")
        ),
        "repeated keys": validation.find_row_issues(rows),
        "demographics": cohort.demographics(stays, hospital.patients),
        "assigning": splitting.with_split(rows, assignment),
        "first note": with_first_note(
            rows, hospital.notes.withColumnRenamed("text", "cleaned_text")
        ),
        "revisions": latest_revisions(
            rows.selectExpr("*", "sign(hadm_id)::INT revision", "'' delivery"),
            "hadm_id",
        ),
        "leakage": splitting.detect_leakage(stays, assignment),
        "cohort": cohort.build_cohort(
            replace(hospital, admissions=stays.union(hospital.admissions))
        ),
    }
    for name, joined in joins.items():
        joined.toArrow()
        assert "skew=true" in get_executed_plan(joined), name


def test_note_length_profiling_uses_skew_join_for_hot_admission_key(
    spark, rows, hospital, folder
):
    notes = rows.selectExpr("*", "string(row_id) AS category").to(hospital.notes.schema)
    notes.write.parquet(f"{folder}/noteevents.parquet")
    spark.range(1, 9).toDF("hadm_id").to(hospital.admissions.schema).write.parquet(
        f"{folder}/admissions.parquet"
    )
    quartiles = profiling.approx_length_quartiles(spark, folder)
    quartiles.toArrow()
    assert "skew=true" in get_executed_plan(quartiles)


def test_streaming_uses_skew_joins_for_hot_patient_and_admission_keys(
    spark, rows, stays, hospital, folder, monkeypatch
):
    summaries = rows.withColumn("category", F.lit("Discharge summary")).to(
        hospital.notes.schema
    )
    hot_key_stay = (
        hospital.admissions.join(hospital.patients, "subject_id")
        .limit(1)
        .withColumn("hadm_id", F.lit(0))
    )
    admissions = stays.union(hospital.admissions).union(
        hot_key_stay.to(hospital.admissions.schema)
    )
    streams, plans = [], []
    for name, df in {"admissions": admissions, "notes": summaries}.items():
        df.write.parquet(f"{folder}/{name}")
        streams.append(read_parquet_stream(spark, f"{folder}/{name}", df.schema))
    original_upsert = KeyedTable.upsert

    def capture_plan_and_upsert(table, joined, *args, **kwargs):
        joined.toArrow()
        plans.append(get_executed_plan(joined))
        original_upsert(table, joined, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    pair_with_admissions(
        *streams, hospital.patients, f"{folder}/paired"
    ).awaitTermination()
    assert ["skew=true" in plan for plan in plans] == [True, True]


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each DataFrame written after this fixture is set up."""
    plans = []
    for name in ("parquet", "save"):

        def capture_plan_and_write(
            writer, path, original_write=getattr(DataFrameWriter, name)
        ):
            plans.append(get_executed_plan(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, name, capture_plan_and_write)
    return plans


def test_micro_batch_scans_stored_stays_once(spark, hospital, folder, written):
    streams = []
    for name, df in {
        "admissions": hospital.admissions,
        "notes": hospital.notes,
    }.items():
        df.write.parquet(f"{folder}/{name}")
        streams.append(read_parquet_stream(spark, f"{folder}/{name}", df.schema))
    pair_with_admissions(
        *streams, hospital.patients, f"{folder}/paired"
    ).awaitTermination()
    assert sum(plan.count("paired_stays/") for plan in written) == 1


def test_refresh_validates_and_joins_only_affected_admissions(
    spark, hospital, folder, monkeypatch
):
    stay = refresh(spark, hospital, folder, "history").filter("total_labs > 0").first()
    join_inputs = []
    unique_stays = cohort.unique_stays
    monkeypatch.setattr(
        cohort,
        "unique_stays",
        lambda *dfs: join_inputs.extend(dfs) or unique_stays(*dfs),
    )
    delivery = replace(
        hospital,
        notes=hospital.notes.limit(0),
        labs=hospital.labs.filter(f"hadm_id = {stay.hadm_id}"),
    )
    assert (
        refresh(spark, delivery, folder, "labs")
        .filter("merge_action = 'updated'")
        .count()
        == 1
    )
    assert [df.count() for df in join_inputs] == [1, 1]
