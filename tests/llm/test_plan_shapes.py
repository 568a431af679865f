"""Tests for physical plan properties that matter at cluster scale, where large tables cannot be broadcast."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from chartprep.llm import queries
from chartprep.llm.corpus import partition_into_ordered_runs
from chartprep.llm.near_dedup import near_duplicate_groups
from chartprep.llm.quality_rules import evaluate_documents
from chartprep.sources.tables import read_source
from tests.helpers import get_executed_plan, get_shuffled_columns


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(queries, "spread", lambda scan, key: scan)


@pytest.fixture
def text_shuffles(monkeypatch, capsys):
    """Return a function that counts shuffles of text columns in a result and its materialized intermediates."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    def count_text_shuffles(result):
        dfs = [*written_dfs, result]
        assert not any(
            re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
            )
            for df in dfs
        )
        return sum(
            bool(columns & {"text", "html"})
            for df in dfs
            for columns in get_shuffled_columns(df, capsys)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return count_text_shuffles


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.simhash_groups, 0),
        (queries.secret_spans, 0),
        (queries.token_counts, 0),
        (queries.quality_verdicts, 0),
        (queries.benchmark_leaks, 0),
        (queries.quality_scores, 0),
        (queries.license_labels, 0),
        (queries.page_texts, 0),
        (queries.filter_audit, 0),
        (queries.source_mix, 0),
        (queries.token_shards, 1),
        (queries.packed_pieces, 1),
    ],
)
def test_text_is_shuffled_only_to_sort_documents(
    spark, tiny_dir, text_shuffles, query, expected
):
    assert text_shuffles(query(spark, tiny_dir)) == expected


def test_quality_stage_does_not_materialize_text(spark, tiny_dir, monkeypatch):
    written_dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df) or write(writer, path),
    )
    filtered_df = corpus_pipeline.apply_quality_rules(
        spark, read_source(spark, tiny_dir, "documents"), tiny_dir
    )
    assert written_dfs and not any(
        "text" in df.schema.simpleString() for df in written_dfs
    )
    assert get_executed_plan(filtered_df).count("by_slice(") == 1


def test_near_deduplication_shuffles_text_once(spark, tiny_dir, text_shuffles):
    docs = read_source(spark, tiny_dir, "documents")
    assert (
        text_shuffles(corpus_pipeline.remove_near_duplicates(spark, docs, tiny_dir))
        == 1
    )


@pytest.mark.parametrize(
    "query", [queries.secret_spans, queries.token_counts, queries.license_labels]
)
def test_python_udf_is_evaluated_once_per_text(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert plan.count("by_slice(") == plan.count("ArrowEvalPython") == 1


def test_run_boundaries_are_parsed_once(corpus):
    assert "from_json" not in get_executed_plan(
        partition_into_ordered_runs(corpus(*"abcd").repartition(2), 2)
    )


def test_skew_join_splits_skewed_duplicate_group_and_host(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    docs = spark.range(0, 15_000, 1, 8).selectExpr(
        "xxhash64(id) AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    for result in (
        near_duplicate_groups(docs),
        evaluate_documents(docs.selectExpr("*", "text AS source")),
    ):
        assert result.toArrow().num_rows == 15_000 and "skew=true" in get_executed_plan(
            result
        )
