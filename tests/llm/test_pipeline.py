import pytest

import corpus_pipeline
from chartprep.llm import queries
from chartprep.sources.scratch import materialize
from chartprep.sources.tables import read_source
from tests.llm.corpora import count_row_occurrences

QUERIES = [
    queries.simhash_groups,
    queries.secret_spans,
    queries.token_counts,
    queries.token_shards,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.license_labels,
    queries.page_texts,
    queries.packed_pieces,
    queries.filter_audit,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_drops_or_modifies_expected_edge_case_rows(spark, odd_dir):
    docs = read_source(spark, odd_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    affected_ids = {}
    for name, stage in filters:
        result = materialize(stage(spark, docs, odd_dir))
        assert result.dtypes == docs.dtypes
        affected_ids[name] = sorted(
            (
                row[0]
                for row in (
                    count_row_occurrences(docs) - count_row_occurrences(result)
                ).elements()
            ),
            key=lambda id_: id_ or 0,
        )
    assert set(affected_ids["quality_rules"]) == {
        None,
        0,
        10,
        20,
        30,
        40,
        60,
        70,
        90,
        120,
        130,
        140,
    }
    assert affected_ids["near_dedup"] == [None, None, 10, 20, 90, 100, 500, 500]
    assert affected_ids["decontamination"] == [160]
    assert set(affected_ids["secret_scans"]) == {None, 0, 150}
    assert pack(spark, docs, odd_dir).filter("start = 0").count() == docs.count()


def test_pipeline_packs_only_documents_that_pass_all_stages(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir).filter("start = 0")
    expected = {
        (doc_id,): 1 for doc_id in (-(2**63), 50, 80, 110, 150, 170, 2**63 - 1, None)
    }
    assert count_row_occurrences(packed, "doc_id") == {**expected, (500,): 2}
