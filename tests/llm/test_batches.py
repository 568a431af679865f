import pytest
from pyspark.sql import functions as F

from chartprep.llm import queries
from chartprep.llm.batches import SLICE_BYTES
from chartprep.llm.decontamination import find_contamination
from chartprep.llm.html_text import extract_main_text
from chartprep.llm.license_scan import find_licenses
from chartprep.llm.near_dedup import simhash
from chartprep.llm.quality_model import quality_features
from chartprep.llm.secret_scan import find_secrets, redact_secrets
from chartprep.llm.token_counts import count_tokens
from chartprep.llm.tokenizing import tokenizer_file
from tests.llm.corpora import make_edge_case_documents

OPERATORS = {
    "fingerprints": lambda docs: docs.select("doc_id", simhash(F.col("text"))),
    "secrets": find_secrets,
    "redaction": redact_secrets,
    "tokens": lambda docs: count_tokens(
        docs, tokenizer_file(queries.COUNTING_VOCABULARY)
    ),
    "measures": quality_features,
    "licenses": find_licenses,
    "leaks": lambda docs: find_contamination(
        docs, docs.filter("doc_id = 14").toDF("item_id", "text")
    ),
    "pages": lambda docs: extract_main_text(
        docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_consistent_across_batch_slices(corpus, name):
    texts = [text for _, text, _, _ in make_edge_case_documents() if text]
    rows = OPERATORS[name](
        corpus(*texts, "a " * (SLICE_BYTES // 2), *texts).coalesce(1)
    ).collect()
    results = [row[1:] for row in sorted(rows)]
    assert results[: len(texts)] == results[-len(texts) :]
