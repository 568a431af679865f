import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartprep.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from chartprep.llm.tokenizing import tokenizer_file
from tests.llm.corpora import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{odd_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def corpus_dir(request):
    """Parametrize a test over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus(table):
    """Build a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda *texts: table("doc_id BIGINT, text STRING", *enumerate(texts))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_file(COUNTING_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_file(TRAINING_VOCABULARY))
