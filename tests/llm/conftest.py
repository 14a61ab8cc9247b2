import pytest

from tests.helpers import load
from tests.llm.corpora import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [
        {"doc_id": None},
        {"doc_id": 10, "toxic": 0},
        {"doc_id": 40, "quality": 1},
    ] * 2
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def documents(corpus_dir):
    return load(corpus_dir, "documents")
