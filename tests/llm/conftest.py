import pytest

from tests.llm.corpora import Corpus, write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def generated(given) -> Corpus:
    """The generated corpus, large enough to train on."""
    return Corpus(given.folder)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Corpus:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(scope="session", params=["generated", "odd", "empty"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)
