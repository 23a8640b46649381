import pytest

from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    labels = [
        (9, 1, 0),
        (9, 1, 0),
        (3, None, 1),
        (0, 1, 1),
        (None, 1, 1),
        (777, 0, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
