import pytest

from tests.llm.samples import write_sample_tables, make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_sample_tables(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_corpus()
    )


@pytest.fixture(params=["odd_dir", "data_dir"])
def corpus_dir(request):
    """Return a directory with a documents table, for both the edge-case and standard corpora."""
    return request.getfixturevalue(request.param)
