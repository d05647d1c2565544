import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)


@pytest.fixture(params=["tiny_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so shuffles span multiple tasks, as on a large table."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
