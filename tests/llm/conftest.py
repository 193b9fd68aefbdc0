import pytest

from stockyard.llm.tokens import Tokenizer
from tests.llm.corpus import MULTI_PARTITION_CONF, tables
from tests.support import session_settings


@pytest.fixture(scope="session", autouse=True)
def close_tables():
    yield
    tables.cache_clear()


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def given_documents(data_dir) -> list[tuple[int, str | None]]:
    return (
        tables(data_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.fixture
def spread_out(spark):
    with session_settings(spark, MULTI_PARTITION_CONF):
        yield
