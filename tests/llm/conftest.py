import os

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_colliding_columns
from tests.support import read_rows


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture
def odd_docs(spark):
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
