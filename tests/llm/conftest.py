import pytest

from creditloom.runtime import checkpoint
from tests.llm.made_up_corpus import make_edge_case_rows, table, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return checkpoint(with_colliding_columns(table(spark, make_edge_case_rows())))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_colliding_columns(table(spark, []))
