import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    documents(spark, EDGE_CASE_ROWS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
