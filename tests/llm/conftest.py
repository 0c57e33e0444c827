import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(compiled) -> DataFrame:
    return with_conflicting_columns(documents(compiled, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
