"""Spark settings and sample data fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_rows(small_shop) -> list[tuple]:
    """Return ``(doc_id, text)`` tuples for the documents in the smallest dataset."""
    table = pq.read_table(f"{small_shop}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))
