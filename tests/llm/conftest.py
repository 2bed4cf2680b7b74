"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from speclink.statements import Statements


@pytest.fixture(scope="session")
def sample_documents(larger_sample_dir) -> list[dict]:
    return pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def stated(larger_sample_dir):
    """Return a function that runs a named query's SQL on the sample in DuckDB and fetches the rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(
            f"{larger_sample_dir}/{table_name}.parquet"
        ).create_view(table_name)
    return lambda query_name: connection.sql(
        Statements().standalone(query_name)
    ).fetchall()


@pytest.fixture
def documents_of(spark):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
