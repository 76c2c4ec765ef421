"""Fixtures that load the sample tables as Python rows for the reference implementations."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


def _rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[tuple]:
    return _rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def sample_pages(sample_dir) -> list[tuple]:
    return _rows(sample_dir, "pages", "page_id", "url", "html")


@pytest.fixture(scope="session")
def sample_benchmark(sample_dir) -> list[tuple]:
    return _rows(sample_dir, "benchmark", "item_id", "text")


@pytest.fixture(scope="session")
def quality_labels(sample_dir) -> dict[int, int]:
    return dict(_rows(sample_dir, "labels", "doc_id", "quality"))
