"""Fixtures for the sample corpus and for exercising large-table code paths on small inputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from aislemap.llm import counting


@pytest.fixture(scope="session")
def sample_texts(samples):
    table = pq.read_table(samples / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(counting, "KEYS_PER_BLOCK", 5000)
