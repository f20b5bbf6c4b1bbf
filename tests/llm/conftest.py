"""Fixtures for the sample corpora."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """The texts of the 1,000 sample documents, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    """A sample of 10,000 documents, with enough labels for training."""
    return str(Path(sample_dir).with_name("sf0.1"))
