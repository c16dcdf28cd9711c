"""Shared fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Documents DataFrame with one row per edge-case text."""
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Directory of a sample corpus with 1,000 documents."""
    return str(data_root / "sf0.01")
