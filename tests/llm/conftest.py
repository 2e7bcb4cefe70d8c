"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.support import create_df


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def no_docs(spark):
    return create_df(spark, [], "doc_id long, text string, lang string, source string")
