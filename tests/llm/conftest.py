import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for (doc_id, text) DataFrames with extra columns to test name collisions."""
    return lambda rows: with_conflicting_columns(
        table(DOCUMENT_SCHEMA, rows).coalesce(3)
    )
