import pytest

from mailwinnow.sources.tables import create_small_table


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for small DataFrames coalesced to two partitions."""
    return lambda rows, schema: create_small_table(spark, rows, schema).coalesce(2)
