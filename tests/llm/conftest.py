import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a DataFrame from tuples and a schema."""
    return lambda data, schema: spark.createDataFrame(data, schema)
