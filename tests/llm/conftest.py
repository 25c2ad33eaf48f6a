import pytest

from cabstand.session import overriding


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions: the tables are tiny and each partition adds a Python task."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
