import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use three partitions: enough to exercise parallelism while starting fewer workers."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 3)
