import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from bedledger.operators.skew import HOT_ROWS_SETTING
from bedledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Hadoop spawns a process for every local file it creates, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Stored timestamps are timezone-naive, so a time zone with DST must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans: lower the hot key threshold and disable auto-broadcast."""
    configure(HOT_ROWS_SETTING, 12)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str]]:
    """Record the path and physical plan of every Parquet write in the test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        recorded_writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
