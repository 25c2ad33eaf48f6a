import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabstand.session import build_session
from cabstand.sources.stored_table import Commit, StoredTable
from tests import building


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return building.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return building.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def zones(spark):
    return spark.createDataFrame(building.zone_table())


@pytest.fixture(scope="session")
def awkward_csv(awkward_tables, tmp_path_factory) -> str:
    return building.write_as_csv(awkward_tables, tmp_path_factory.mktemp("csv"))


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that interrupts a job between its write and the given commit."""
    original_finish = StoredTable.finish

    @contextmanager
    def interrupt_before_commit(commit_number: int):
        def finish_or_interrupt(table: StoredTable, commit: Commit) -> None:
            if commit.number == commit_number:
                raise KeyboardInterrupt
            original_finish(table, commit)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(StoredTable, "finish", finish_or_interrupt)
            yield

    return interrupt_before_commit
