import os
from pathlib import Path

import pytest

from steelyard.session import build_session
from steelyard.sinks.folder import FolderTarget
from steelyard.sources.folder import FolderSource
from steelyard.workspace import work_scope
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The tests run thousands of small jobs. These settings reduce per-job overhead from
        # recompiling generated code, writing checksum files and retaining execution history.
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Some tests repeatedly drop shuffle output, forcing stage retries.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Amsterdam",
    }
    session = build_session("steelyard-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    with work_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a source factory that takes rows keyed by table name. Omitted tables are empty."""
    return lambda **rows: FolderSource(
        spark, write_tables(tmp_path_factory.mktemp("in"), **rows)
    )


@pytest.fixture
def target(spark, tmp_path) -> FolderTarget:
    return FolderTarget(spark, str(tmp_path / "target"))
