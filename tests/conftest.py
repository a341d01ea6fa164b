import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import build_session
from fleetlens.sources.tables import SCHEMAS
from tests import awkward
from tests.support import (
    LARGE_SCALE_SETTINGS,
    append_input_rows,
    temporary_conf,
    create_test_database,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs many short jobs, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fleetlens-tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_database(request: pytest.FixtureRequest) -> None:
    """Isolate each Spark test in a new database, since jobs use unqualified table names."""
    if "spark" in request.fixturenames:
        session = request.getfixturevalue("spark")
        session.catalog.setCurrentDatabase(create_test_database(session))


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table from `tests.awkward` as two files and return the directory."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for part in range(2):
        append_input_rows(
            source_dir,
            **{name: rows[part::2] for name, rows in awkward.generate_tables().items()},
        )
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_input_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with temporary_conf(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def source(request: pytest.FixtureRequest) -> str:
    """Provide sample data with default settings, then edge-case data with large-scale settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(params=["small", "huge"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test with the default limits and again with large-scale settings (`as_if_huge`)."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
