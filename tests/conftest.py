"""Shared fixtures for the Spark session and input data directories."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import write_table
from tidepress.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session, settings
from tidepress.sources.database import Database
from tidepress.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a large UTC offset to expose time zone dependencies."""
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of tables generated at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write the handcrafted edge-case tables from `samples` and return their directory."""
    directory = tmp_path_factory.mktemp("odd")
    for name, table in samples.EDGE_CASE_TABLES.items():
        write_table(directory, name, table)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write an empty table for each schema and return their directory."""
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(directory, name, [])
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def db(spark, tmp_path) -> Database:
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower size thresholds so that small inputs exercise the large-input code paths."""
    overrides = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_TASK: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test once with the default settings and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
