import os
from pathlib import Path

import pytest

from faultlake.session import build_session, session_settings
from faultlake.tables.catalog import Namespace
from tests import awkward_data, builders

# Use a time zone with DST so that any dependence on the system or session time zone produces a wrong result.
_TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "faultlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={_TIME_ZONE}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": _TIME_ZONE,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "store"))
