import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ritornello import build_session
from ritornello.operators.joins import HOT_KEY_ROWS_CONF
from tests.awkward import generate_edge_case_rows
from tests.building import write_exports

# Force small tables down the large-table code paths: no broadcast joins, a low hot key threshold, and no partition
# coalescing. The time zone observes daylight saving, which must not affect any result.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_KEY_ROWS_CONF: "15",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_rows(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a separate session that always has `LARGE_TABLE_SETTINGS` applied."""
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Apply `LARGE_TABLE_SETTINGS` to the main session for the duration of one test."""
    original_conf = {name: spark.conf.get(name, None) for name in LARGE_TABLE_SETTINGS}
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
