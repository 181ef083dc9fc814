"""Shared fixtures for the Spark session and test data lakes."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from opsmart import local_session
from tests.support.dirty import generate_dirty_tables
from tests.support.lakes import write_lake
from tests.support.spark import MULTI_PARTITION_SETTINGS, configured

# Skip shrinking, which would run Spark jobs for many minutes on a failure.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
    phases=[Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a daylight saving time zone to verify that results are time zone independent."""
    session = local_session(
        min(8, os.cpu_count()),
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The tests run many plans once each, so the JVM's optimizing JIT compiler would never pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_ranges(spark):
    with configured(spark, MULTI_PARTITION_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_lake():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_lake():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def dirty_lake(tmp_path_factory, spark):
    return write_lake(tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory, spark):
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_lake", "dirty_lake", "empty_lake"])
def any_lake(request):
    """Parametrize over the sample, dirty and empty lakes, using multi-partition settings for the dirty lake."""
    if request.param == "dirty_lake":
        request.getfixturevalue("many_ranges")
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_lake(tmp_path_factory, spark):
    """Return a factory that writes rows to a new lake. Omitted columns are null and omitted tables are empty."""
    return lambda **tables: write_lake(tmp_path_factory.mktemp("lake"), **tables)


def _sample_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
