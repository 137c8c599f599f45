import os

import pytest

from crisol.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Daylight saving time starts in this time zone on one of the delivery dates.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


def _session_with_settings(spark, settings):
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting.key, str(value))
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that treats nearly every key as hot and every table as too large to broadcast."""
    return _session_with_settings(spark, {HOT_KEY_ROWS: 2, BROADCAST_BYTES: 0})


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, awkward.make_tables(seed=7))
    return str(data_dir)


@pytest.fixture(scope="session")
def setups(spark, strained, sample_dir, awkward_dir):
    """Map each dataset name to its Spark session and data directory."""
    return {"sample": (spark, sample_dir), "awkward": (strained, awkward_dir)}
