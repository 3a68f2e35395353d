"""Shared fixtures for Spark sessions and input table directories."""

import os
from contextlib import chdir

import pytest

from loamline.session import JOB_SETTINGS, build_session, apply_default_settings
from tests.oddities import generate_fuzz_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to catch timestamps that are not timezone-naive.
        "spark.sql.session.timeZone": "America/Denver",
        "spark.driver.extraJavaOptions": "-Duser.timezone=America/Denver",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with automatic broadcast joins disabled, so jobs use large-scale plans."""
    session = spark.newSession()
    apply_default_settings(
        session, {**JOB_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    return session


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return generate_fuzz_inputs(seed=1).write(tmp_path_factory.mktemp("odd"))
