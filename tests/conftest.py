import os

import pytest
from hypothesis import HealthCheck, settings

from skylag.session import build_session
from tests import messy_data
from tests.support import LARGE_TABLE_SETTINGS, session_settings, write_tables

# Disable Hypothesis timing checks: Spark threads compete for CPU, so example run times are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on codegen errors instead of silently falling back to slower interpreted execution.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy_data.tables(extreme_numbers=False)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **messy_data.tables(extreme_numbers=True)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def cases(spark, sample_dir, messy_dir, empty_dir):
    """Return the session and data directory of each case for :func:`check_cases_in_parallel`."""
    large_table_session = spark.newSession()
    for key, value in LARGE_TABLE_SETTINGS.items():
        large_table_session.conf.set(key, value)
    return {
        "sample": (spark.newSession(), sample_dir),
        "messy": (spark.newSession(), messy_dir),
        "messy, with the plans for large tables": (large_table_session, messy_dir),
        "empty": (spark.newSession(), empty_dir),
    }


@pytest.fixture(params=["sample", "messy", "messy_as_if_large", "empty"])
def data_dir(request):
    """Parametrize over the data directories, running the messy data with both small- and large-table plans."""
    if request.param.endswith("_as_if_large"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param.removesuffix("_as_if_large") + "_dir")
