import pytest

from stackmine.session import build_session
from tests.brute_force.data import InputTables
from tests.odd_rows import EDGE_CASE_ROWS
from tests.tables import sample_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="a folder of input tables to check the queries on, instead of the samples",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "stackmine-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The library is not installed on executors, so stop workers from importing it from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    """Return the sample tables plus edge-case rows, or the tables given by ``--tables``."""
    tables_dir = request.config.getoption("--tables", None)
    return InputTables(
        tables_dir
        or write_tables(
            tmp_path_factory.mktemp("tables"), EDGE_CASE_ROWS, base=sample_dir()
        )
    )


@pytest.fixture
def settings(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
