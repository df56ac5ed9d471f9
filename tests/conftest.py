import os
from pathlib import Path

import pytest

from tests.support import values, write_tables
from tradelake.operators.ordering import BLOCK_ROWS_SETTING
from tradelake.plans.lake import Lake
from tradelake.queries.index import queries_by_name
from tradelake.session import build_session
from tradelake.sources.jdbc import staging_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession whose time zone has DST and a half-hour offset. Results must not depend on the zone."""
    settings = {
        "spark.driver.memory": "6g",
        # Most generated code runs only once in tests, so the optimizing JIT compiler would just compete for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake at a path that requires quoting."""
    return Lake(spark, str(tmp_path / "trader's lake"))


@pytest.fixture
def database_url(spark):
    """Yield the URL of an in-memory database scoped to one test."""
    with staging_database(spark) as url:
        yield url


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a named query on input rows and returns sorted values for all or selected columns."""

    def run_query(name, *columns, **tables):
        return values(
            queries_by_name()[name](spark, write_tables(tmp_path / name, **tables)),
            *columns
        )

    return run_query


@pytest.fixture
def configure(spark):
    """Provide a helper that overrides session config, and restore the original values after the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole groups", "cut groups"])
def any_block_size(request, configure):
    """Run a test twice: with the default block size, and with a small one that splits groups as for hot keys."""
    if request.param == "cut groups":
        configure({BLOCK_ROWS_SETTING: "5"})
