import os
from pathlib import Path

import pytest

from hearthbook.session import build_session
from hearthbook.sources.catalog import Catalog
from hearthbook.sources.warehouse import Warehouse
from tests.support import write_sources

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests run thousands of short jobs, for which the overhead of the JVM's optimizing JIT outweighs its benefit.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf_keys = ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
    scratch_conf = {
        key: str(tmp_path_factory.mktemp("scratch")) for key in dir_conf_keys
    }
    session = build_session("local[*]", TEST_SPARK_CONF | scratch_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_warehouse(spark, tmp_path_factory):
    """Return a factory for an empty warehouse over source tables given as lists of dicts. Omitted tables are empty."""

    def factory(**tables: list[dict]) -> Warehouse:
        base_dir = tmp_path_factory.mktemp("warehouse")
        return Warehouse(
            Catalog(spark, write_sources(base_dir / "sources", tables)),
            str(base_dir / "tables"),
        )

    return factory
