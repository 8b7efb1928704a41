"""Fixtures shared by all tests."""

import os
import time

import pytest

from selvedge.session import build_session
from selvedge.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.driver.memory": "4g",
        # The many short jobs finish faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path under TEST_DATA_DIR of the data set named by TEST_DATA_SET (default: the smallest)."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.001")
    )


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
