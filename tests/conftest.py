"""Shared fixtures for the Spark session, sample datasets and temporary config overrides."""

import os
from contextlib import ExitStack

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONF, settings_changed, write_extract

# Each Hypothesis example runs a Spark job, so use a few examples with many cases in each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The test tables are too small to justify the overhead of the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.crossJoin.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            settings_changed(spark, {key: value})
        )


@pytest.fixture
def nothing_fits_broadcast(spark):
    with settings_changed(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["small", "as_if_huge"])
def any_size(spark, request):
    """Run the test with and without broadcasting to cover the small- and large-table code paths."""
    with settings_changed(spark, request.param):
        yield
