"""Shared pytest fixtures for the Spark session and sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.small_world import write_sample_dataset
from tilestats.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_world(tmp_path_factory):
    """Return a directory with small versions of all input tables, covering edge cases."""
    return write_sample_dataset(tmp_path_factory.mktemp("small_world"))


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a helper that submits a function per selected test case in the module and returns futures by parameters.

    Cases run concurrently because a single job leaves most cores idle on such small data.
    """
    pool = ThreadPoolExecutor(4)
    module_items = (
        item for item in request.session.items if item.parent is request.node
    )
    selected_params = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]

    def submit_cases(func, *param_names):
        cases = dict.fromkeys(
            tuple(params[name] for name in param_names) for params in selected_params
        )
        return {case: pool.submit(func, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
