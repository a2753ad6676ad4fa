from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lakeferry.session import build_session
from tests import odd_shop
from tests.odd_shop import EDGE_CASE_DATASET


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help=f"compare the jobs on this folder of TEST_DATA_DIR, or on the tests' own {EDGE_CASE_DATASET}; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--data", None) or [
            EDGE_CASE_DATASET,
            "sf0.001",
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    # Allow one retry per task, as would happen after executor loss.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Write a small dataset of edge-case rows and return its directory."""
    return odd_shop.write(
        tmp_path_factory.mktemp(EDGE_CASE_DATASET), odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def largest_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def locate(shop_dir):
    """Return a function that resolves a dataset name to its directory."""
    return lambda name: (
        shop_dir
        if name == EDGE_CASE_DATASET
        else os.path.join(os.environ["TEST_DATA_DIR"], name)
    )


@pytest.fixture
def data_dir(request, locate) -> str:
    return locate(request.param)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits `func` for each selected test using a fixture and returns futures by test name.

    On small datasets a job mostly waits for Spark, so running several concurrently greatly reduces total runtime.
    """
    pool = ThreadPoolExecutor(4)

    def submit_all(fixture_name: str, func: Callable) -> dict[str, Future]:
        tests = (
            test for test in request.session.items if fixture_name in test.fixturenames
        )
        return {test.name: pool.submit(func, **test.callspec.params) for test in tests}

    yield submit_all
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
