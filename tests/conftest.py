import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import write_empty_archive, write_edge_case_archive
from tracemend.sources.folders import Folder


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a time zone far from UTC: results must not depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory) -> str:
    return write_edge_case_archive(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_empty_archive(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_archive", "odd_archive"])
def archive(request) -> str:
    """Parametrize a test over realistic data and synthetic edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
