import os
from pathlib import Path

import pytest

from retail_mart.operators.skew import HOT_KEY_ROWS_CONF
from retail_mart.session import build_session
from retail_mart.sources.warehouse import Warehouse
from tests.messy import generate_boundary_tables, generate_messy_tables
from tests.support import LARGE_DATA_SETTINGS, sql_database, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        # Test inputs are tiny, so favor fast JIT compilation over highly optimized code.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Lower the hot key threshold so that tiny inputs still exercise salting.
        HOT_KEY_ROWS_CONF: "1",
        # This zone's past DST transitions skipped midnight, which exposes time zone dependencies.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def close_sql_databases():
    yield
    sql_database.cache_clear()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_boundary_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
