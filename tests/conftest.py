"""Fixtures for the shared Spark session, the data directories, and a fresh lake and warehouse per test."""

import os

import pytest

from daybook.runtime import unique_name
from daybook.session import build_session
from daybook.storage.lake import Lake
from daybook.warehouse.tables import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.rows import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "3",
        # The library must also produce correct results with Spark's default for this setting.
        "spark.sql.unionOutputPartitioning": "true",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
        ),
    }
    session = build_session("daybook tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plans(spark, set_conf, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected, with auto-broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: captured_plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", with_plan_capture(dataframe_cls.collect)
    )
    return captured_plans


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def data_dir(request):
    """Return the data directory from the fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, unique_name("test"), str(tmp_path / "warehouse"))
