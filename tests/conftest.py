import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rolemart.session import build_session
from rolemart.sources.scratch import scratch_scope
from rolemart.sources.warehouse import ParquetWarehouse
from tests.support import made_up, result_columns
from tests.support.stored import write_tables


def pytest_configure() -> None:
    result_columns.install_schema_checks()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On small test data, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", "local[*]", spark_conf)
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), made_up.generate_tables())


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request) -> str:
    """Parametrize over the sample dataset and a small dataset of mostly dirty records and hot keys."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark) -> ParquetWarehouse:
    return ParquetWarehouse.scratch(spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large tables."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
