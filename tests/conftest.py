import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerlake.session import build_session
from ledgerlake.warehouse import Warehouse
from tests.builders import write_inputs
from tests.unruly_chain import generate_fuzz_inputs

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # This zone has a DST transition within the test data, to verify that results don't depend on the time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("unruly"), **generate_fuzz_inputs(seed=1)
    )


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that writes input tables and opens a warehouse. Later calls reopen it with new inputs."""

    def open_warehouse(*deliveries: dict, **tables: list[dict]) -> Warehouse:
        input_folder = tmp_path / f"input-{len(list(tmp_path.glob('input-*')))}"
        return Warehouse.open(
            spark,
            write_inputs(input_folder, deliveries, **tables),
            str(tmp_path / "warehouse"),
        )

    return open_warehouse


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_codegen(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable codegen for tests that run hundreds of jobs on a few rows, where compilation dominates the runtime."""
    settings(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )
