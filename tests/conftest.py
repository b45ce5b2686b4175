import os
from pathlib import Path

import pytest

from emberlake.runtime.session import build_session
from emberlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import cluster_settings, write_dataset

pytest.register_assert_rewrite("tests.comparing")

# On small tables, the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving, to expose any time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Duser.timezone=UTC -Dderby.stream.error.file={base_dir}/derby.log",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dataset() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def like_a_cluster(spark):
    with cluster_settings(spark):
        yield
