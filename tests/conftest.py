from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from starkeep import Warehouse, build_session, refresh_star, set_up_star
from starkeep.retail import SALES
from tests.awkward import generate_edge_case_tables, write_tables
from tests.samples import FIRST_STAR_BATCH, T1, make_star_batch
from tests.support import STRESS_SETTINGS, configured

# Every example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "starkeep-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs that finish before the C2 JIT would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small data: split hot keys and disable broadcast joins."""
    with configured(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def first_state(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    location = str(tmp_path_factory.mktemp("star"))
    set_up_star(spark, SALES, location, "first_star")
    refresh_star(make_star_batch(spark, **FIRST_STAR_BATCH), SALES, location, T1)
    return location


@pytest.fixture
def loaded(spark: SparkSession, warehouse: Warehouse, first_state: str) -> Warehouse:
    """Return an isolated warehouse seeded with the star schema after its first batch."""
    snapshot = Warehouse(spark, first_state).snapshot()
    with warehouse.begin() as load:
        load.adopt(snapshot, *snapshot.tables)
    return warehouse
