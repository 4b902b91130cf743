"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import sizing
from tests.awkward import generate_edge_case_rows
from tests.building import DATASET_SCHEMAS, write_dataset
from tieout.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    session = create_local_session(
        cores=8,
        overrides={
            "spark.sql.session.timeZone": "America/New_York",
            # No test runs long enough to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest sample dataset with edge-case rows appended and return its path."""
    edge_case_rows = generate_edge_case_rows()
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_case_rows.get(name, [])
        for name in DATASET_SCHEMAS
    }
    return write_dataset(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path: Path) -> str:
    """Return a temporary path for a store."""
    return str(tmp_path / "store")


@pytest.fixture
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing so that small inputs are distributed across tasks like large ones."""
    with sizing.disable_partition_coalescing(spark):
        yield


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths for very large datasets."""
    with sizing.as_if_huge(spark):
        yield
