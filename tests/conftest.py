from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from flowprofile.operators import kmeans, neighbours, recommender, relational, stability
from tests.tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session whose time zone has a DST gap in the data's date range. Results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to a dataset of about 1,000 flows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset of about 10,000 flows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tiny: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the tiny dataset with edge-case rows added and one hot key holding a third of each table."""
    return write_edge_case_tables(tiny, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tiny: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished_jobs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run the jobs for a module's selected tests concurrently, since one small job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in tests
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(
                lambda job, tables: job(spark, data_dirs[tables]).toArrow(), *case
            )
            for case in cases
        }


@pytest.fixture
def result(finished_jobs: dict[tuple, Future], job: Callable, tables: str) -> pa.Table:
    """Output of the test's ``job`` on the dataset fixture named by ``tables``."""
    return finished_jobs[job, tables].result()


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(relational, "WINDOW_ROWS", 5)
    monkeypatch.setattr(kmeans, "TASK_VALUES", 2_000)
    monkeypatch.setattr(kmeans, "BLOCK_ROWS", 64)
    monkeypatch.setattr(recommender, "DIRECT_TASKS", 0)
    monkeypatch.setattr(neighbours, "CATALOGUE_PAGE", 12)
    monkeypatch.setattr(stability, "TRIALS_PER_CHUNK", 128)


@pytest.fixture
def no_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(relational, "HOT_KEYS", 2)
