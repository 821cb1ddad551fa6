import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from paperpulse.session import session_builder
from paperpulse.sources.workspace import SHARED_FOLDER_SETTING
from tests.awkward import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("paperpulse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a dataset of a few thousand realistic papers, enough to train a model."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a dataset ten times the size of ``sample_dir``, for evaluating model quality."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables with nulls, duplicates, conflicts and a skewed ID (a third of rows)."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes tables to a new directory, using defaults for any omitted."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_bytes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], int]:
    """Track the test's shuffle bytes, recording file sizes after each write, before cleanup."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def measure_shuffle_bytes() -> int:
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file_sizes.get(file) or file.stat().st_size
        return sum(file_sizes.values())

    def write_and_measure(*args: object, **kwargs: object) -> None:
        original_write(*args, **kwargs)
        measure_shuffle_bytes()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    baseline_bytes = measure_shuffle_bytes()
    return lambda: measure_shuffle_bytes() - baseline_bytes
