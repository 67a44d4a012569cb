from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from riskloom.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import ParquetWrite, data_dir, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Any join that degenerates into a cartesian product fails its test.
            "spark.sql.crossJoin.enabled": "false",
            # Use a time zone with daylight saving to expose time-zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty source tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[ParquetWrite]:
    """Record the Parquet writes made during the test."""
    original_parquet = DataFrameWriter.parquet
    recorded_writes = []

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        files = Path(path.removeprefix("file:")).rglob("part-*.parquet")
        row_count = sum(pq.read_metadata(file).num_rows for file in files)
        recorded_writes.append(
            ParquetWrite(writer._df.columns, row_count, get_physical_plan(writer._df))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch: pytest.MonkeyPatch) -> None:
    """Unset the database URL: loads drop tables, so tests must never reach a real database."""
    monkeypatch.delenv("RISKLOOM_DB_URL", raising=False)
