"""Shared test fixtures for the Spark session and raw table directories."""

import os
from contextlib import ExitStack
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from tablewright.schemas import create_local_df
from tablewright.session import build_session, temporary_settings
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import RAW_SCHEMAS, attach_raw, raw_path
from tablewright.sources.run_folder import RunFolder
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_physical_plan


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema (DDL or a raw table name) and rows."""
    return lambda schema, rows: create_local_df(
        spark, rows, RAW_SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_tables(frame, folder, rows_by_table):
    for table in RAW_SCHEMAS:
        frame(table, rows_by_table.get(table, [])).coalesce(2).write.parquet(
            raw_path(str(folder), table)
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(frame, tmp_path_factory):
    return _write_tables(frame, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(frame, tmp_path_factory):
    return _write_tables(frame, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty raw table directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def new_dataset(spark, tmp_path):
    """Return a factory for uniquely named datasets that have not been created yet."""
    return lambda: Dataset(spark, f"test_{uuid4().hex[:12]}", str(tmp_path))


@pytest.fixture
def dataset(new_dataset):
    return new_dataset().create()


@pytest.fixture
def raw(new_dataset, odd_dir):
    """Return a dataset backed by the edge-case raw tables."""
    return attach_raw(new_dataset(), odd_dir, *RAW_SCHEMAS)


@pytest.fixture
def run(tmp_path):
    return RunFolder.start(str(tmp_path))
