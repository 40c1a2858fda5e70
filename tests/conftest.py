import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseward.operators.chunks import SPLIT_SETTING
from pulseward.schemas import TABLES
from pulseward.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry, a non-UTC time zone, and tiny chunks and Arrow batches to test boundaries."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[4,2]",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            SPLIT_SETTING: "100",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(params=["cut", "whole"])
def either_layout(request, spark):
    """Run a test twice: with large groups split into chunks, and with no splitting."""
    original_threshold = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(
        SPLIT_SETTING, original_threshold if request.param == "cut" else str(10**9)
    )
    yield
    spark.conf.set(SPLIT_SETTING, original_threshold)


@pytest.fixture(scope="session")
def generated_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, generated_tables) -> str:
    """Copy the generated tables to a temporary directory, adding the edge-case rows as a second file."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = pq.read_table(generated_tables / f"{name}.parquet")
        (tables_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, tables_dir / f"{name}.parquet" / "generated.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(edge_cases, tables_dir / f"{name}.parquet" / "odd.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


@pytest.fixture(scope="session")
def models(tables) -> dict[str, dict]:
    return {row["model_name"]: row for row in tables["model_store"]}


@pytest.fixture(scope="session")
def model_store(data_dir) -> str:
    return f"{data_dir}/model_store.parquet"
