"""Tests that every report and service handles empty input tables."""

import shutil

import pytest

from pulseward.cli import REPORTS
from pulseward.schemas import TABLES
from tests.support import write_input_file

# Reports that emit one row per column, setting or model regardless of the input data.
FIXED_ROW_COUNTS = {
    "correlation_matrix": 196,
    "critical_threshold_sweep": 10,
    "dataset_profile": 17,
    "derived_feature_audit": 3,
    "regression_metrics": 1,
    "scorer_label_evaluation": 4,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, model_store) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    shutil.copytree(model_store, base_dir / "model_store.parquet")
    for name in TABLES.keys() - {"model_store"}:
        write_input_file(base_dir / f"{name}.parquet", [], TABLES[name])
    return str(base_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_dir, name):
    assert len(REPORTS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
