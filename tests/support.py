"""Test data builders and assertion helpers. All patients, readings and malformed text are synthetic."""

import json
import math
import os
import time
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Six seconds before midnight, aligned to a three-second window boundary.
START = datetime(2025, 3, 20, 23, 59, 54, tzinfo=UTC)

ABSENT = object()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_reading(record_id: int, arrival: float = 0, **overrides) -> dict:
    """Build a reading from valid defaults and optional field overrides."""
    defaults = {
        "message_id": f"m{record_id}",
        "patient_id": "A",
        "event_time": timestamp_at(arrival),
        "heart_rate": 75.0,
    }
    return {
        "record_id": record_id,
        "arrived_at": timestamp_at(arrival),
        **defaults,
        **overrides,
    }


def make_payload(**overrides) -> str:
    """Build a JSON payload from valid defaults and optional overrides, omitting fields set to ``ABSENT``."""
    defaults = {
        "message_id": "m",
        "patient_id": "A",
        "timestamp": "2025-03-20T10:00:00",
        "heart_rate": 75,
    }
    return json.dumps(
        {
            name: value
            for name, value in {**defaults, **overrides}.items()
            if value is not ABSENT
        }
    )


def make_message(
    record_id: int, payload: str | None, arrival: float = 0, key: str | None = "K"
) -> dict:
    return {
        "record_id": record_id,
        "msg_key": key,
        "payload": payload,
        "arrived_at": timestamp_at(arrival),
    }


def make_prediction(
    score: float | None, anomaly: bool | None = True, risk_level: str | None = "high"
) -> dict:
    return {"anomaly": anomaly, "score": score, "risk_level": risk_level}


def result(
    record_id: int, arrival: float, predictions: list | None, **overrides
) -> dict:
    """Build an inference result with one event per prediction and optional field overrides."""
    events = [
        {
            "message_id": f"m{record_id}-{index}",
            "event_time": timestamp_at(arrival - 2),
            "heart_rate": 80.0,
        }
        for index in range(len(predictions or []))
    ]
    defaults = {
        "msg_key": "A",
        "patient_id": "A",
        "batch_size": len(events),
        "batch_time": timestamp_at(arrival),
        "events": events,
    }
    return {
        "record_id": record_id,
        "arrived_at": timestamp_at(arrival),
        "predictions": predictions,
        **defaults,
        **overrides,
    }


def write_input_file(input_dir: Path, records: list[dict], schema) -> str:
    """Write a Parquet file with a later modification time than the existing files and return its directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    path = input_dir / f"{file_index:04}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    os.utime(path, (time.time() + file_index,) * 2)
    return str(input_dir)


def frame(spark, records: list[dict], schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(table_path: Path | str, *columns: str) -> list:
    """Read a Parquet table without Spark, returning row dicts, or sorted tuples if ``columns`` are given."""
    if not any(Path(table_path).rglob("part-*")):
        return []
    records = pq.read_table(table_path).to_pylist()
    return (
        sorted(tuple(row[name] for name in columns) for row in records)
        if columns
        else records
    )


def build_paths(base_dir: Path, *names: str) -> list[str]:
    return [str(base_dir / name) for name in names]


@contextmanager
def stops_at(target: str, call: int = 1):
    """Inject a failure on the n-th call to ``target`` and assert that the enclosed block raises it."""
    patch = mock.patch(target)
    original, calls = patch.get_original()[0], []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch(target, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def is_approx_equal(actual, expected, tolerance: float = 1e-9) -> bool:
    """Compare values recursively, treating NaNs as equal and allowing a tolerance for floats."""
    if (
        isinstance(actual, float)
        and isinstance(expected, float | int)
        and not isinstance(expected, bool)
    ):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_approx_equal(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_approx_equal(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs are non-empty and contain the same rows, ignoring order."""

    def sort_key(row: dict):
        values = [row[name] for name in sorted(row)]
        exact_values = [
            value for value in values if not isinstance(value, float | list | dict)
        ]
        exact_key = [
            str(value - EPOCH if isinstance(value, datetime) else value)
            for value in exact_values
        ]
        return exact_key, [
            f"{value:.6g}" for value in values if isinstance(value, float)
        ]

    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_approx_equal(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
