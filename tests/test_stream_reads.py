"""Tests for how often a stream scans its source. All messages, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from pulseward.operators.messages import check_messages
from pulseward.schemas import MESSAGE
from pulseward.streaming import arrival, monitoring, validation
from pulseward.streaming.runner import WHOLE_INPUT, TriggerPolicy
from tests.support import (
    write_input_file,
    make_message,
    build_paths,
    make_payload,
    read_table_rows,
)

EDGE_CASE_MESSAGES = [
    make_message(1, make_payload(), 0),
    make_message(2, make_payload(), 1, key=None),
    make_message(2, make_payload(), 1, key=None),
    make_message(3, None, 2),
    make_message(4, make_payload(patient_id=None), 8),
    make_message(5, make_payload(), 9),
    make_message(6, "", 10),
    make_message(7, "oops", 20),
]


@pytest.fixture
def monitor(spark, model_store, tmp_path, monkeypatch):
    """Provide a function that writes messages, runs the monitoring job and returns the number of source rows read."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    def run_job(
        records: list[dict], trigger_policy: TriggerPolicy = TriggerPolicy()
    ) -> int:
        outputs = build_paths(tmp_path, "archive", "alerts", "quarantine", "checkpoint")
        monitoring.run_monitoring(
            spark,
            write_input_file(tmp_path / "in", records, MESSAGE),
            *outputs,
            model_store,
            pace=trigger_policy
        )
        return sum(
            progress.sources[0].numInputRows for progress in queries[-1].recentProgress
        )

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    return run_job


@pytest.mark.parametrize(
    "span_rows, rows_per_core, scans", [(None, 1000, 1), (None, 1, 1), (4, 1000, 2)]
)
def test_monitoring_scans_small_input_once_and_backlog_twice(
    monitor, tmp_path, monkeypatch, span_rows, rows_per_core, scans
):
    monkeypatch.setattr(arrival, "_SPAN_ROWS_PER_CORE", rows_per_core)
    rows_read = monitor(EDGE_CASE_MESSAGES, TriggerPolicy(span_rows=span_rows))
    # Only rejected messages advance the arrival-time watermark far enough to close the second batch.
    assert read_table_rows(tmp_path / "archive", "record_id", "batch_size") == [
        (1, 3),
        (5, 1),
    ]
    rejected_rows = [(3, "bad_json"), (4, "invalid"), (6, "bad_json"), (7, "bad_json")]
    assert (
        read_table_rows(tmp_path / "quarantine", "record_id", "reason") == rejected_rows
    )
    assert rows_read == scans * len(EDGE_CASE_MESSAGES)


def test_out_of_order_message_is_recorded_unchanged_and_ticks_are_excluded(
    monitor, tmp_path
):
    late_message = make_message(2, make_payload(patient_id="B"), 0)
    monitor([make_message(1, make_payload(), 60)])
    monitor([late_message], WHOLE_INPUT)
    assert read_table_rows(tmp_path / "checkpoint" / "out_of_order") == [
        late_message | {"reason": "behind_clock", "micro_batch": 1}
    ]
    assert read_table_rows(tmp_path / "archive", "record_id") == [(1,), (2,)]
    assert read_table_rows(tmp_path / "quarantine") == []


@pytest.mark.parametrize(
    "files, extra_rows, is_shuffled", [(4, 0, False), (1, 0, True), (4, 3000, True)]
)
def test_validation_repartitions_only_when_input_files_would_leave_cores_idle(
    spark, tmp_path, monkeypatch, capsys, files, extra_rows, is_shuffled
):
    def check_and_explain(*args):
        checked_df = check_messages(*args)
        checked_df.explain()
        return checked_df

    monkeypatch.setattr(validation, "check_messages", check_and_explain)
    write_input_file(
        tmp_path / "in",
        EDGE_CASE_MESSAGES
        + [make_message(100 + i, make_payload()) for i in range(extra_rows)],
        MESSAGE,
    )
    for _ in range(1, files):
        write_input_file(tmp_path / "in", EDGE_CASE_MESSAGES, MESSAGE)
    validation.run_validation(
        spark, *build_paths(tmp_path, "in", "out", "quarantine", "checkpoint")
    )
    accepted_ids = [1, 2, 2, 5] * files + [100 + i for i in range(extra_rows)]
    assert read_table_rows(tmp_path / "out", "record_id") == sorted(zip(accepted_ids))
    assert read_table_rows(tmp_path / "quarantine", "record_id") == sorted(
        zip([3, 4, 6, 7] * files)
    )
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
