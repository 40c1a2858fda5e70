"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from pulseward.schemas import MESSAGE, READING, RESULT, ROSTER, TABLES
from pulseward.streaming import (
    analyzer,
    batching,
    inference,
    monitoring,
    readings,
    validation,
)
from pulseward.streaming.runner import WHOLE_INPUT, TriggerPolicy
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    make_message,
    build_paths,
    make_payload,
    make_reading,
    result,
    stops_at,
    read_table_rows,
    make_prediction,
)

CRITICAL_VITALS = {"heart_rate": 190, "temperature": 40.5, "oxygen_saturation": 78}


def held(checkpoint_dir, batch_id: int, *columns: str) -> list:
    return read_table_rows(checkpoint_dir / f"step-{batch_id % 2}" / "held", *columns)


def test_validation_recovers_from_failure_between_writes(spark, tmp_path):
    paths = build_paths(tmp_path, "in", "out", "quarantine", "checkpoint")
    write_input_file(
        tmp_path / "in",
        [make_message(1, make_payload()), make_message(2, "oops")],
        MESSAGE,
    )
    with stops_at("pulseward.streaming.validation.append_micro_batch"):
        validation.run_validation(spark, *paths)
    published_files = set((tmp_path / "out").rglob("part-*"))
    write_input_file(tmp_path / "in", [make_message(3, make_payload())], MESSAGE)
    validation.run_validation(spark, *paths)
    assert read_table_rows(tmp_path / "out", "record_id") == [(1,), (3,)]
    assert read_table_rows(tmp_path / "quarantine", "record_id") == [(2,)]
    assert published_files and all(path.exists() for path in published_files)


def test_inference_recovers_from_failure_between_writes(spark, model_store, tmp_path):
    paths = build_paths(tmp_path, "in", "out", "quarantine", "checkpoint")
    write_input_file(
        tmp_path / "in",
        [
            make_message(1, make_payload(events=[CRITICAL_VITALS])),
            make_message(2, make_payload(events=[])),
        ],
        MESSAGE,
    )
    with stops_at("pulseward.streaming.inference.append_micro_batch"):
        inference.run_inference(spark, *paths, model_store)
    inference.run_inference(spark, *paths, model_store)
    assert read_table_rows(tmp_path / "out", "record_id") == [(1,)]
    assert read_table_rows(tmp_path / "quarantine", "record_id", "reason") == [
        (2, "empty_batch")
    ]


def test_batching_is_independent_of_micro_batch_boundaries(spark, tables, tmp_path):
    records = sorted(
        tables["sensor_readings"], key=lambda row: (row["arrived_at"], row["record_id"])
    )[:400]
    paths = build_paths(tmp_path, "in", "out", "checkpoint")
    write_input_file(tmp_path / "in", records[:102], READING)
    batching.run_batching(spark, *paths)
    write_input_file(tmp_path / "in", records[102:103], READING)
    write_input_file(tmp_path / "in", records[103:], READING)
    with stops_at("pulseward.streaming.arrival.Step.hold", call=2):
        batching.run_batching(spark, *paths, pace=TriggerPolicy(span_rows=150))
    batching.run_batching(spark, *paths, pace=WHOLE_INPUT)

    batches = brute.compute_anchored_batches(records, "arrived_at", 3, 500_000)
    expected = [
        ([row["record_id"] for row in batch_rows],) for _, _, batch_rows, _ in batches
    ]
    assert read_table_rows(tmp_path / "out", "record_ids") == sorted(expected)
    assert held(tmp_path / "checkpoint", 3) == []


ORDERED_JOBS = {
    "batches": (batching.run_batching, "sensor_readings", ["requests"]),
    "resends": (readings.run_resend_filter, "sensor_readings", ["passed"]),
    "windows": (readings.run_window_summaries, "sensor_readings", ["windows", "late"]),
    "monitoring": (
        monitoring.run_monitoring,
        "sensor_raw",
        ["archive", "alerts", "quarantine"],
    ),
}


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_multi_step_run_matches_single_step_on_unordered_files(
    spark, tables, model_store, tmp_path, name
):
    job, table_name, outputs = ORDERED_JOBS[name]
    records = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    for start in range(3):
        source = write_input_file(
            tmp_path / "in", records[start::3], TABLES[table_name]
        )

    def run_job(run_dir: str, **trigger_options) -> None:
        model_args = [model_store] if name == "monitoring" else []
        job(
            spark,
            source,
            *build_paths(tmp_path / run_dir, *outputs, "checkpoint"),
            *model_args,
            pace=TriggerPolicy(finish=True, **trigger_options),
        )

    def read_comparable_rows(table_path) -> list[dict]:
        ignored_columns = ("micro_batch", "emitted_at", "events", "payload")
        return [
            {
                column: value
                for column, value in row.items()
                if column not in ignored_columns
            }
            for row in read_table_rows(table_path)
        ]

    run_job("whole")
    with stops_at("pulseward.streaming.arrival.Step.hold", call=2):
        run_job("cut", batch_limit=1, span_rows=len(records) // 3 + 1)
    first_step_files = set((tmp_path / "cut").rglob("micro_batch=0/part-*"))
    run_job("cut")
    assert first_step_files and all(path.exists() for path in first_step_files)
    assert {0, 1, 2} <= {
        row["micro_batch"] for row in read_table_rows(tmp_path / "cut" / outputs[0])
    }
    for output in outputs:
        assert_rows_equal(
            read_comparable_rows(tmp_path / "cut" / output),
            read_comparable_rows(tmp_path / "whole" / output),
        )


def test_out_of_order_reading_is_recorded_and_not_deduplicated(spark, tmp_path):
    for record in (
        make_reading(1, 7200, message_id="x"),
        make_reading(2, 0, message_id="x"),
    ):
        write_input_file(tmp_path / "in", [record], READING)
        readings.run_resend_filter(
            spark, *build_paths(tmp_path, "in", "out", "checkpoint")
        )
    assert read_table_rows(tmp_path / "out", "record_id") == [(1,), (2,)]
    assert read_table_rows(
        tmp_path / "checkpoint" / "out_of_order", "record_id", "reason"
    ) == [(2, "behind_clock")]


def test_window_closed_at_end_of_input_is_not_reopened(spark, tmp_path):
    for records in (
        [make_reading(1, 0)],
        [make_reading(2, 1), make_reading(3, 1, patient_id="B")],
        [make_reading(4, 99)],
    ):
        write_input_file(tmp_path / "in", records, READING)
        readings.run_window_summaries(
            spark,
            *build_paths(tmp_path, "in", "out", "late", "checkpoint"),
            pace=WHOLE_INPUT,
        )
    assert read_table_rows(tmp_path / "out", "patient_id", "window_start") == [
        ("A", timestamp_at(0)),
        ("A", timestamp_at(99)),
        ("B", timestamp_at(0)),
    ]
    assert read_table_rows(tmp_path / "late", "record_id", "reason") == [
        (2, "window_written")
    ]


def test_batching_closes_idle_patient_batch_and_evicts_state(spark, tmp_path):
    write_input_file(
        tmp_path / "in",
        [make_reading(1, 0), make_reading(2, 1), make_reading(3, 3, patient_id="B")],
        READING,
    )
    batching.run_batching(spark, *build_paths(tmp_path, "in", "out", "checkpoint"))
    assert read_table_rows(tmp_path / "out", "msg_key", "record_ids") == [("A", [1, 2])]
    assert held(tmp_path / "checkpoint", 0, "patient_id") == [("B",)]


def test_live_batching_closes_batches_when_source_is_idle(spark, tmp_path):
    write_input_file(
        tmp_path / "in", [make_reading(1, arrived_at=datetime.now(UTC))], READING
    )
    paths = build_paths(tmp_path, "in", "out", "checkpoint")

    def read_committed_rows() -> list:
        return [
            row
            for marker in (tmp_path / "out").glob("*/_SUCCESS")
            for row in read_table_rows(marker.parent, "record_ids")
        ]

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            batching.run_batching, spark, *paths, pace=TriggerPolicy(every_seconds=0.5)
        )
        deadline = time.time() + 180
        while (
            not read_committed_rows() and not future.done() and time.time() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert read_committed_rows() == [([1],)]


def test_trigger_policy_rejects_interval_combined_with_finish():
    with pytest.raises(ValueError, match="keeps running"):
        TriggerPolicy(every_seconds=1, finish=True)


def test_analyzer_recovers_from_failure_between_alert_and_archive_writes(
    spark, tmp_path
):
    paths = build_paths(tmp_path, "in", "archive", "alerts", "checkpoint")
    critical_result = result(
        1, 0, [make_prediction(0.69), make_prediction(0.7), make_prediction(0.9, False)]
    )
    write_input_file(
        tmp_path / "in",
        [critical_result, critical_result, result(2, 1, [make_prediction(0.6)])],
        RESULT,
    )
    with stops_at("pulseward.streaming.analyzer.append_micro_batch", call=2):
        analyzer.run_analyzer(spark, *paths)
    write_input_file(tmp_path / "in", [critical_result, result(3, 10, None)], RESULT)
    analyzer.run_analyzer(spark, *paths)

    assert read_table_rows(
        tmp_path / "archive", "record_id", "has_anomaly", "archive_date"
    ) == [
        (1, True, "2025-03-20"),
        (2, True, "2025-03-20"),
        (3, False, "2025-03-21"),
    ]
    [alert] = read_table_rows(tmp_path / "alerts")
    assert (alert["msg_key"], alert["predictions"], len(alert["events"])) == (
        "A",
        critical_result["predictions"],
        3,
    )
    assert (
        alert["anomalies"] == [make_prediction(0.7) | {"event_index": 1}]
        and alert["emitted_at"]
    )


def test_analyzer_recovers_from_failure_before_publishing_to_storage_topic(
    spark, tmp_path
):
    *paths, topic = build_paths(
        tmp_path, "in", "archive", "alerts", "checkpoint", "storage"
    )
    write_input_file(
        tmp_path / "in",
        [result(1, 0, [make_prediction(0.9)]), result(2, 1, [])],
        RESULT,
    )
    with stops_at("pulseward.streaming.analyzer.publish"):
        analyzer.run_analyzer(spark, *paths, storage_topic=topic)
    analyzer.run_analyzer(spark, *paths, storage_topic=topic)
    assert (
        read_table_rows(topic, "record_id")
        == read_table_rows(tmp_path / "archive", "record_id")
        == [(1,), (2,)]
    )


def test_monitoring_preserves_open_batches_across_restart(spark, model_store, tmp_path):
    paths = [
        *build_paths(tmp_path, "in", "archive", "alerts", "quarantine", "checkpoint"),
        model_store,
    ]
    write_input_file(
        tmp_path / "in",
        [
            make_message(1, make_payload(**CRITICAL_VITALS), 0),
            make_message(2, make_payload(), 4),
            make_message(3, "[]", 4),
        ],
        MESSAGE,
    )
    with stops_at("pulseward.streaming.monitoring.append_micro_batch"):
        monitoring.run_monitoring(spark, *paths)
    write_input_file(
        tmp_path / "in", [make_message(4, make_payload(**CRITICAL_VITALS), 5)], MESSAGE
    )
    monitoring.run_monitoring(spark, *paths, pace=WHOLE_INPUT)
    assert read_table_rows(tmp_path / "archive", "record_id", "batch_size") == [
        (1, 1),
        (2, 2),
    ]
    assert read_table_rows(tmp_path / "alerts", "record_id") == [(1,), (2,)]
    assert read_table_rows(tmp_path / "quarantine", "record_id", "stage", "reason") == [
        (3, "validation", "not_object")
    ]


def test_deduplication_state_survives_restart_refreshes_and_expires(spark, tmp_path):
    micro_batches = [
        [
            make_reading(1, 0, message_id="x"),
            make_reading(2, 0, message_id="y"),
            make_reading(3, 600, message_id=None),
        ],
        [make_reading(4, 600, message_id="x"), make_reading(5, 601, message_id="")],
        [make_reading(6, 1200, message_id="x"), make_reading(7, 1200, message_id="y")],
    ]
    state_snapshots = []
    for batch_id, records in enumerate(micro_batches):
        write_input_file(tmp_path / "in", records, READING)
        readings.run_resend_filter(
            spark, *build_paths(tmp_path, "in", "out", "checkpoint")
        )
        state_snapshots.append(
            [
                message_id
                for message_id, in held(tmp_path / "checkpoint", batch_id, "message_id")
            ]
        )
    assert read_table_rows(tmp_path / "out", "record_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (7,),
    ]
    assert state_snapshots == [["x", "y"], ["x"], ["x", "y"]]


def test_windows_are_emitted_once_and_clock_skew_does_not_make_readings_late(
    spark, tmp_path
):
    paths = build_paths(tmp_path, "in", "out", "late", "checkpoint")
    future_dated_reading = make_reading(
        2, 13, patient_id="B", event_time=timestamp_at(9000)
    )
    write_input_file(
        tmp_path / "in",
        [make_reading(1, 0, heart_rate=60.0), future_dated_reading],
        READING,
    )
    readings.run_window_summaries(spark, *paths)
    assert read_table_rows(tmp_path / "out") == []

    on_time_reading = make_reading(3, 13, event_time=timestamp_at(2), heart_rate=80.0)
    write_input_file(
        tmp_path / "in",
        [on_time_reading, make_reading(4, 14, event_time=timestamp_at(2))],
        READING,
    )
    readings.run_window_summaries(spark, *paths)
    assert read_table_rows(
        tmp_path / "out", "patient_id", "reading_count", "mean_heart_rate"
    ) == [("A", 2, 70.0)]

    write_input_file(tmp_path / "in", [make_reading(5, 1)], READING)
    readings.run_window_summaries(spark, *paths, pace=WHOLE_INPUT)
    assert read_table_rows(tmp_path / "out", "patient_id", "reading_count") == [
        ("A", 2),
        ("B", 1),
    ]
    assert read_table_rows(tmp_path / "late", "record_id") == [(4,), (5,)]


def test_roster_scoring_picks_up_new_admissions_after_restart(
    spark, model_store, tmp_path
):
    for record_id, admitted_patient_id in ((1, "B"), (2, "A")):
        source = write_input_file(tmp_path / "in", [make_reading(record_id)], READING)
        roster_path = write_input_file(
            tmp_path / "roster",
            [{"patient_id": admitted_patient_id, "age": 80}],
            ROSTER,
        )
        readings.run_roster_scoring(
            spark,
            source,
            roster_path,
            *build_paths(tmp_path, "out", "checkpoint"),
            model_store,
        )
    assert read_table_rows(tmp_path / "out", "record_id", "on_roster") == [
        (1, False),
        (2, True),
    ]
