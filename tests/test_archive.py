"""Tests for archive backfill, rescoring, merging and compaction."""

from datetime import date, timedelta

import pytest

from pulseward.plans import archive, backfill
from pulseward.plans.compaction import run_compaction
from pulseward.schemas import READING, RESULT
from pulseward.streaming.analyzer import run_analyzer
from tests import brute_force as brute
from tests.support import (
    EPOCH,
    assert_rows_equal,
    timestamp_at,
    frame,
    write_input_file,
    build_paths,
    make_reading,
    result,
    rows,
    stops_at,
    read_table_rows,
    make_prediction,
)

CRITICAL_VITALS = {"heart_rate": 190.0, "temperature": 40.5, "oxygen_saturation": 78.0}
NORMAL_VITALS = {
    **{"heart_rate": 70.0, "temperature": 36.8, "oxygen_saturation": 98.0, "hrv": 80.0},
    **{
        "blood_pressure_systolic": 118,
        "blood_pressure_diastolic": 76,
        "age": 30,
        "weight_kg": 70.0,
        "height_m": 1.75,
    },
}


def test_backfill_scores_deduplicated_valid_readings(spark, data_dir, tables, models):
    sorted_readings = sorted(
        brute.valid_readings(tables["sensor_readings"]),
        key=lambda r: (r["arrived_at"], r["record_id"]),
    )
    deduplicated = [
        group[0]
        for group in brute.group_by(
            sorted_readings, lambda row: row["message_id"] or row["record_id"]
        ).values()
    ]

    def window_key(row):
        return row["patient_id"], row["event_time"] - (
            row["event_time"] - EPOCH
        ) % timedelta(seconds=3)

    expected = []
    for (patient_id, window_start), window_rows in brute.group_by(
        deduplicated, window_key
    ).items():
        scores = [
            brute.run_model(models["current"], brute.typed_features(row))
            for row in window_rows
        ]
        critical_count = sum(score >= 0.7 for score in scores)
        expected.append(
            {
                "patient_id": patient_id,
                "window_start": window_start,
                "event_date": window_start.date(),
                "batch_size": len(window_rows),
            }
            | {"max_score": max(scores), "has_anomaly": max(scores) > 0.5}
            | {"anomaly_count": critical_count, "alerted": critical_count > 0}
        )
    assert_rows_equal(backfill.monitoring_backfill(spark, data_dir), expected)


def test_backfill_overwrites_only_requested_date_partition(
    spark, model_store, tmp_path
):
    records = [
        make_reading(1, 0, **CRITICAL_VITALS),
        make_reading(2, 10, message_id="m1", **CRITICAL_VITALS),
        make_reading(3, 20, **CRITICAL_VITALS),
        make_reading(4, 20, heart_rate=-5.0),
    ]
    source = write_input_file(tmp_path / "in", records, READING)
    output = tmp_path / "out"
    backfill.run_backfill(spark, source, str(output), model_store)
    assert read_table_rows(output / "alerts", "record_ids") == [([1],), ([3],)]
    first_day_files = set(output.glob("*/event_date=2025-03-20/part-*"))

    backfill.run_backfill(
        spark,
        source,
        str(output),
        model_store,
        date(2025, 3, 21),
        date(2025, 3, 21),
        threshold=2.0,
    )
    assert read_table_rows(output / "archive", "event_date", "record_ids") == [
        ("2025-03-20", [1]),
        ("2025-03-21", [3]),
    ]
    assert read_table_rows(output / "alerts", "record_ids") == [([1],)]
    errors = ["Valid heart rate is required", "Heart rate out of range: -5.0"]
    assert read_table_rows(output / "quarantine", "errors") == [(errors,)]
    assert first_day_files == set(output.glob("*/event_date=2025-03-20/part-*"))


def test_rescoring_compares_old_and_new_alerts(spark, data_dir, tables, models):
    alert_changes = {
        (True, True): "kept",
        (True, False): "withdrawn",
        (False, True): "raised",
        (False, False): "none",
    }
    expected = []
    for row in {row["record_id"]: row for row in tables["inference_result"]}.values():
        old_count = sum(
            bool(item and item["anomaly"] and (item["score"] or 0) >= 0.7)
            for item in row["predictions"] or []
        )
        scores = [
            brute.run_model(models["candidate"], brute.typed_features(event))
            for event in row["events"] or []
        ]
        new_count = sum(score >= 0.7 for score in scores)
        expected.append(
            {
                "record_id": row["record_id"],
                "patient_id": brute.patient_of(row),
                "old_critical_count": old_count,
            }
            | {
                "new_scores": scores,
                "new_critical_count": new_count,
                "alert_change": alert_changes[old_count > 0, new_count > 0],
            }
        )
    assert_rows_equal(archive.archive_rescore(spark, data_dir), expected)


def test_in_place_rescoring_recovers_from_failure_and_is_idempotent(
    spark, model_store, tmp_path
):
    high_predictions = [make_prediction(0.75)]
    low_predictions = [make_prediction(0.1, False, "low")]
    records = [
        result(1, 0, high_predictions, events=[NORMAL_VITALS]),
        result(2, 10, low_predictions, events=[CRITICAL_VITALS]),
        result(3, 10, high_predictions, events=[CRITICAL_VITALS]),
    ]
    table_paths = build_paths(tmp_path, "archive", "alerts")
    run_analyzer(
        spark,
        write_input_file(tmp_path / "in", records, RESULT),
        *table_paths,
        str(tmp_path / "checkpoint"),
    )
    assert read_table_rows(tmp_path / "alerts", "record_id") == [(1,), (3,)]

    with stops_at("pulseward.sources.sinks.replace_partitions"):
        archive.run_rescore(spark, *table_paths, model_store)
    archive.run_rescore(spark, *table_paths, model_store)
    assert read_table_rows(tmp_path / "archive", "record_id", "has_anomaly") == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert read_table_rows(tmp_path / "alerts", "record_id", "model_name") == [
        (2, "candidate"),
        (3, "candidate"),
    ]

    snapshots = [read_table_rows(path) for path in table_paths]
    archive.run_rescore(spark, *table_paths, model_store)
    for path, snapshot in zip(table_paths, snapshots):
        assert_rows_equal(read_table_rows(path), snapshot, 0)


def test_rescoring_backfilled_archive_respects_date_range(spark, model_store, tmp_path):
    source = write_input_file(
        tmp_path / "in",
        [
            make_reading(1, 0, **CRITICAL_VITALS),
            make_reading(2, 20, **CRITICAL_VITALS),
            make_reading(3, 30, **NORMAL_VITALS),
        ],
        READING,
    )
    backfill.run_backfill(spark, source, str(tmp_path), model_store)
    archive.run_rescore(
        spark,
        *build_paths(tmp_path, "archive", "alerts"),
        model_store,
        first_date=date(2025, 3, 21),
    )
    expected = [("2025-03-20", [1], "current"), ("2025-03-21", [2], "candidate")]
    assert (
        read_table_rows(tmp_path / "alerts", "event_date", "record_ids", "model_name")
        == expected
    )
    expected.append(("2025-03-21", [3], "candidate"))
    assert (
        read_table_rows(tmp_path / "archive", "event_date", "record_ids", "model_name")
        == expected
    )


def test_merged_archive_accepts_new_merges_after_rescoring(
    spark, model_store, tmp_path
):
    merged_path, alerts_path = build_paths(tmp_path, "merged", "alerts")
    archive.merge_results(
        frame(
            spark,
            [result(1, 0, [make_prediction(0.1, False)], events=[CRITICAL_VITALS])],
            RESULT,
        ),
        merged_path,
    )
    archive.run_rescore(spark, merged_path, alerts_path, model_store)
    archive.merge_results(frame(spark, [result(2, 1, [])], RESULT), merged_path)
    assert read_table_rows(f"{merged_path}/batches", "record_id", "model_name") == [
        (1, "candidate"),
        (2, None),
    ]
    assert read_table_rows(alerts_path, "record_id", "batch_date") == [
        (1, "2025-03-20")
    ]


@pytest.mark.parametrize(
    ("archive_by", "alerts_by"), [("ward", "ward"), ("event_date", "batch_date")]
)
def test_rescoring_rejects_unsupported_partitioning_without_writing(
    spark, model_store, tmp_path, archive_by, alerts_by
):
    write_input_file(
        tmp_path / "archive" / f"{archive_by}=2025-03-20", [result(1, 0, [])], RESULT
    )
    write_input_file(
        tmp_path / "alerts" / f"{alerts_by}=2025-03-20", [result(1, 0, [])], RESULT
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="not laid out"):
        archive.run_rescore(
            spark, *build_paths(tmp_path, "archive", "alerts"), model_store
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_compaction_recovers_from_failure_and_analyzer_resumes(spark, tmp_path):
    paths = build_paths(tmp_path, "in", "archive", "alerts", "checkpoint")

    def analyze(*records: dict) -> None:
        write_input_file(tmp_path / "in", list(records), RESULT)
        run_analyzer(spark, *paths)

    def read_archive_rows() -> list[dict]:
        return [row | {"micro_batch": None} for row in read_table_rows(paths[1])]

    analyze(result(1, 0, [make_prediction(0.9)]), result(2, 10, []))
    analyze(result(3, 1, None))
    rows_before = read_archive_rows()
    already_compact_files = set(tmp_path.glob("archive/*=2025-03-21/*/part-*"))
    with stops_at("pulseward.sources.files.Location.move_to"):
        run_compaction(spark, paths[1])
    run_compaction(spark, paths[1])
    assert_rows_equal(read_archive_rows(), rows_before, 0)
    assert (
        len(files := set(tmp_path.glob("archive/*=*/*/part-*"))) == 2
        and already_compact_files < files
    )

    analyze(result(1, 0, [make_prediction(0.9)]), result(4, 2, []))
    run_compaction(spark, paths[1], last_date=date(2025, 3, 20))
    assert read_table_rows(paths[1], "record_id", "micro_batch") == [
        (1, -1),
        (2, 0),
        (3, -1),
        (4, -1),
    ]


def test_merge_with_null_batch_time_does_not_rewrite_earlier_partitions(
    spark, tmp_path
):
    old_batch, new_batch = (
        result(record_id, 86_400 * record_id, [make_prediction(0.2)], batch_time=None)
        for record_id in (1, 5)
    )
    archive.merge_results(frame(spark, [old_batch], RESULT), str(tmp_path))
    files = set(tmp_path.rglob("part-*"))
    archive.merge_results(frame(spark, [new_batch], RESULT), str(tmp_path))
    assert all(path.exists() for path in files)
    archive.merge_results(
        frame(
            spark,
            [old_batch | {"record_id": 9, "arrived_at": timestamp_at(10**6)}],
            RESULT,
        ),
        str(tmp_path),
    )
    assert read_table_rows(tmp_path / "batches", "record_id", "batch_date") == [
        (5, "2025-03-25"),
        (9, "2025-03-21"),
    ]


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    original = result(1, 0, [make_prediction(0.2, False)])
    redelivered = original | {
        "record_id": 9,
        "arrived_at": timestamp_at(500),
        "predictions": [make_prediction(0.9)],
    }
    early_records = [original, original, result(2, 1, [])]
    late_records = [redelivered, result(3, 10, None, batch_time=None)]

    def merge(records):
        archive.merge_results(frame(spark, records, RESULT), str(tmp_path))

    merge(late_records)
    with stops_at("pulseward.plans.archive.merge_into"):
        merge(early_records)
    merge(early_records)
    merge(late_records)
    assert read_table_rows(tmp_path / "deliveries", "record_id") == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]
    assert read_table_rows(tmp_path / "batches", "record_id", "predictions") == [
        (2, []),
        (3, []),
        (9, [make_prediction(0.9)]),
    ]
    history_df = archive.read_merged_batches(spark, str(tmp_path)).select(
        "record_id", "delivery_count", "first_arrived_at"
    )
    assert sorted(tuple(row.values()) for row in rows(history_df)) == [
        (2, 1, timestamp_at(1)),
        (3, 1, timestamp_at(10)),
        (9, 2, timestamp_at(0)),
    ]
