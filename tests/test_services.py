"""Tests for the four services and the combined monitoring job against brute-force references on full tables."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulseward.learning.dense import ModelError
from pulseward.operators.enrichment import fill_hrv
from pulseward.operators.validation import ValidationRule, message_rules
from pulseward.schemas import MESSAGE, READING
from pulseward.streaming import analyzer, batching, inference, monitoring, validation
from pulseward.streaming.runner import WHOLE_INPUT
from tests import brute_force as brute
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    make_message,
    build_paths,
    make_payload,
    make_reading,
    rows,
    is_approx_equal,
    read_table_rows,
)


def test_validation_accepts_and_enriches(spark, data_dir, tables):
    actual = rows(validation.validation_service(spark, data_dir))
    actual_message_ids = {row["record_id"]: row["message_id"] for row in actual}
    expected, generated_ids = [], []
    for row, payload in brute.accepted_messages(tables["sensor_raw"]):
        numeric_fields = {
            name: float(value)
            for name, value in payload.items()
            if brute.is_number(value)
        }
        can_compute_bmi = (
            "weight_kg" in numeric_fields and numeric_fields.get("height_m", 0) > 0
        )
        bmi = (
            brute.round_two_places(
                numeric_fields["weight_kg"] / numeric_fields["height_m"] ** 2
            )
            if can_compute_bmi
            else None
        )
        if payload.get("message_id") is None:
            generated_ids.append(actual_message_ids[row["record_id"]])
        expected.append(
            {
                "record_id": row["record_id"],
                "message_id": brute.as_text(payload.get("message_id"))
                or generated_ids[-1],
            }
            | {
                "patient_id": payload["patient_id"],
                "event_time": brute.resolve_event_time(
                    payload["timestamp"], row["arrived_at"]
                )[1],
            }
            | {name: numeric_fields.get(name) for name in brute.VITAL_RANGES}
            | {
                "hrv": numeric_fields.get("hrv", 6000 / numeric_fields["heart_rate"]),
                "bmi": numeric_fields.get("bmi", bmi),
            }
            | {"activity_level": payload.get("activity_level") or "unknown"}
        )
    assert_rows_equal(actual, expected)
    assert all(generated_ids) and len(set(generated_ids)) == len(generated_ids) > 0


def test_validation_publishes_full_events_with_custom_rules_and_enrichers(
    spark, tmp_path
):
    payload = make_payload(
        message_id=None,
        timestamp=1721424825729,
        age="40",
        **{"Ward (Bed)": "4/8", "Device": {"Model": 1}},
    )
    records = [
        make_message(1, payload),
        make_message(2, make_payload(ward_bed="closed")),
        make_message(3, "oops"),
    ]
    rules = [
        *message_rules(),
        ValidationRule(
            "ward_closed", F.get_json_object("extras", "$.ward_bed") == "closed"
        ),
    ]
    enrichers = [fill_hrv, lambda df: df.withColumn("is_steady", F.col("hrv") > 50)]
    source = write_input_file(tmp_path / "raw", records, MESSAGE)
    validation.run_validation(
        spark,
        source,
        *build_paths(tmp_path, "out", "quarantine", "checkpoint"),
        rules,
        enrichers,
    )

    [event] = read_table_rows(tmp_path / "out")
    assert event["msg_key"] == "K"
    assert json.loads(event["payload"]) == {
        "message_id": event["message_id"],
        "patient_id": "A",
        "timestamp": "2024-07-19T21:33:45.729000Z",
        "heart_rate": 75,
        "age": "40",
        "ward_bed": "4/8",
        "device": {"Model": 1},
        "hrv": 80.0,
        "is_steady": True,
    }
    assert read_table_rows(
        tmp_path / "quarantine", "record_id", "reason", "errors"
    ) == [
        (2, "invalid", ["ward_closed"]),
        (3, "bad_json", []),
    ]


def test_batching_assigns_each_reading_to_exactly_one_batch(spark, data_dir, tables):
    expected = [
        {
            "first_record_id": batch_rows[0]["record_id"],
            "patient_id": patient_id,
            "opened_at": batch_rows[0]["arrived_at"],
        }
        | {
            "closed_at": closed_at,
            "batch_size": len(batch_rows),
            "record_ids": [row["record_id"] for row in batch_rows],
        }
        for patient_id, _, batch_rows, closed_at in brute.compute_anchored_batches(
            tables["sensor_readings"], "arrived_at", 3, 500_000
        )
    ]
    assert_rows_equal(batching.batching_service(spark, data_dir), expected)


def test_batching_writes_envelopes(spark, tmp_path):
    source = write_input_file(
        tmp_path / "in", [make_reading(2, 0.9, age=40), make_reading(1, 0.2)], READING
    )
    batching.run_batching(
        spark,
        source,
        *build_paths(tmp_path, "out", "checkpoint"),
        window_seconds=1,
        pace=WHOLE_INPUT,
    )
    [request] = read_table_rows(tmp_path / "out")
    event = {"patient_id": "A", "heart_rate": 75.0}
    assert request["msg_key"] == "A"
    assert json.loads(request["payload"]) == {
        "patient_id": "A",
        "events": [
            event | {"message_id": "m1", "timestamp": "2025-03-20T23:59:54.200000Z"},
            event
            | {
                "message_id": "m2",
                "timestamp": "2025-03-20T23:59:54.900000Z",
                "age": 40,
            },
        ],
        "batch_size": 2,
        "timestamp": timestamp_at(1.5).timestamp(),
    }


def test_inference_scores_every_event(spark, data_dir, tables, models):
    expected = []
    for row, envelope in brute.decode_objects(tables["inference_request"]):
        patient_id = brute.patient_of(
            row | {"patient_id": brute.as_text(envelope.get("patient_id"))}
        )
        for index, event in enumerate(
            [] if brute.request_error(row["payload"]) else envelope["events"]
        ):
            score = brute.run_model(models["current"], brute.json_features(event))
            expected.append(
                {
                    "record_id": row["record_id"],
                    "event_index": index,
                    "patient_id": patient_id,
                }
                | {
                    "batch_size": len(envelope["events"]),
                    "message_id": brute.as_text(event.get("message_id")),
                }
                | {
                    "score": score,
                    "anomaly": score > 0.5,
                    "risk_level": "high" if score > 0.5 else "low",
                }
            )
    assert_rows_equal(inference.inference_service(spark, data_dir), expected)


def test_inference_fails_fast_on_missing_model(spark, model_store, tmp_path):
    with pytest.raises(ModelError):
        inference.run_inference(
            spark,
            *build_paths(tmp_path, "in", "out", "quarantine", "checkpoint"),
            model_store,
            "gone",
        )
    assert not any(tmp_path.iterdir())


def test_monitoring_end_to_end(spark, data_dir, tables, models):
    events = []
    for row, payload in brute.accepted_messages(tables["sensor_raw"]):
        enriched_payload = (
            payload | {"hrv": 6000 / payload["heart_rate"]}
            if payload.get("hrv") is None
            else payload
        )
        events.append(
            row
            | {
                "patient_id": payload["patient_id"],
                "features": brute.json_features(enriched_payload),
            }
        )
    expected = []
    for patient_id, _, batch_rows, _ in brute.compute_anchored_batches(
        events, "arrived_at", 3, 500_000
    ):
        if not any(None in row["features"] for row in batch_rows):
            scores = [
                brute.run_model(models["current"], row["features"])
                for row in batch_rows
            ]
            critical_count = sum(score >= 0.7 for score in scores)
            expected.append(
                {
                    "first_record_id": batch_rows[0]["record_id"],
                    "patient_id": patient_id,
                }
                | {
                    "opened_at": batch_rows[0]["arrived_at"],
                    "batch_size": len(batch_rows),
                    "max_score": max(scores),
                }
                | {
                    "has_anomaly": max(scores) > 0.5,
                    "anomaly_count": critical_count,
                    "alerted": critical_count > 0,
                }
            )
    assert_rows_equal(monitoring.monitoring_end_to_end(spark, data_dir), expected)
    live_alerts = (
        monitoring.live_alert_delivery(spark, data_dir)
        .select("record_id", "anomaly_count")
        .collect()
    )
    assert sorted(live_alerts) == sorted(
        (row["first_record_id"], row["anomaly_count"])
        for row in expected
        if row["alerted"]
    )


def test_combined_job_matches_chained_services(spark, tables, model_store, tmp_path):
    source = write_input_file(
        tmp_path / "raw",
        tables["sensor_raw"][:2000] + EDGE_CASE_ROWS["sensor_raw"],
        MESSAGE,
    )
    combined_dir = tmp_path / "one"
    chained_dir = tmp_path / "four"
    outputs = build_paths(combined_dir, "archive", "alerts", "quarantine", "checkpoint")
    monitoring.run_monitoring(
        spark, source, *outputs, model_store, threshold=0.6, pace=WHOLE_INPUT
    )
    validation.run_validation(
        spark, source, *build_paths(chained_dir, "events", "invalid", "c1")
    )
    batching.run_message_batching(
        spark,
        *build_paths(chained_dir, "events", "requests", "unbatched", "c2"),
        pace=WHOLE_INPUT,
    )
    inference.run_inference(
        spark,
        *build_paths(chained_dir, "requests", "results", "unscored", "c3"),
        model_store,
    )
    analyzer.run_message_analyzer(
        spark,
        *build_paths(chained_dir, "results", "archive", "alerts", "unread", "c4"),
        threshold=0.6,
    )

    def read_comparable_rows(table_path) -> list[dict]:
        records = read_table_rows(table_path)
        for record in records:
            assert isinstance(record.pop("emitted_at"), datetime)
            del record["opened_at"], record["model_name"]
            for event in record["events"]:
                event["extras"] = json.loads(event["extras"])
                assert event["extras"].pop("processed_at") > 0
        return records

    for name in ("archive", "alerts"):
        assert_rows_equal(
            read_comparable_rows(combined_dir / name),
            read_comparable_rows(chained_dir / name),
            0,
        )
    quarantined_rows = [
        ("validation", *row)
        for row in read_table_rows(chained_dir / "invalid", "record_id", "reason")
    ]
    quarantined_rows += [
        ("inference", *row)
        for row in read_table_rows(chained_dir / "unscored", "record_id", "reason")
    ]
    assert read_table_rows(
        combined_dir / "quarantine", "stage", "record_id", "reason"
    ) == sorted(quarantined_rows)
    assert (
        read_table_rows(chained_dir / "unbatched")
        == read_table_rows(chained_dir / "unread")
        == []
    )

    requests = {
        row["record_id"]: json.loads(row["payload"])
        for row in read_table_rows(chained_dir / "requests")
    }
    for row in read_table_rows(chained_dir / "results"):
        response = json.loads(row["payload"])
        assert (
            len(response.pop("predictions")) == response["batch_size"]
            and row["msg_key"] == response["patient_id"]
        )
        assert is_approx_equal(response, requests[row["record_id"]], 0)
