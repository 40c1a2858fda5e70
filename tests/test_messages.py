"""Tests comparing raw message reports with brute-force reference implementations."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from pulseward.plans import alerts, messages, readings
from pulseward.schemas import MESSAGE, READING_FIELDS
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    write_input_file,
    make_message,
    rows,
    read_table_rows,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def test_quarantine_lists_every_rejected_message(spark, data_dir, tables):
    expected = [
        {name: row[name] for name in ("record_id", "msg_key", "payload")}
        | {"reason": rejection[0], "errors": rejection[1]}
        for row in tables["sensor_raw"]
        if (rejection := brute.rejection_reason(row))
    ]
    assert_rows_equal(messages.message_quarantine(spark, data_dir), expected)


def test_quarantine_is_idempotent(spark, tmp_path):
    source = write_input_file(tmp_path / "raw", [make_message(1, "oops")], MESSAGE)
    for _ in range(2):
        messages.run_quarantine(spark, source, str(tmp_path))
    assert read_table_rows(tmp_path / "quarantine", "record_id", "reason") == [
        (1, "bad_json")
    ]


def test_field_normalization_preserves_values_and_types(spark, data_dir, tables):
    expected = []
    for row, payload in brute.decode_objects(tables["sensor_raw"]):
        fields = brute.canonical_fields(payload)
        expected.append(
            {
                "record_id": row["record_id"],
                "field_names": sorted(fields),
                "clash_count": len(payload) - len(fields),
                "patient_id": fields.get("patient_id") or None,
                "heart_rate": (
                    float(fields["heart_rate"])
                    if brute.is_finite(fields.get("heart_rate"))
                    else None
                ),
                "normalized": fields,
            }
        )
    actual = rows(messages.message_field_normalize(spark, data_dir))
    assert_rows_equal(
        [row | {"normalized": json.loads(row["normalized"])} for row in actual],
        expected,
        0,
    )


def test_timestamp_normalization_handles_all_formats(spark, data_dir, tables):
    expected = []
    for row, payload in brute.decode_objects(tables["sensor_raw"]):
        value = brute.canonical_fields(payload).get("timestamp")
        source, event_time = brute.resolve_event_time(value, row["arrived_at"])
        unparsed_text = (
            value
            if source in ("iso_unparsed", "fallback") and isinstance(value, str)
            else None
        )
        expected.append(
            {
                "record_id": row["record_id"],
                "ts_source": source,
                "event_time": event_time,
                "kept_text": unparsed_text,
            }
        )
    assert_rows_equal(messages.message_timestamp_normalize(spark, data_dir), expected)
    strict_overrides = {"ts_source": "unreadable", "event_time": None}
    expected_strict = [
        row | strict_overrides if row["ts_source"] == "fallback" else row
        for row in expected
    ]
    assert_rows_equal(
        messages.message_timestamp_strict(spark, data_dir), expected_strict
    )


def test_field_inventory(spark, data_dir, tables):
    occurrences = [
        (name, JSON_TYPES.get(type(value), "null"), row["arrived_at"])
        for row, payload in brute.decode_objects(tables["sensor_raw"])
        for name, value in payload.items()
    ]
    expected = [
        {
            "raw_name": name,
            "json_type": json_type,
            "canonical_name": brute.canonical_name(name),
        }
        | {
            "record_count": len(group),
            "first_seen": min(group)[2],
            "last_seen": max(group)[2],
        }
        for (name, json_type), group in brute.group_by(
            occurrences, lambda occurrence: occurrence[:2]
        ).items()
    ]
    assert_rows_equal(messages.message_field_inventory(spark, data_dir), expected)


def test_key_audit(spark, data_dir, tables):
    decoded_messages = brute.decode_objects(tables["sensor_raw"])
    id_pairs = [
        (brute.canonical_fields(payload).get("patient_id"), row["msg_key"])
        for row, payload in decoded_messages
    ]
    expected = [
        {
            "patient_id": patient_id,
            "record_count": len(pairs),
            "from_payload": sum(bool(payload_id) for payload_id, _ in pairs),
            "from_key": sum(bool(key and not payload_id) for payload_id, key in pairs),
            "keyless_count": sum(not key for _, key in pairs),
            "mismatch_count": sum(
                bool(payload_id and key and payload_id != key)
                for payload_id, key in pairs
            ),
        }
        for patient_id, pairs in brute.group_by(
            id_pairs, lambda pair: pair[0] or pair[1] or "unknown"
        ).items()
    ]
    assert_rows_equal(messages.message_key_audit(spark, data_dir), expected)


def test_request_quarantine_reports_first_error(spark, data_dir, tables):
    envelopes = {
        row["record_id"]: payload
        for row, payload in brute.decode_objects(tables["inference_request"])
    }
    expected = []
    for row in tables["inference_request"]:
        if error := brute.request_error(row["payload"]):
            payload_patient_id = brute.as_text(
                envelopes.get(row["record_id"], {}).get("patient_id")
            )
            id_fields = {
                "record_id": row["record_id"],
                "patient_id": brute.patient_of(
                    row | {"patient_id": payload_patient_id}
                ),
            }
            expected.append(
                id_fields | dict(zip(("reason", "event_index", "feature_name"), error))
            )
    assert_rows_equal(messages.inference_request_quarantine(spark, data_dir), expected)


def test_published_messages_decode_to_source_readings(spark, data_dir, tables):
    expected = []
    for key, patient_readings in brute.group_by(
        tables["sensor_readings"], brute.patient_of
    ).items():
        for sequence, row in enumerate(
            sorted(
                patient_readings, key=lambda row: (row["arrived_at"], row["record_id"])
            ),
            1,
        ):
            payload = {
                "message_id": row["message_id"],
                "patient_id": row["patient_id"],
                "timestamp": row["event_time"],
            }
            payload |= {
                n: (
                    row[n]
                    if isinstance(row[n], str) or brute.is_finite(row[n])
                    else None
                )
                for n in READING_FIELDS
            }
            expected.append(
                {
                    "record_id": row["record_id"],
                    "message_key": key,
                    "key_sequence": sequence,
                    "payload": payload,
                }
            )

    actual = rows(readings.reading_message_publish(spark, data_dir))
    key_partitions = {
        (row["message_key"], row.pop("topic_partition")) for row in actual
    }
    for row in actual:
        payload = row["payload"] = json.loads(row["payload"])
        payload["timestamp"] = payload["timestamp"] and datetime.fromisoformat(
            payload["timestamp"]
        )
        assert list(payload) == list(expected[0]["payload"])
    assert_rows_equal(actual, expected, 0)
    assert len(key_partitions) == len(dict(key_partitions))
    keys_per_partition = Counter(partition for _, partition in key_partitions)
    assert (
        sorted(keys_per_partition) == [0, 1, 2, 3]
        and min(keys_per_partition.values()) > len(key_partitions) / 8
    )


def test_publish_preserves_per_key_order_and_is_idempotent(
    spark, data_dir, tables, tmp_path
):
    for _ in range(2):
        readings.run_publish(
            spark, f"{data_dir}/sensor_readings.parquet", str(tmp_path)
        )
    total = 0
    for partition_dir in Path(tmp_path / "messages").glob("topic_partition=*"):
        rows_per_file = [
            pq.ParquetFile(path).read().to_pylist()
            for path in sorted(partition_dir.glob("part-*"))
        ]
        sort_keys = [
            (row["key"], row["key_sequence"])
            for file_rows in rows_per_file
            for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)
        total += len(sort_keys)
    assert total == len(tables["sensor_readings"])


def test_analyzer_emits_storage_message_per_batch_and_alerts_for_critical_batches(
    spark, data_dir, tables
):
    expected = []
    for row in {row["record_id"]: row for row in tables["inference_result"]}.values():
        anomalies = [
            item for item in row["predictions"] or [] if item and item["anomaly"]
        ]
        common_fields = {
            "record_id": row["record_id"],
            "patient_id": brute.patient_of(row),
            "timestamp": row["arrived_at"],
        }
        common_fields |= {"batch_size": row["batch_size"] or 0} | {
            n: len(row[n] or []) for n in ("events", "predictions")
        }
        expected.append(
            common_fields | {"topic": "storage", "has_anomaly": bool(anomalies)}
        )
        if critical_count := sum((item["score"] or 0) >= 0.7 for item in anomalies):
            expected.append(
                common_fields
                | {
                    "topic": "alerts",
                    "anomaly_count": critical_count,
                    "anomalies": critical_count,
                }
            )

    actual = []
    for row in rows(alerts.analyzer_messages(spark, data_dir)):
        payload = json.loads(row["payload"])
        assert row["msg_key"] == payload["patient_id"]
        payload |= {
            name: len(value)
            for name, value in payload.items()
            if isinstance(value, list)
        }
        payload |= {"timestamp": datetime.fromisoformat(payload["timestamp"])}
        actual.append(payload | {"record_id": row["record_id"], "topic": row["topic"]})
    assert_rows_equal(actual, expected)
