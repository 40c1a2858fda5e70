"""Tests for loading study exports and converting their rows to sensor events. Malformed lines are synthetic."""

import json
import os

from pulseward.operators.roster import VITAL_DEFAULTS
from pulseward.plans import dataset, imports, study
from pulseward.sources.workspace import session_settings
from pulseward.streaming import exports, validation
from tests import brute_force as brute
from tests.odd_rows import CSV_LINE, EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    build_paths,
    rows,
    stops_at,
    read_table_rows,
)

HEADER = (
    "Patient ID,Timestamp,Gender,Risk Category,Respiratory Rate,Heart Rate,Body Temperature,Oxygen Saturation,"
    "Systolic Blood Pressure,Diastolic Blood Pressure,Age,Weight (kg),Height (m),"
    "Derived_HRV,Derived_Pulse_Pressure,Derived_BMI,Derived_MAP"
)


def test_csv_load_parses_valid_lines(spark, data_dir, tables):
    parsed_lines = [
        (row["file_name"], brute.parse_csv_line(row["line_text"]))
        for row in tables["vitals_csv"]
    ]
    expected = [
        {"file_name": name, **fields}
        for name, fields in parsed_lines
        if isinstance(fields, dict)
    ]
    assert_rows_equal(dataset.csv_dataset_load(spark, data_dir), expected, 0)


def test_ledger_accounts_for_every_line(spark, data_dir, tables):
    expected = []
    for name, lines in brute.group_by(
        tables["vitals_csv"], lambda row: row["file_name"]
    ).items():
        parsed_lines = [brute.parse_csv_line(row["line_text"]) for row in lines]
        patient_numbers = [
            fields["patient_no"] for fields in parsed_lines if isinstance(fields, dict)
        ]
        expected.append(
            {
                "file_name": name,
                "skipped_count": parsed_lines.count("skipped"),
                "rejected_count": parsed_lines.count("rejected"),
            }
            | {
                "loaded_count": len(patient_numbers),
                "patient_count": len(set(patient_numbers) - {None}),
            }
        )
    assert_rows_equal(exports.csv_folder_stream(spark, data_dir), expected)


def test_reloading_directory_overwrites_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "notes.txt").write_text("not an export")
    for lines in (
        [CSV_LINE] * 3,
        [CSV_LINE, "1,2", CSV_LINE.replace("36.8", "warm"), '"open'],
    ):
        (tmp_path / "in" / "ward a+b.csv").write_text(
            "\r\n".join([HEADER, *lines]), encoding="utf-8-sig"
        )
        dataset.run_export_load(spark, *build_paths(tmp_path, "in", "out"))
    assert read_table_rows(tmp_path / "out" / "rows", "file_name", "derived_map") == [
        ("ward a+b.csv", 93.33)
    ]
    assert read_table_rows(tmp_path / "out" / "quarantine", "reason", "file_name") == [
        (reason, "ward a+b.csv")
        for reason in ("broken_quoting", "unreadable_number", "wrong_field_count")
    ]


def test_streaming_load_ingests_each_file_exactly_once(spark, tmp_path):
    paths = build_paths(tmp_path, "in", "out", "checkpoint")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([HEADER, CSV_LINE, "", CSV_LINE, "short"])
    )
    with stops_at("pulseward.streaming.exports.append_micro_batch", call=3):
        exports.run_export_watch(spark, *paths)
    (tmp_path / "in" / "years old.csv").write_text("\n".join([HEADER, CSV_LINE]))
    os.utime(tmp_path / "in" / "years old.csv", (10**9, 10**9))
    exports.run_export_watch(spark, *paths)
    ledger = read_table_rows(tmp_path / "out" / "ledger", *exports.LEDGER.names)
    assert ledger == [("a.csv", 2, 1, 2, 1), ("years old.csv", 1, 0, 1, 1)]
    assert len(read_table_rows(tmp_path / "out" / "rows")) == 3
    assert read_table_rows(tmp_path / "out" / "quarantine", "line_text") == [("short",)]


def test_streaming_and_batch_loads_match_regardless_of_file_splits_and_column_order(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        *(CSV_LINE.replace("75.5", str(heart_rate)) for heart_rate in range(2, 80)),
    ]
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "B.CSV").write_text(
        "\n".join(",".join(line.split(",")[-2::-1]) for line in lines)
    )
    (tmp_path / "in" / "bare.csv").write_text("\n".join(["", *lines[1:]]))
    exports.run_export_watch(
        spark, *build_paths(tmp_path, "in", "watched", "checkpoint")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        dataset.run_export_load(spark, *build_paths(tmp_path, "in", "loaded"))

    batch_rows = read_table_rows(tmp_path / "loaded" / "rows")
    assert_rows_equal(
        read_table_rows(tmp_path / "watched" / "rows"),
        [row | {"micro_batch": 0} for row in batch_rows],
        0,
    )
    assert len({row["row_no"] for row in batch_rows}) == 3 * 78
    assert all(
        (row["heart_rate"], row["respiratory_rate"]) == (row["line_no"], 16)
        for row in batch_rows
    )
    assert all(
        (row["derived_map"] is None) == (row["file_name"] == "B.CSV")
        for row in batch_rows
    )


def test_readings_import_maps_columns_by_header_and_is_idempotent(spark, tmp_path):
    files = {
        "a.csv": [
            "",
            'Heart Rate,"Ward (Bed)",patient id,heart_rate,Systolic Blood Pressure',
            '1,"4,""b""", 007, 6.5e1 ,-119.9',
            "1,NA,,N/A,null",
            'Heart Rate,"Ward (Bed)",patient id,heart_rate,Systolic Blood Pressure',
            *("1,,7,1e999,1", "1,,7,1,3e9", "1,,7,1d,1", "1,,7,1", '1,"x,7,1,1'),
        ],
        "b.csv": ["Heart Rate", "70"],
        "c.csv": ['"Patient ID', "7"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    first_run_rows = rows(
        imports.run_readings_import(spark, *build_paths(tmp_path, "in", "out")).orderBy(
            "line_id"
        )
    )
    assert (
        rows(
            imports.run_readings_import(
                spark, *build_paths(tmp_path, "in", "out")
            ).orderBy("line_id")
        )
        == first_run_rows
    )
    assert [list(row.values())[3:] for row in first_run_rows] == [
        [" 007", None, 65.0, -119, 80, 37.0, 98.0, 16, [("ward_bed", '4,"b"')]],
        [None, None, None, None, 80, 37.0, 98.0, 16, [("ward_bed", None)]],
    ]
    reasons = [
        reason
        for *_, reason in read_table_rows(
            tmp_path / "out" / "quarantine", "file_name", "line_no", "reason"
        )
    ]
    assert reasons[:3] == ["unreadable_number"] * 3
    assert reasons[3:] == [
        "wrong_field_count",
        "broken_quoting",
        "no_patient_column",
        "broken_header",
    ]


def test_imported_readings_match_parsed_csv_lines(spark, data_dir, tables):
    readings_by_line_id = {
        row["line_id"]: row
        for row in rows(imports.csv_readings_import(spark, data_dir))
    }
    assert len({row["message_id"] for row in readings_by_line_id.values()}) == len(
        readings_by_line_id
    )
    for line in tables["vitals_csv"]:
        fields = brute.parse_csv_line(line["line_text"])
        if isinstance(fields, dict) and line not in EDGE_CASE_ROWS["vitals_csv"]:
            assert all(
                readings_by_line_id[line["line_id"]][name] == fields[name]
                for name in ("recorded_at", *VITAL_DEFAULTS)
            )
        assert fields != "skipped" or line["line_id"] not in readings_by_line_id


def test_converts_export_rows_to_sensor_events(spark, data_dir, tables):
    rows_by_patient_no = brute.group_by(
        tables["vitals_dataset"], lambda row: str(row["patient_no"])
    )
    expected = []
    for patient in tables["patient_roster"]:
        for row in rows_by_patient_no.get(
            patient["patient_id"].replace("P", "").lstrip("0"), []
        ):
            vitals = {
                name: default if row[name] is None else row[name]
                for name, default in VITAL_DEFAULTS.items()
            }
            heart_rate = vitals["heart_rate"]
            respiratory_rate = (
                row["respiratory_rate"]
                if brute.is_finite(row["respiratory_rate"])
                else heart_rate / 4.5
            )
            activity_level = (
                "resting"
                if heart_rate < 60
                else (
                    "light"
                    if heart_rate < 100
                    else "moderate" if heart_rate < 140 else "vigorous"
                )
            )
            expected.append(
                {
                    name: patient[name]
                    for name in ("patient_id", "age", "weight_kg", "height_m")
                }
                | {
                    "row_no": row["row_no"],
                    "event_time": brute.parse_timestamp(row["recorded_at"]),
                    **vitals,
                }
                | {
                    "respiratory_rate": (
                        int(respiratory_rate) if abs(respiratory_rate) < 2**31 else None
                    ),
                    "activity_level": activity_level,
                }
            )
    actual = rows(dataset.dataset_to_sensor_events(spark, data_dir))
    assert len({row.pop("message_id") for row in actual} - {None, ""}) == len(actual)
    assert_rows_equal(actual, expected, 0)


def test_replayed_messages_match_source_events(spark, data_dir):
    events = {
        row["message_id"]: row
        for row in rows(dataset.dataset_to_sensor_events(spark, data_dir))
    }
    messages = rows(dataset.export_replay_messages(spark, data_dir))
    assert len({row["record_id"] for row in messages}) == len(messages) == len(events)
    for row in messages:
        payload = json.loads(row["payload"])
        event = events[payload["message_id"]]
        assert (row["msg_key"], brute.parse_timestamp(payload.get("timestamp"))) == (
            event["patient_id"],
            event["event_time"],
        )
        json_safe_fields = {
            name: value
            for name, value in event.items()
            if isinstance(value, str) or brute.is_finite(value)
        }
        assert json_safe_fields.items() - payload.items() == {
            ("row_no", event["row_no"])
        }


def test_loaded_exports_feed_training_table_and_validation_stream(
    spark, tmp_path, data_dir
):
    (tmp_path / "in").mkdir()
    lines = [
        CSV_LINE.replace("75.5", str(heart_rate)) for heart_rate in (60, 70, 70, 300)
    ]
    (tmp_path / "in" / "a.csv").write_text("\n".join([HEADER, *lines]))
    dataset.run_export_load(spark, *build_paths(tmp_path, "in", "loaded"))
    export_path, raw_path = build_paths(tmp_path, "loaded/rows", "raw")

    study.run_training_table(spark, export_path, str(tmp_path / "study"))
    training_rows = read_table_rows(tmp_path / "study" / "rows", "row_no", "heart_rate")
    assert [
        (row_no - training_rows[0][0], heart_rate)
        for row_no, heart_rate in training_rows
    ] == [(0, 60), (1, 70), (3, 300)]

    for _ in range(2):
        dataset.run_export_replay(
            spark, export_path, f"{data_dir}/patient_roster.parquet", raw_path
        )
    validation.run_validation(
        spark, raw_path, *build_paths(tmp_path, "events", "quarantine", "checkpoint")
    )
    assert read_table_rows(tmp_path / "events", "patient_id", "heart_rate") == [
        ("P007", 60),
        ("P007", 70),
        ("P007", 70),
    ]
    assert read_table_rows(tmp_path / "quarantine", "errors") == [
        (["heart_rate_range"],)
    ]
