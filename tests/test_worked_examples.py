"""Synthetic test cases with hand-calculated results, independent of the implementation and brute-force reference."""

import json

from pyspark.sql import functions as F

from pulseward.functions import clinical
from pulseward.functions.fields import parse_patient_number, resolve_patient_id
from pulseward.functions.predictions import prediction
from pulseward.operators.messages import (
    accepted_events,
    check_messages,
    with_event_payload,
)
from pulseward.schemas import MESSAGE
from pulseward.sources.tables import create_local_dataframe
from tests.support import ABSENT, frame, make_message, make_payload, rows

EXPORT_COLUMN_ALIASES = {
    "Body Temperature": "temperature",
    "Systolic Blood Pressure": "blood_pressure_systolic",
    "Diastolic Blood Pressure": "blood_pressure_diastolic",
    "Derived_HRV": "hrv",
    "Derived_Pulse_Pressure": "pulse_pressure",
    "Derived_BMI": "bmi",
    "Derived_MAP": "map",
    "Weight (kg)": "weight_kg",
    "Respiratory Rate": "respiratory_rate",
    "Risk Category": "risk_category",
}

# Each case is (overrides applied to a valid message, expected fields in the published event).
ACCEPTED_CASES = [
    *[
        ({alias: 37}, {name: 37, alias: ABSENT})
        for alias, name in EXPORT_COLUMN_ALIASES.items()
    ],
    ({"heart_rate": 30}, {"hrv": 200.0}),
    ({"heart_rate": 75}, {"hrv": 80.0}),
    ({"heart_rate": 250, "hrv": None}, {"hrv": 24.0}),
    ({"hrv": "55"}, {"hrv": "55"}),
    ({"weight_kg": 91.5, "height_m": 1.68}, {"bmi": 32.42}),
    ({"weight_kg": 50.7, "height_m": 1.99}, {"bmi": 12.8}),
    ({"weight_kg": 75, "height_m": 0}, {"bmi": ABSENT}),
    ({"weight_kg": 75, "height_m": 1.8, "bmi": 22.2}, {"bmi": 22.2}),
    ({"activity_level": ""}, {"activity_level": "unknown"}),
    ({"oxygen_saturation": None}, {"oxygen_saturation": None}),
    ({"patient_id": 0}, {"patient_id": "0"}),
    ({"patient_id": 2, "Patient ID": 1}, {"patient_id": "1"}),
    (
        {"timestamp": "2024-07-19 21:53:45.5"},
        {"timestamp": "2024-07-19T21:53:45.500000Z"},
    ),
    ({"timestamp": "1721424825729"}, {"timestamp": "2024-07-19T21:33:45.729000Z"}),
    (
        {"timestamp": "2024-07-19T21:53:45+02:00"},
        {"timestamp": "2024-07-19T21:53:45+02:00"},
    ),
    ({"timestamp": "Tuesday"}, {"timestamp": "Tuesday"}),
    ({"timestamp": "garbage"}, {"timestamp": "2025-03-20T23:59:54.000000Z"}),
]

REJECTED_CASES = [
    ({"heart_rate": 29.9}, "invalid", ["heart_rate_range"]),
    ({"heart_rate": -5}, "invalid", ["heart_rate_invalid", "heart_rate_range"]),
    (
        {"patient_id": "", "timestamp": None, "temperature": 50},
        "invalid",
        ["patient_id_missing", "temperature_range"],
    ),
    ({"message_id": ""}, "invalid", ["message_id_missing"]),
    ({"timestamp": 0}, "invalid", ["timestamp_missing"]),
    ({"temperature": "36.5"}, "type_error", []),
    ({"heart_rate": float("nan")}, "not_a_number", []),
]


def checked(spark, cases):
    return check_messages(
        frame(
            spark,
            [make_message(n, make_payload(**case[0])) for n, case in enumerate(cases)],
            MESSAGE,
        )
    )


def evaluate_expression(spark, expression, schema: str, inputs: list[tuple]) -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, inputs, schema)
        .select(expression)
        .collect()
    ]


def test_accepted_messages(spark):
    events_df = with_event_payload(
        accepted_events(checked(spark, ACCEPTED_CASES))
    ).orderBy("record_id")
    for (_, expected), event in zip(ACCEPTED_CASES, rows(events_df), strict=True):
        fields = json.loads(event["payload"])
        assert {name: fields.get(name, ABSENT) for name in expected} == expected


def test_rejected_messages(spark):
    actual = rows(checked(spark, REJECTED_CASES).orderBy("record_id"))
    assert [(row["reason"], row["errors"]) for row in actual] == [
        case[1:] for case in REJECTED_CASES
    ]


def test_duplicate_json_keys_keep_first_position_and_large_integers_are_preserved(
    spark,
):
    payload_prefix = make_payload(heart_rate=ABSENT)[:-1]
    expected_by_suffix = {
        ',"heart_rate":70,"Heart Rate":80,"heart_rate":300}': 80,
        ',"Heart Rate":300,"heart_rate":70,"Heart Rate":80}': 70,
        ',"Heart Rate":80,"heart_rate":300,"heart_rate":90}': 90,
        ',"heart_rate":60,"serial":' + "9" * 5000 + "}": 60,
    }
    messages_df = frame(
        spark,
        [
            make_message(n, payload_prefix + suffix)
            for n, suffix in enumerate(expected_by_suffix)
        ],
        MESSAGE,
    )
    events = rows(accepted_events(check_messages(messages_df)).orderBy("record_id"))
    assert [event["heart_rate"] for event in events] == list(
        expected_by_suffix.values()
    ) and "9" * 5000 in events[-1]["extras"]


def test_activity_bands(spark):
    bands = evaluate_expression(
        spark,
        clinical.activity_band(),
        "heart_rate double",
        [(59.9,), (60,), (100,), (140,)],
    )
    assert bands == ["resting", "light", "moderate", "vigorous"]


def test_respiratory_rate_is_truncated_or_estimated(spark):
    respiratory_rate = clinical.resolve_respiratory_rate("measured", "pulse")
    assert evaluate_expression(
        spark,
        respiratory_rate,
        "measured double, pulse double",
        [(16.9, 120), (None, 75)],
    ) == [16, 16]


def test_pulse_pressure_and_mean_arterial_pressure(spark):
    pressures = F.struct(clinical.pulse_pressure(), clinical.mean_arterial_pressure())
    schema = "blood_pressure_systolic int, blood_pressure_diastolic int"
    assert evaluate_expression(spark, pressures, schema, [(120, 80)]) == [
        (40, 93.33333333333333)
    ]


def test_anomaly_threshold_is_exclusive(spark):
    actual = evaluate_expression(
        spark, prediction(F.col("score")), "score double", [(0.5,), (0.5000001,)]
    )
    assert actual == [(False, 0.5, "low"), (True, 0.5000001, "high")]


def test_parse_patient_number(spark):
    assert evaluate_expression(
        spark,
        parse_patient_number("code"),
        "code string",
        [("P001",), ("P010",), ("P000",)],
    ) == [1, 10, None]


def test_patient_id_falls_back_to_message_key(spark):
    records = [("A", "K"), ("", "K"), (None, "")]
    assert evaluate_expression(
        spark, resolve_patient_id(), "patient_id string, msg_key string", records
    ) == ["A", "K", "unknown"]
