"""Edge-case rows with boundary and invalid values. All data, including the malformed text, is synthetic."""

import json
from datetime import timedelta
from math import inf, nan

from tests.support import (
    ABSENT,
    EPOCH,
    timestamp_at,
    make_message,
    make_payload,
    make_reading,
    result,
    make_prediction,
)

FIRST_ID = 2**40

TIMESTAMPS = [
    *(
        None,
        ABSENT,
        "",
        0,
        0.0,
        "0",
        True,
        [1],
        {"at": "T"},
        nan,
        inf,
        "Tuesday",
        "garbage",
        "2025-03-09",
    ),
    *(
        "2024-07-19 21:53:45.729841",
        "2024-07-19 21:53:45.5",
        "2024-07-19 21:53:45Z",
        "2024-07-19T21:53:45.1234567",
    ),
    *(
        "2024-07-19T21:53:45-09:30",
        "2024-07-19T21:53:45.5Z",
        "2024-07-19T21:53:45\n",
        " 2024-07-19 21:53:45",
    ),
    *(
        "2025-02-29T00:00:00",
        "2024-02-29 00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01 00:00:60",
    ),
    *(
        "0000-01-01T00:00:00",
        "0001-01-02T00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-30T23:59:59",
    ),
    "2025-01-01t00:00:00",
    *(
        1721424825729,
        "1721424825729",
        1721424825729.9,
        -1.5,
        "-5",
        "١٢٣",
        "1_000",
        253402300800000,
        10**30,
        "9" * 400,
    ),
]

PAYLOADS = [
    *(
        None,
        "",
        " ",
        "oops",
        "null",
        "NaN",
        "404",
        '"text"',
        "[1]",
        "[]",
        "{}",
        " {} \n",
        "{}{}",
        "{},{}",
        "{},null",
    ),
    *(
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 01}',
        '{"a": +INF}',
        '{"a": 1,}',
        "{1: 2}",
        '{"a": [1,,2], "b": 1}',
    ),
    *(make_payload(timestamp=value) for value in TIMESTAMPS),
    *(
        make_payload(heart_rate=value)
        for value in (
            None,
            ABSENT,
            30,
            250,
            29.9,
            250.1,
            0,
            -5,
            "75",
            nan,
            inf,
            -inf,
            True,
        )
    ),
    *(
        make_payload(temperature=value)
        for value in (None, 35, 42, 42.1, "36.5", nan, [37])
    ),
    *(make_payload(oxygen_saturation=value) for value in (70, 100, 69.9, {"now": 98})),
    *(
        make_payload(patient_id=value)
        for value in (None, ABSENT, "", 0, 7, " a ", 'say "hi"\\', "|", "null|")
    ),
    *(make_payload(message_id=value) for value in (None, ABSENT, "", 12)),
    *(
        make_payload(hrv=value)
        for value in (None, 0, 55.5, "55", " 5e1 ", "high", "", nan, inf)
    ),
    *(
        make_payload(weight_kg=91.5, height_m=value)
        for value in (1.68, 0, -1.7, None, "1.68")
    ),
    *(
        make_payload(weight_kg=80.5, height_m=2, bmi=value)
        for value in (ABSENT, None, 22.2, nan)
    ),
    *(make_payload(activity_level=value) for value in (None, "", "Resting ")),
    make_payload(patient_id="", timestamp=None, temperature=50),
    make_payload(heart_rate="75", temperature=nan),
    make_payload(patient_id=ABSENT, **{"Patient ID": 1, "PATIENT_ID": 2}),
    make_payload(patient_id=ABSENT, **{"Patient ID": "B", "Patient Id": ""}),
    make_payload(patient_id=ABSENT, **{"patient id": "B", "Patient ID": None}),
    make_payload(patient_id=ABSENT, **{"patient id": "B", "PATIENT ID": None}),
    make_payload(
        **{
            "Heart Rate": None,
            "Body Temperature": 37,
            "body temperature": 99,
            "Foo (x)": 1,
            "ÉTAGE": 2,
            "": 3,
        }
    ),
    make_payload(
        device={"Wave": [1.50, nan, "NaN", None, {"a|": "|b"}], "q": '"{[\\'},
        note="tab\t😀\u0000",
    ),
    make_payload(wide="x" * 60_000),
    make_payload()[:-1]
    + ', "heart_rate": 80, "heart\\u005frate": 81, "n": {"a": 1, "a": 2}, "big": 1e999}',
]

EVENT_LISTS = [
    *(
        None,
        ABSENT,
        [],
        "lost",
        {},
        3,
        [None],
        [[]],
        [{}, 1],
        [{}],
        [{"heart_rate": 180, "message_id": 5}],
    ),
    *(
        [{"heart_rate": 70}, {"hrv": 1, "age": value, "height_m": None}]
        for value in (40, None, nan, "n/a")
    ),
    *(
        [{"temperature": value}]
        for value in ("36.5", "+.5e2", "", "NaN", "1e999", inf, True, [1], "0x10", "1d")
    ),
    [
        {"Heart Rate": None, "heart_rate": 60 + n % 150, "message_id": f"e{n}"}
        for n in range(700)
    ],
]

REQUESTS = [
    *(
        None,
        "[]",
        '{"events": [{}]} {}',
        '{"events": [], "events": [{"age": null, "age": 3}]}',
    ),
    *(make_payload(events=events, timestamp=1.5) for events in EVENT_LISTS),
    *(json.dumps({"patient_id": value, "events": [{}]}) for value in (None, "", 7)),
]

READING_OVERRIDES = [
    *(
        {"heart_rate": value}
        for value in (None, 30.0, 250.0, 29.9, 600.0, 0.0, -5.0, nan, inf, -inf)
    ),
    *({"heart_rate": value} for value in (59.9, 60.0, 100.0, 140.0)),
    *({"temperature": value} for value in (35.0, 42.0, 34.25, nan, -inf)),
    *({"oxygen_saturation": value} for value in (70.0, 100.0, 100.5, inf)),
    *(
        {"patient_id": value, "msg_key": key}
        for value in (None, "", " a ")
        for key in (None, "", "K")
    ),
    *({"message_id": value} for value in (None, None, "", "")),
    *({"message_id": "same", "temperature": value} for value in (nan, nan)),
    *({"message_id": "changed", "temperature": value} for value in (nan, None)),
    *({"weight_kg": 80.5, "height_m": value} for value in (2.0, 0.0, -1.7, nan, inf)),
    *({"hrv": value, "bmi": value} for value in (0.0, nan, inf)),
    *({"activity_level": value} for value in ("", " Light")),
    *(
        {"event_time": value}
        for value in (
            None,
            EPOCH - timedelta(seconds=1),
            timestamp_at(10**7),
            timestamp_at(0),
            timestamp_at(0),
        )
    ),
    {"patient_id": "", "event_time": None, "temperature": 50.0},
    {
        "patient_id": "ODD",
        "blood_pressure_systolic": 2**31 - 1,
        "blood_pressure_diastolic": -(2**31),
    },
]

# Duplicates at and just past the ten-minute deduplication window, and readings at and just past the lateness threshold.
TIMED_READINGS = [
    *((arrival, {"message_id": "again"}) for arrival in (0, 600, 1200, 1800.000001)),
    *(
        (arrival, {"patient_id": "L", "event_time": timestamp_at(0)})
        for arrival in (13, 13.000001)
    ),
]

PREDICTION_LISTS = [
    *(
        None,
        [],
        [None],
        [make_prediction(0.7), make_prediction(0.69), make_prediction(0.9, False)],
    ),
    *([make_prediction(0.6)], [make_prediction(0.5, False, "low")]),
    *([make_prediction(score)] for score in (None, nan, inf, -0.1, 0.0, 1.0)),
    *(
        [make_prediction(0.8, None)],
        [make_prediction(0.8, True, "High")],
        [make_prediction(0.8, True, None)],
    ),
]

RESULTS = [
    *(
        result(FIRST_ID + n, n, predictions)
        for n, predictions in enumerate(PREDICTION_LISTS)
    ),
    *[
        result(
            FIRST_ID + 50,
            1,
            [make_prediction(0.9), make_prediction(0.95)],
            events=None,
            batch_size=None,
            batch_time=None,
        )
    ]
    * 3,
    result(FIRST_ID + 51, 2, None, events=[], batch_time=None),
    result(
        FIRST_ID + 52,
        3,
        [make_prediction(0.9)],
        events=[None, {"hrv": nan}],
        patient_id="",
        msg_key=None,
    ),
    *(
        result(FIRST_ID + 60 + n, t, [make_prediction(0.9)], patient_id="E")
        for n, t in enumerate((0, 0, 60, 120, 180.000001))
    ),
]

EXPORT_ROW = {
    **{
        "patient_no": 2**53,
        "recorded_at": "2025-03-04 05:06:07",
        "gender": "Male",
        "risk_category": "Low Risk",
    },
    **{
        "respiratory_rate": 16.9,
        "heart_rate": 75.0,
        "temperature": 36.8,
        "oxygen_saturation": 97.0,
    },
    **{
        "blood_pressure_systolic": 120,
        "blood_pressure_diastolic": 80,
        "age": 40,
        "weight_kg": 75.0,
        "height_m": 1.8,
    },
    **{
        "derived_hrv": 70.0,
        "derived_pulse_pressure": 40.0,
        "derived_bmi": 23.15,
        "derived_map": 93.33,
    },
}

EXPORT_OVERRIDES = [
    *({}, {}, {"patient_no": 2**53 + 1}),
    *({"gender": "Male "}, {"gender": None}, {"gender": None}, {"recorded_at": "TBD"}),
    *(
        {"respiratory_rate": nan, "heart_rate": value}
        for value in (nan, nan, None, inf, 1e10)
    ),
    {"height_m": 0.0, "derived_bmi": inf},
    dict.fromkeys(EXPORT_ROW),
]

CSV_LINE = "7,2025-03-04 05:06:07,Male,Low Risk,16,75.5,36.8,97,120,80,40,75,1.8,70,40,23.15,93.33"

CSV_LINES = [
    *(
        "",
        " ",
        "Patient ID,x",
        '"Patient ID",x',
        CSV_LINE,
        CSV_LINE,
        CSV_LINE + ",",
        CSV_LINE[2:],
        "," * 16,
    ),
    *(
        CSV_LINE.replace("Male", text)
        for text in ('"a,""b"""', '""', '"NA"', " NA", 'a"b', '"a"b', '"a', ' "a"', "é")
    ),
    *(
        CSV_LINE.replace("75.5", text)
        for text in (
            " +7.5e1 ",
            ".5",
            "5.",
            '"5"',
            " ",
            "inf",
            "5d",
            "1e",
            "\t5",
            "nan",
        )
    ),
    *(
        CSV_LINE.replace("120", text)
        for text in (" -12 ", "+12", "12.0", "2147483647", "2147483648", "1e2")
    ),
    *(str(number) + CSV_LINE[1:] for number in (2**63 - 1, 2**63)),
    CSV_LINE.replace("Male", '"' + 'long, "" ' * 8000 + '"'),
]

EDGE_CASE_ROWS = {
    "sensor_raw": [
        make_message(FIRST_ID + n, payload, 4 * n, (None, "", "A", "K")[n % 4])
        for n, payload in enumerate(PAYLOADS)
    ],
    "inference_request": [
        make_message(FIRST_ID + n, payload, n, (None, "", "K")[n % 3])
        for n, payload in enumerate(REQUESTS)
    ],
    "sensor_readings": [
        *(
            make_reading(FIRST_ID - n, n / 4, **overrides)
            for n, overrides in enumerate(READING_OVERRIDES)
        ),
        *(
            make_reading(FIRST_ID + 1 + n, arrival, **overrides)
            for n, (arrival, overrides) in enumerate(TIMED_READINGS)
        ),
    ],
    "inference_result": RESULTS,
    "vitals_dataset": [
        {"row_no": FIRST_ID - n, **EXPORT_ROW, **overrides}
        for n, overrides in enumerate(EXPORT_OVERRIDES)
    ],
    "vitals_csv": [
        {
            "line_id": FIRST_ID + n,
            "file_name": "odd + new.csv",
            "line_no": n + 1,
            "line_text": line,
        }
        for n, line in enumerate(CSV_LINES)
    ],
    "patient_roster": [
        {"patient_id": "A", "age": 70, "weight_kg": 60.0, "height_m": 1.6},
        {"patient_id": "ODD", "weight_kg": nan, "height_m": -1.0},
        *(
            {"patient_id": patient_id}
            for patient_id in (f"P{2**53}", f"0P0{2**53}P", "P" + "1" * 19, "P7\n", "")
        ),
    ],
}
