"""Test reports on small synthetic tables, with expected values calculated by hand from each report's definition."""

import math
from datetime import date

import pytest

from pulseward.plans import alerts, dataset, readings
from pulseward.schemas import STUDY_MEASURES, TABLES
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    make_reading,
    result,
    make_prediction,
)

# timestamp_at(6) is midnight between these two dates.
EVE, DAY = date(2025, 3, 20), date(2025, 3, 21)

FIRST_RESULT = result(
    1,
    0,
    [make_prediction(0.7), make_prediction(0.2, False, "low"), make_prediction(0.9)],
)
RESULTS = [
    FIRST_RESULT,
    FIRST_RESULT,
    result(
        2,
        60,
        [make_prediction(0.8)],
        events=[{"message_id": "old", "event_time": timestamp_at(50)}],
        batch_time=None,
    ),
    result(3, 121, [make_prediction(1.0)], patient_id=""),
    result(
        4,
        10,
        [make_prediction(0.9, False), make_prediction(0.6)],
        patient_id="B",
        msg_key="B",
        batch_size=None,
    ),
    result(
        5, 10, [make_prediction(0.8), None], patient_id="B", msg_key="B", events=None
    ),
]

READINGS = [
    make_reading(
        1,
        10,
        message_id="x",
        heart_rate=50.0,
        activity_level="resting",
        weight_kg=100.0,
    ),
    make_reading(
        2,
        20,
        message_id="x",
        heart_rate=70.0,
        event_time=timestamp_at(9),
        blood_pressure_systolic=120,
    ),
    make_reading(
        3,
        30,
        message_id=None,
        heart_rate=90.0,
        event_time=timestamp_at(32),
        activity_level="light",
    ),
    make_reading(
        4,
        40,
        message_id=None,
        patient_id=None,
        msg_key="B",
        heart_rate=-5.0,
        event_time=timestamp_at(37),
    ),
]


def make_export_row(row_no: int, rate: float | None, **overrides) -> dict:
    default_measures = dict(
        zip(
            STUDY_MEASURES,
            (60.0, 37.0, 98.0, 120, 90, 40, 80.0, 2.0, 0.1, 30.0, 20.0, 100.0),
            strict=True,
        )
    )
    default_attributes = {
        "patient_no": 7,
        "recorded_at": "",
        "gender": "Male",
        "risk_category": "Low Risk",
    }
    return {
        "row_no": row_no,
        "respiratory_rate": rate,
        **default_attributes,
        **default_measures,
        **overrides,
    }


EXPORT = [
    make_export_row(1, 10.0),
    make_export_row(2, 10.0),
    make_export_row(3, 12.0, heart_rate=64.0, derived_bmi=20.5),
    make_export_row(4, 14.0, heart_rate=68.0),
    make_export_row(5, 40.0, heart_rate=120.0, height_m=0.0),
    make_export_row(6, None, heart_rate=math.nan, gender=None),
]

ROSTER = [
    {"patient_id": "A", "age": 80, "height_m": 2.0},
    {"patient_id": "P007"},
    {"patient_id": "P8"},
]

# Maps each report to a filter condition followed by the rows expected after filtering.
CASES = {
    alerts.anomaly_alerts: (
        "true",
        (1, "A", timestamp_at(0), 3, 2, [0, 2], [0.7, 0.9], ["m1-0", "m1-2"]),
        (2, "A", None, 1, 1, [0], [0.8], ["old"]),
        (3, "A", timestamp_at(121), 1, 1, [0], [1.0], ["m3-0"]),
        (5, "B", timestamp_at(10), 2, 1, [0], [0.8], [None]),
    ),
    alerts.alert_episodes: (
        "true",
        ("A", timestamp_at(0), timestamp_at(60), 2, 3, 0.9),
        ("A", timestamp_at(121), timestamp_at(121), 1, 1, 1.0),
        ("B", timestamp_at(10), timestamp_at(10), 1, 1, 0.8),
    ),
    alerts.alert_latency: ("true", (EVE, 2, 2.0, 2.0, 2.0), (DAY, 2, 6.0, 9.6, 10.0)),
    alerts.top_risk_patients: (
        "true",
        (EVE, 1, "A", 2, 0.9, 80, None),
        (DAY, 1, "A", 2, 1.0, 80, None),
        (DAY, 2, "B", 1, 0.8, None, None),
    ),
    alerts.result_envelope_audit: (
        "true",
        (3, "key_mismatch", timestamp_at(121)),
        *(
            (4, problem, timestamp_at(10))
            for problem in ("size_mismatch", "flag_mismatch", "level_mismatch")
        ),
        *(
            (5, problem, timestamp_at(10))
            for problem in (
                "empty_batch",
                "size_mismatch",
                "misaligned",
                "bad_prediction",
            )
        ),
    ),
    alerts.patient_daily_risk: (
        "true",
        ("A", EVE, 1, 3, 2, 2, 1, 0.6, 0.9),
        ("A", DAY, 2, 2, 2, 2, 2, 0.9, 1.0),
        ("B", DAY, 2, 2, 2, 1, 1, 2.3 / 3, 0.9),
    ),
    alerts.scored_events: (
        "record_id in (2, 5)",
        (2, 0, "A", "old", timestamp_at(50), None, None, None, True, 0.8, "high", True),
        (5, 0, "B", None, None, None, None, None, True, 0.8, "high", True),
        (5, 1, "B", None, None, None, None, None, None, None, None, False),
    ),
    alerts.critical_threshold_sweep: (
        "threshold_percent in (60, 70, 85, 95)",
        (60, 6, 5, 2, 1.0),
        (70, 5, 4, 2, 0.8),
        (85, 2, 2, 1, 0.4),
        (95, 1, 1, 1, 0.2),
    ),
    alerts.daily_score_histogram: (
        f"batch_date = '{DAY}' and (score_count > 0 or bin_no = 0)",
        *(
            (DAY, bin_no, count, count / 5)
            for bin_no, count in {0: 0, 18: 1, 24: 2, 27: 1, 29: 1}.items()
        ),
    ),
    readings.reading_dedup: (
        "true",
        (1, "x", "A", timestamp_at(10), 2, timestamp_at(20), True),
        (3, None, "A", timestamp_at(30), 1, timestamp_at(30), False),
        (4, None, None, timestamp_at(40), 1, timestamp_at(40), False),
    ),
    readings.late_reading_report: (
        "true",
        ("A", 3, 1, 1, 1, -2.0, 11.0),
        ("B", 1, 0, 0, 0, 3.0, 3.0),
    ),
    readings.validation_error_summary: (
        "true",
        (DAY, "none", 3, 1, 0.75),
        *(
            (DAY, code, 1, 0, 0.25)
            for code in ("patient_id_missing", "heart_rate_range")
        ),
    ),
    readings.activity_band_summary: (
        "true",
        ("resting", "resting", 1, 1.0, 50.0),
        ("light", "unknown", 1, 0.5, 70.0),
        ("light", "light", 1, 0.5, 90.0),
    ),
    readings.patient_vital_summary: (
        "true",
        ("A", DAY, "heart_rate", 3, 70.0, 50.0, 70.0, 90.0),
        ("A", DAY, "blood_pressure_systolic", 1, 120.0, 120.0, 120.0, 120.0),
    ),
    readings.reading_derived_measures: (
        "record_id in (1, 4)",
        (1, True, 100.0, 2.0, 25.0, None, None),
        (4, False, None, None, None, None, None),
    ),
    dataset.dataset_profile: (
        "column_name in ('gender', 'respiratory_rate')",
        ("gender", "string", 6, 1, 1, *[None] * 8),
        (
            "respiratory_rate",
            "double",
            6,
            1,
            4,
            5,
            17.2,
            math.sqrt(660.8 / 4),
            10.0,
            10.0,
            12.0,
            14.0,
            40.0,
        ),
    ),
    dataset.dataset_category_shares: (
        "true",
        ("gender", "Male", 5, 1.0, 1),
        ("gender", None, 1, None, None),
        ("risk_category", "Low Risk", 6, 1.0, 1),
    ),
    dataset.dataset_incomplete_rows: (
        "true",
        (6, 7, ["gender", "respiratory_rate", "heart_rate"], True),
    ),
    dataset.derived_feature_audit: (
        "true",
        ("derived_pulse_pressure", 5, 0, 0, 0.0, 0.0),
        ("derived_bmi", 4, 1, 1, 0.125, 0.5),
        ("derived_map", 5, 0, 0, 0.0, 0.0),
    ),
    dataset.respiratory_boxplot_by_gender: (
        "true",
        (1, 4, 11.5, 13.0, 20.5, 10.0, 14.0, 1),
    ),
    dataset.correlation_matrix: (
        "column_a = 'heart_rate' and column_b in ('heart_rate', 'respiratory_rate', 'age', 'derived_bmi')",
        ("heart_rate", "heart_rate", 4, 1.0),
        ("heart_rate", "respiratory_rate", 4, 1.0),
        ("heart_rate", "age", 4, None),
        ("heart_rate", "derived_bmi", 4, -7 / math.sqrt(2384 * 0.1875)),
    ),
    dataset.feature_target_bins: (
        "feature_name in ('age', 'derived_bmi')",
        ("age", 0, 4, 40.0, 19.0, 10.0, 40.0),
        ("derived_bmi", 0, 3, 20.0, 64 / 3, 10.0, 40.0),
        ("derived_bmi", 29, 1, 20.5, 12.0, 12.0, 12.0),
    ),
    dataset.roster_coverage: (
        "true",
        ("A", None, 0, "bad_code"),
        ("P007", 7, 6, "matched"),
        ("P8", 8, 0, "no_data"),
    ),
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("worked")
    table_names = (
        "inference_result",
        "sensor_readings",
        "vitals_dataset",
        "patient_roster",
    )
    for name, records in zip(
        table_names, (RESULTS, READINGS, EXPORT, ROSTER), strict=True
    ):
        write_input_file(input_dir / f"{name}.parquet", records, TABLES[name])
    return str(input_dir)


@pytest.mark.parametrize("report", CASES)
def test_report_matches_hand_calculated_rows(spark, small_tables, report):
    condition, *expected = CASES[report]
    actual_df = report(spark, small_tables).filter(condition)
    assert_rows_equal(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )
