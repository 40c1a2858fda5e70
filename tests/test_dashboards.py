"""Tests for streaming dashboard aggregates and recovery from mid-write failures without double counting."""

from pulseward.schemas import MESSAGE, READING, RESULT
from pulseward.streaming import dashboards
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_input_file,
    make_message,
    build_paths,
    make_reading,
    result,
    rows,
    stops_at,
    read_table_rows,
    make_prediction,
)

POST_PUBLISH_PATCH_TARGET = "pulseward.sources.files.OwnFolder.remove"


def run_with_restart(
    spark, job, base_dir, schema, first_batch: list[dict], second_batch: list[dict]
) -> None:
    """Process the first batch, inject a failure just after the second is published, then restart the job."""
    paths = build_paths(base_dir, "in", "table", "checkpoint")
    write_input_file(base_dir / "in", first_batch, schema)
    job(spark, *paths)
    write_input_file(base_dir / "in", second_batch, schema)
    with stops_at(POST_PUBLISH_PATCH_TARGET):
        job(spark, *paths)
    job(spark, *paths)


def test_ingest_health(spark, data_dir, tables):
    expected = []
    records_by_hour = brute.group_by(
        tables["sensor_raw"],
        lambda r: r["arrived_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, records in records_by_hour.items():
        statuses = [
            (
                decoded
                if isinstance(decoded := brute.decode(row["payload"]), str)
                else "object"
            )
            for row in records
        ]
        sizes = [len((row["payload"] or "").encode()) for row in records]
        expected.append(
            {"hour_start": hour, "record_count": len(records)}
            | {"payload_bytes": sum(sizes), "max_payload_bytes": max(sizes)}
            | {
                f"{status}_count": statuses.count(status)
                for status in ("bad_json", "not_object", "object")
            }
        )
    assert_rows_equal(dashboards.ingest_health_stream(spark, data_dir), expected)


def test_ingest_health_recovers_after_restart(spark, tmp_path):
    first_batch = [make_message(1, "{}"), make_message(2, "é", 10)]
    second_batch = [make_message(3, None), make_message(4, "1")]
    run_with_restart(
        spark,
        dashboards.run_ingest_health,
        tmp_path,
        MESSAGE,
        first_batch,
        second_batch,
    )
    assert read_table_rows(
        tmp_path / "table", "record_count", "bad_json_count", "payload_bytes"
    ) == [(1, 1, 2), (3, 1, 3)]


def test_active_patients_estimate_is_within_tolerance(spark, data_dir, tables):
    records_by_day = brute.group_by(
        tables["sensor_readings"], lambda row: row["arrived_at"].date()
    )
    actual = {
        row["arrival_date"]: row
        for row in rows(dashboards.active_patients_stream(spark, data_dir))
    }
    assert actual.keys() == records_by_day.keys()
    for day, records in records_by_day.items():
        patient_count = len({row["patient_id"] for row in records if row["patient_id"]})
        assert actual[day]["reading_count"] == len(records)
        assert abs(actual[day]["patient_estimate"] - patient_count) <= max(
            2, 0.05 * patient_count
        )


def test_active_patients_recovers_after_restart(spark, tmp_path):
    first_batch = [make_reading(1), make_reading(2, 10, patient_id="")]
    second_batch = [make_reading(3), make_reading(4, patient_id="B")]
    run_with_restart(
        spark,
        dashboards.run_active_patients,
        tmp_path,
        READING,
        first_batch,
        second_batch,
    )
    assert read_table_rows(tmp_path / "table", "reading_count", "patient_estimate") == [
        (1, 0),
        (3, 2),
    ]


def test_late_reading_does_not_overwrite_newer_reading(spark, tmp_path):
    first_batch = [
        make_reading(1, 5),
        make_reading(2, 5, patient_id="B", temperature=37.0),
        make_reading(3, 5, patient_id="C"),
    ]
    second_batch = [
        make_reading(4, 9, event_time=timestamp_at(1)),
        make_reading(5, 9, patient_id="B"),
    ]
    paths = build_paths(tmp_path, "in", "table", "checkpoint")

    def ingest_and_read_latest(batch: list[dict]) -> list[tuple]:
        write_input_file(tmp_path / "in", batch, READING)
        dashboards.run_latest_vitals(spark, *paths, compact_every=2)
        latest_df = dashboards.read_latest_vitals(spark, paths[1])
        return sorted(
            latest_df.select(
                "patient_id", "record_id", "temperature", "reading_count"
            ).collect()
        )

    ingest_and_read_latest(first_batch)
    files = set((tmp_path / "table").rglob("part-*"))
    assert ingest_and_read_latest(second_batch) == [
        ("A", 1, None, 2),
        ("B", 5, None, 2),
        ("C", 3, None, 1),
    ]
    assert all(path.exists() for path in files)

    with stops_at(POST_PUBLISH_PATCH_TARGET):
        ingest_and_read_latest([make_reading(6, 10, patient_id="C")])
    assert ingest_and_read_latest([make_reading(7, 11, patient_id="C")]) == [
        ("A", 1, None, 2),
        ("B", 5, None, 2),
        ("C", 7, None, 3),
    ]


def test_hourly_alerts_include_late_data_and_deduplicate_records(spark, tmp_path):
    critical_result = result(1, 0, [make_prediction(0.9), make_prediction(0.8)])
    first_batch = [critical_result, result(2, 10, [])]
    second_batch = [
        critical_result,
        result(3, 10**6, [make_prediction(0.6)], batch_time=timestamp_at(1)),
    ]
    run_with_restart(
        spark, dashboards.run_hourly_alerts, tmp_path, RESULT, first_batch, second_batch
    )
    assert read_table_rows(tmp_path / "table", *dashboards.HOURLY_ALERTS.names[1:]) == [
        (1, 0, 0, 0),
        (2, 2, 1, 2),
    ]
