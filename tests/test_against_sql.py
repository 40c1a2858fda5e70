"""Check every query that has a SQL equivalent against the DuckDB result."""

import duckdb
import pytest

from pulseward.plans import (
    alerts,
    alerts_sql,
    archive,
    archive_sql,
    batches,
    batches_sql,
    dataset,
    dataset_sql,
    readings,
    readings_sql,
    study,
    study_sql,
)
from pulseward.schemas import TABLES
from pulseward.streaming import analyzer, dashboards, outputs_sql
from pulseward.streaming import readings as reading_streams
from tests.support import assert_rows_equal

SQL_BY_TRANSFORM = {
    analyzer.analyzer_service: outputs_sql.ARCHIVED_RECORDS,
    reading_streams.reading_dedup_stream: outputs_sql.DEDUPLICATED_READINGS,
    reading_streams.tumbling_window_stream: outputs_sql.ON_TIME_WINDOWS,
    dashboards.patient_latest_vitals_stream: outputs_sql.LATEST_READINGS,
    dashboards.hourly_alert_stream: outputs_sql.HOURLY_ALERT_COUNTS,
    readings.reading_validation: readings_sql.READING_ERRORS,
    readings.validation_error_summary: readings_sql.DAILY_ERROR_COUNTS,
    readings.reading_enrichment: readings_sql.ENRICHED_READINGS,
    readings.reading_derived_measures: readings_sql.DERIVED_MEASURES,
    readings.activity_band_summary: readings_sql.ACTIVITY_BY_BAND,
    readings.reading_dedup: readings_sql.FIRST_READING_PER_MESSAGE,
    readings.late_reading_report: readings_sql.LATENESS_PER_PATIENT,
    readings.patient_vital_summary: readings_sql.DAILY_VITALS,
    batches.tumbling_window_batches: batches_sql.ALIGNED_WINDOWS,
    alerts.anomaly_alerts: alerts_sql.ALERTS,
    alerts.scored_events: alerts_sql.EVENTS_WITH_PREDICTIONS,
    alerts.result_envelope_audit: alerts_sql.ENVELOPE_PROBLEMS,
    alerts.patient_daily_risk: alerts_sql.DAILY_RISK,
    alerts.top_risk_patients: alerts_sql.TOP_PATIENTS_PER_DAY,
    alerts.critical_threshold_sweep: alerts_sql.ALERTS_PER_THRESHOLD,
    alerts.daily_score_histogram: alerts_sql.DAILY_SCORE_BINS,
    alerts.alert_latency: alerts_sql.DAILY_LATENCY,
    alerts.alert_episodes: alerts_sql.EPISODES,
    archive.archive_incremental_merge: archive_sql.LATEST_DELIVERIES,
    dataset.dataset_patient_counts: dataset_sql.ROWS_PER_PATIENT,
    dataset.roster_coverage: dataset_sql.ROWS_PER_ROSTER_PATIENT,
    dataset.dataset_preview: dataset_sql.FIRST_ROWS,
    dataset.dataset_profile: dataset_sql.COLUMN_PROFILE,
    dataset.dataset_incomplete_rows: dataset_sql.INCOMPLETE_ROWS,
    dataset.dataset_category_shares: dataset_sql.CATEGORY_SHARES,
    dataset.dataset_dedup: dataset_sql.DISTINCT_ROWS,
    dataset.dataset_gender_encoding: dataset_sql.GENDER_INDICATOR,
    dataset.derived_feature_audit: dataset_sql.DERIVED_DIFFERENCES,
    dataset.respiratory_boxplot_by_gender: dataset_sql.RATE_BOX_PLOTS,
    dataset.correlation_matrix: dataset_sql.CORRELATIONS,
    dataset.feature_target_bins: dataset_sql.BINNED_FEATURES,
    study.training_table_build: study_sql.PREPARED_ROWS,
}


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet/*.parquet'"
        )
    return connection


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    actual = query(spark, data_dir)
    expected = duck.sql(SQL_BY_TRANSFORM[query]).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected.to_pylist())
