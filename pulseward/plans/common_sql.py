"""Shared DuckDB SQL expressions and CTEs."""

PATIENT = "coalesce(nullif(patient_id, ''), nullif(msg_key, ''), 'unknown')"

ARRIVAL_DATE = "make_timestamp(epoch_us(arrived_at))::DATE"

WINDOW_START = "make_timestamptz(epoch_us(event_time) - (epoch_us(event_time) % 3000000 + 3000000) % 3000000)"

VALID_READINGS = """valid AS (
    SELECT * FROM sensor_readings
    WHERE patient_id <> '' AND message_id IS DISTINCT FROM '' AND event_time IS NOT NULL
      AND heart_rate BETWEEN 30 AND 250
      AND coalesce(oxygen_saturation BETWEEN 70 AND 100, true)
      AND coalesce(temperature BETWEEN 35 AND 42, true)
)"""

RECORDS = f"""records AS (
    SELECT record_id, {PATIENT} AS patient_id, patient_id AS sent_id, msg_key, batch_size, batch_time, arrived_at,
           coalesce(batch_time, arrived_at) AS instant,
           make_timestamp(epoch_us(coalesce(batch_time, arrived_at)))::DATE AS batch_date,
           coalesce(events, []) AS events, coalesce(predictions, []) AS predictions
    FROM inference_result
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), pairs AS (
    SELECT *,
           coalesce(prediction.anomaly AND prediction.score >= 0.7 AND NOT isnan(prediction.score), false) AS critical
    FROM (
        SELECT * EXCLUDE (events, predictions), unnest(events) AS event, unnest(predictions) AS prediction,
               unnest(range(greatest(len(events), len(predictions)))) AS place
        FROM records
    )
), judged AS (
    SELECT records.*, coalesce(flagged, 0) AS flagged, coalesce(criticals, 0) AS criticals, top_score
    FROM records LEFT JOIN (
        SELECT record_id, count(*) FILTER (prediction.anomaly) AS flagged, count(*) FILTER (critical) AS criticals,
               max(prediction.score) FILTER (critical) AS top_score
        FROM pairs GROUP BY record_id
    ) USING (record_id)
)"""

DEDUPLICATED_ROWS = """kept AS (
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copy_count,
           coalesce(gender = 'Male', false)::INT AS gender_male
    FROM vitals_dataset GROUP BY ALL
)"""
