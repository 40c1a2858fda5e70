"""DuckDB reference queries for the expected output of the streaming jobs after processing all input."""

from pulseward.plans.common_sql import (
    ARRIVAL_DATE,
    RECORDS,
    VALID_READINGS,
    WINDOW_START,
)

ARCHIVED_RECORDS = f"""
WITH {RECORDS}
SELECT record_id, patient_id, coalesce(batch_size, 0) AS batch_size, batch_time, {ARRIVAL_DATE} AS archive_date,
       len(events)::INT AS event_count, len(predictions)::INT AS prediction_count, flagged > 0 AS has_anomaly,
       criticals::INT AS anomaly_count, criticals > 0 AS alerted
FROM judged
"""

DEDUPLICATED_READINGS = """
SELECT record_id, message_id, patient_id, event_time, arrived_at, heart_rate
FROM sensor_readings
QUALIFY coalesce(message_id, '') = '' OR coalesce(
    arrived_at > lag(arrived_at) OVER (PARTITION BY message_id ORDER BY arrived_at, record_id) + INTERVAL 10 MINUTE,
    true
)
"""

ON_TIME_WINDOWS = f"""
WITH {VALID_READINGS}
SELECT patient_id, window_start, count(*) AS reading_count, avg(heart_rate) AS mean_heart_rate,
       min(oxygen_saturation) AS min_oxygen_saturation, max(temperature) AS max_temperature
FROM (SELECT *, {WINDOW_START} AS window_start FROM valid)
WHERE arrived_at <= window_start + INTERVAL 13 SECOND
GROUP BY patient_id, window_start
"""

LATEST_READINGS = f"""
WITH {VALID_READINGS}
SELECT patient_id, record_id, event_time, heart_rate, temperature, oxygen_saturation,
       count(*) OVER (PARTITION BY patient_id) AS reading_count
FROM valid
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC, record_id DESC) = 1
"""

HOURLY_ALERT_COUNTS = f"""
WITH {RECORDS}
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(instant))))) AS hour_start,
       count(*) AS batch_count, count(*) FILTER (flagged > 0) AS anomalous_count,
       count(*) FILTER (criticals > 0) AS alert_count, sum(criticals)::BIGINT AS critical_count
FROM judged GROUP BY 1
"""
