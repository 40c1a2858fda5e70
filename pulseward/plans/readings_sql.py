"""DuckDB SQL equivalents of the reports in `pulseward.plans.readings`."""

from pulseward.plans.common_sql import ARRIVAL_DATE, PATIENT, VALID_READINGS

_FAULTS = """faults AS (
    SELECT *,
        CASE WHEN coalesce(patient_id, '') = '' THEN 1 WHEN message_id = '' THEN 2 WHEN event_time IS NULL THEN 3
             WHEN heart_rate IS NULL OR (isfinite(heart_rate) AND heart_rate <= 0) THEN 4 END AS required,
        isfinite(heart_rate) AND heart_rate NOT BETWEEN 30 AND 250 AS bad_pulse,
        isfinite(oxygen_saturation) AND oxygen_saturation NOT BETWEEN 70 AND 100 AS bad_oxygen,
        isfinite(temperature) AND temperature NOT BETWEEN 35 AND 42 AS bad_temperature,
        NOT (isfinite(heart_rate) AND isfinite(oxygen_saturation) AND isfinite(temperature)) AS no_number
    FROM sensor_readings
)"""

READING_ERRORS = f"""
WITH {_FAULTS}, listed AS (
    SELECT record_id, list_filter([
        ['Patient ID is required', 'Message ID is required', 'Timestamp is required',
         'Valid heart rate is required'][required],
        CASE WHEN bad_pulse THEN printf('Heart rate out of range: %.1f', round(heart_rate, 1)) END,
        CASE WHEN bad_oxygen THEN printf('Oxygen saturation out of range: %.1f', round(oxygen_saturation, 1)) END,
        CASE WHEN bad_temperature THEN printf('Temperature out of range: %.1f', round(temperature, 1)) END,
        CASE WHEN no_number THEN 'Vital sign is not a number' END
    ], lambda error: error IS NOT NULL) AS errors
    FROM faults
)
SELECT record_id, len(errors) = 0 AS is_valid, errors FROM listed
"""

DAILY_ERROR_COUNTS = f"""
WITH {_FAULTS}, listed AS (
    SELECT {ARRIVAL_DATE} AS arrival_date, nullif(patient_id, '') AS patient_id,
        count(*) OVER (PARTITION BY {ARRIVAL_DATE}) AS day_total,
        list_filter([
            ['patient_id_missing', 'message_id_missing', 'timestamp_missing', 'heart_rate_invalid'][required],
            CASE WHEN bad_pulse THEN 'heart_rate_range' END,
            CASE WHEN bad_oxygen THEN 'oxygen_saturation_range' END,
            CASE WHEN bad_temperature THEN 'temperature_range' END,
            CASE WHEN no_number THEN 'not_a_number' END
        ], lambda code: code IS NOT NULL) AS codes
    FROM faults
)
SELECT arrival_date, error_code, count(*) AS reading_count, count(DISTINCT patient_id) AS patient_count,
       count(*) / max(day_total) AS day_share
FROM (SELECT *, unnest(CASE WHEN len(codes) = 0 THEN ['none'] ELSE codes END) AS error_code FROM listed)
GROUP BY arrival_date, error_code
"""

ENRICHED_READINGS = """
SELECT record_id,
    coalesce(hrv, CASE WHEN isfinite(heart_rate) AND heart_rate <> 0
                       THEN least(greatest(6000 / heart_rate, 20), 200) END) AS hrv,
    coalesce(bmi, CASE WHEN isfinite(weight_kg) AND isfinite(height_m) AND height_m > 0
                       THEN round((weight_kg / (height_m * height_m))::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE END) AS bmi,
    coalesce(nullif(activity_level, ''), 'unknown') AS activity_level
FROM sensor_readings
"""

DERIVED_MEASURES = """
SELECT record_id, on_roster, weight_kg, height_m, weight_kg / (height_m * height_m) AS bmi,
       systolic - diastolic AS pulse_pressure, (systolic + 2 * diastolic) / 3 AS mean_arterial_pressure
FROM (
    SELECT record_id, p.patient_id IS NOT NULL AS on_roster,
        blood_pressure_systolic::BIGINT AS systolic, blood_pressure_diastolic::BIGINT AS diastolic,
        list_filter([r.weight_kg, p.weight_kg], lambda x: isfinite(x) AND x > 0)[1] AS weight_kg,
        list_filter([r.height_m, p.height_m], lambda x: isfinite(x) AND x > 0)[1] AS height_m
    FROM sensor_readings r LEFT JOIN patient_roster p ON r.patient_id = p.patient_id
)
"""

ACTIVITY_BY_BAND = """
SELECT band, reported_level, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER (PARTITION BY band) AS band_share, avg(heart_rate) AS mean_heart_rate
FROM (
    SELECT heart_rate, coalesce(nullif(activity_level, ''), 'unknown') AS reported_level,
        CASE WHEN heart_rate < 60 THEN 'resting' WHEN heart_rate < 100 THEN 'light'
             WHEN heart_rate < 140 THEN 'moderate' ELSE 'vigorous' END AS band
    FROM sensor_readings WHERE heart_rate BETWEEN 30 AND 250
)
GROUP BY band, reported_level
"""

FIRST_READING_PER_MESSAGE = """
SELECT record_id, message_id, patient_id, arrived_at, count(*) OVER copies AS copy_count,
       max(arrived_at) OVER copies AS last_arrived_at,
       count(DISTINCT [heart_rate, temperature, oxygen_saturation]::VARCHAR) OVER copies > 1 AS conflicting
FROM sensor_readings
WINDOW copies AS (PARTITION BY message_id, CASE WHEN coalesce(message_id, '') = '' THEN record_id END)
QUALIFY row_number() OVER (copies ORDER BY arrived_at, record_id) = 1
"""

LATENESS_PER_PATIENT = f"""
SELECT patient AS patient_id, count(*) AS reading_count, count(*) FILTER (delay > 3) AS late_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (event_time < newest) AS out_of_order_count,
       min(delay) AS min_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT {PATIENT} AS patient, event_time, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay,
           max(event_time) OVER (PARTITION BY {PATIENT} ORDER BY arrived_at, record_id) AS newest
    FROM sensor_readings WHERE event_time IS NOT NULL
)
GROUP BY patient
"""

DAILY_VITALS = f"""
WITH {VALID_READINGS}
SELECT patient_id, event_date, vital, count(*) AS value_count, avg(value) AS mean,
       min(value) AS min_value, quantile_cont(value, 0.5) AS median, max(value) AS max_value
FROM (
    SELECT patient_id, make_timestamp(epoch_us(event_time))::DATE AS event_date,
        unnest(['heart_rate', 'temperature', 'oxygen_saturation', 'blood_pressure_systolic',
                'blood_pressure_diastolic', 'respiratory_rate']) AS vital,
        unnest([heart_rate, temperature, oxygen_saturation, blood_pressure_systolic,
                blood_pressure_diastolic, respiratory_rate]) AS value
    FROM valid
)
WHERE value IS NOT NULL
GROUP BY patient_id, event_date, vital
"""
