"""DuckDB SQL equivalents of the reports in `pulseward.plans.alerts`."""

from pulseward.plans.common_sql import ARRIVAL_DATE, RECORDS

ALERTS = f"""
WITH {RECORDS}
SELECT record_id, patient_id, batch_time, coalesce(batch_size, 0) AS batch_size, count(*)::INT AS anomaly_count,
       list(place::INT ORDER BY place) AS event_indexes, list(prediction.score ORDER BY place) AS scores,
       list(event.message_id ORDER BY place) AS message_ids
FROM pairs WHERE critical GROUP BY ALL
"""

EVENTS_WITH_PREDICTIONS = f"""
WITH {RECORDS}
SELECT record_id, place::INT AS event_index, patient_id, event.message_id, event.event_time, event.heart_rate,
       event.temperature, event.oxygen_saturation, prediction.anomaly, prediction.score, prediction.risk_level,
       critical AS is_critical
FROM pairs
"""

ENVELOPE_PROBLEMS = f"""
WITH {RECORDS}, checked AS (
    SELECT record_id, prediction.anomaly AS flag, prediction.score AS score, prediction.risk_level AS level,
           coalesce(flag IS NOT NULL AND level IS NOT NULL AND score BETWEEN 0 AND 1, false) AS whole
    FROM (SELECT record_id, unnest(predictions) AS prediction FROM records)
), problems AS (
    SELECT record_id, 'empty_batch' AS problem FROM records WHERE len(events) = 0
    UNION SELECT record_id, 'size_mismatch' FROM records WHERE batch_size IS DISTINCT FROM len(events)
    UNION SELECT record_id, 'misaligned' FROM records WHERE len(events) <> len(predictions)
    UNION SELECT record_id, 'key_mismatch' FROM records WHERE NOT coalesce(sent_id = msg_key AND msg_key <> '', false)
    UNION SELECT record_id, 'bad_prediction' FROM checked WHERE NOT whole
    UNION SELECT record_id, 'flag_mismatch' FROM checked WHERE whole AND flag <> (score > 0.5)
    UNION SELECT record_id, 'level_mismatch' FROM checked WHERE whole AND level <> if(flag, 'high', 'low')
)
SELECT record_id, problem, arrived_at FROM problems JOIN records USING (record_id)
"""

DAILY_RISK = f"""
WITH {RECORDS}, counts AS (
    SELECT patient_id, batch_date, count(*) AS batch_count, sum(len(events))::BIGINT AS event_count,
           sum(flagged)::BIGINT AS flagged_count, sum(criticals)::BIGINT AS critical_count,
           count(*) FILTER (criticals > 0) AS alert_count
    FROM judged GROUP BY ALL
), scores AS (
    SELECT patient_id, batch_date, avg(prediction.score) AS mean_score, max(prediction.score) AS max_score
    FROM pairs WHERE isfinite(prediction.score) GROUP BY ALL
)
SELECT * FROM counts LEFT JOIN scores USING (patient_id, batch_date)
"""

TOP_PATIENTS_PER_DAY = f"""
WITH {RECORDS}, ranked AS (
    SELECT batch_date, patient_id, count(*) AS critical_count, max(prediction.score) AS max_score,
           row_number() OVER (PARTITION BY batch_date ORDER BY critical_count DESC, max_score DESC, patient_id) AS place
    FROM pairs WHERE critical GROUP BY batch_date, patient_id
)
SELECT batch_date, place::INT AS risk_rank, patient_id, critical_count, max_score, age, gender
FROM ranked LEFT JOIN patient_roster USING (patient_id) WHERE place <= 10
"""

ALERTS_PER_THRESHOLD = f"""
WITH {RECORDS}, reached AS (
    SELECT record_id, patient_id,
           unnest(list_filter(range(50, 100, 5), lambda percent: prediction.score >= percent / 100))
               AS threshold_percent
    FROM pairs WHERE prediction.anomaly AND NOT isnan(prediction.score)
)
SELECT threshold_percent::INT AS threshold_percent, count(record_id) AS critical_count,
       count(DISTINCT record_id) AS alert_count, count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT record_id) / (SELECT nullif(count(*), 0) FROM records) AS alert_share
FROM range(50, 100, 5) AS settings(threshold_percent) LEFT JOIN reached USING (threshold_percent)
GROUP BY threshold_percent
"""

DAILY_SCORE_BINS = f"""
WITH {RECORDS}, scores AS (
    SELECT batch_date, least(floor(prediction.score * 30), 29) AS bin_no, 1 AS one
    FROM pairs WHERE prediction.score BETWEEN 0 AND 1
), bins AS (
    SELECT batch_date, unnest(range(30))::INT AS bin_no FROM (SELECT DISTINCT batch_date FROM scores)
)
SELECT batch_date, bin_no, count(one) AS score_count,
       count(one) / sum(count(one)) OVER (PARTITION BY batch_date) AS day_share
FROM bins LEFT JOIN scores USING (batch_date, bin_no) GROUP BY batch_date, bin_no
"""

DAILY_LATENCY = f"""
WITH {RECORDS}
SELECT arrival_date, count(*) AS critical_count, quantile_cont(latency, 0.5) AS median_seconds,
       quantile_cont(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM (
    SELECT {ARRIVAL_DATE} AS arrival_date, (epoch_us(arrived_at) - epoch_us(event.event_time)) / 1e6 AS latency
    FROM pairs WHERE critical AND event.event_time IS NOT NULL
)
GROUP BY arrival_date
"""

EPISODES = f"""
WITH {RECORDS}, pauses AS (
    SELECT *, epoch_us(instant) - lag(epoch_us(instant)) OVER (PARTITION BY patient_id ORDER BY instant) AS pause
    FROM judged WHERE criticals > 0
)
SELECT patient_id, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS alert_count,
       sum(criticals)::BIGINT AS critical_count, max(top_score) AS max_score
FROM (SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY patient_id ORDER BY instant) AS n FROM pauses)
GROUP BY patient_id, n
"""
