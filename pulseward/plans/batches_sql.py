"""DuckDB SQL equivalent of the tumbling windows in `pulseward.plans.batches`."""

from pulseward.plans.common_sql import VALID_READINGS, WINDOW_START

ALIGNED_WINDOWS = f"""
WITH {VALID_READINGS}
SELECT patient_id, window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*)::INT AS batch_size,
       list(record_id ORDER BY event_time, record_id) AS record_ids,
       list(heart_rate ORDER BY event_time, record_id) AS heart_rates
FROM (SELECT *, {WINDOW_START} AS window_start FROM valid)
GROUP BY patient_id, window_start
"""
