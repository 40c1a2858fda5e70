"""DuckDB SQL equivalent of the archive merge in `pulseward.plans.archive`."""

from pulseward.plans.common_sql import RECORDS

LATEST_DELIVERIES = f"""
WITH {RECORDS}
SELECT record_id, patient_id, batch_time, len(events)::INT AS event_count, flagged > 0 AS has_anomaly,
       count(*) OVER batch AS delivery_count, min(arrived_at) OVER batch AS first_arrived_at,
       arrived_at AS last_arrived_at
FROM (SELECT *, list_transform(events, lambda event: event.message_id) AS message_ids FROM judged)
WINDOW batch AS (PARTITION BY patient_id, batch_time, message_ids)
QUALIFY row_number() OVER (batch ORDER BY arrived_at DESC, record_id DESC) = 1
"""
