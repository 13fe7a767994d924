"""DuckDB SQL reference implementations of the `activity` queries."""

from fleetmuster.queries.common_sql import EVENTS, STAGED

SILENT_DEVICES = f"""
WITH {STAGED},
dated AS (SELECT *, export_date = max(export_date) OVER (PARTITION BY feed) AS is_latest FROM staged),
devices AS (
    SELECT serial_number, bool_or(is_latest AND feed = 'intune')::INT AS in_intune,
        bool_or(is_latest AND feed = 'sccm')::INT AS in_sccm,
        max(activity_time) FILTER (activity_time <= ingested_at) AS last_activity
    FROM dated WHERE serial_number IS NOT NULL GROUP BY ALL
)
SELECT *, (DATE '2025-10-06' - last_activity::DATE)::INT AS days_silent
FROM devices WHERE in_intune + in_sccm > 0 AND (days_silent IS NULL OR days_silent > 7)
"""

STAR_ACTIVITY = f"""
WITH {EVENTS}
SELECT log_id, device_key, serial_number, logged_at::DATE AS log_date, logged_at, event_type, outcome
FROM events LEFT JOIN device_dim USING (serial_number)
"""

UNMANAGED_DEVICES = f"""
WITH {STAGED}, {EVENTS}
SELECT serial_number, count(*) AS event_count, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    count(DISTINCT nullif(lower(trim(user_email, ' ')), '')) AS user_count
FROM events ANTI JOIN keyed USING (serial_number) ANTI JOIN device_dim USING (serial_number)
WHERE serial_number IS NOT NULL GROUP BY ALL
"""
