"""Batch DuckDB SQL that computes the final results of the `streams` queries from the full tables."""

from fleetmuster.queries.common_sql import EVENTS, GOLDEN, STAGED, management_state_sql

STREAM_GOLDEN_RECORD = f"""
WITH {GOLDEN}
SELECT golden.* EXCLUDE (night), i.ingest_seq AS intune_seq, s.ingest_seq AS sccm_seq
FROM golden JOIN paired USING (serial_number)
"""

STREAM_LOAD_MONITOR = f"""
WITH {STAGED}
SELECT feed, export_date, count(*) AS row_count, count(*) - count(serial_number) AS blank_serial_rows,
    count(*) FILTER (ingested_at::DATE > export_date) AS late_rows,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM staged GROUP BY ALL
"""

STREAM_LOG_ACTIVITY = f"""
WITH {EVENTS}
SELECT date_trunc('hour', logged_at) AS hour_start,
    if(device_key IS NULL, 'Unknown Device', {management_state_sql("Orphaned/Stale")}) AS management_state,
    count(*) AS event_count, count(*) FILTER (outcome = 'failure') AS failure_count
FROM events LEFT JOIN device_dim USING (serial_number) WHERE logged_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_COMPLIANCE_ALERTS = f"""
WITH {EVENTS},
scans AS (
    SELECT *, lead(logged_at) OVER in_order AS next_at, row_number() OVER in_order AS place,
        place - row_number() OVER (PARTITION BY serial_number, outcome ORDER BY logged_at, log_id) AS streak
    FROM events
    WHERE event_type = 'compliance_scan' AND outcome IN ('success', 'failure')
        AND logged_at IS NOT NULL AND serial_number IS NOT NULL
    WINDOW in_order AS (PARTITION BY serial_number ORDER BY logged_at, log_id)
)
SELECT first(log_id ORDER BY place) AS opened_log_id, serial_number, min(logged_at) AS opened_at,
    count(*) AS failed_scans, last(next_at ORDER BY place) AS closed_at
FROM scans WHERE outcome = 'failure' GROUP BY serial_number, streak
"""
