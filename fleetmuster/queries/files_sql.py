"""DuckDB reference SQL for the queries in `files` that do not require file parsing."""

_FEED = "CASE file_name WHEN 'Intune.csv' THEN 'intune' WHEN 'SCCM.csv' THEN 'sccm' END"

LANDING_INVENTORY = f"""
SELECT file_id, site_id, drop_date, file_name, if(file_name LIKE '%.csv', 'csv', 'xlsx') AS file_kind,
    octet_length(file_bytes) AS size_bytes, {_FEED} AS feed
FROM raw_files WHERE (file_name LIKE '%.csv' OR file_name LIKE '%.xlsx') AND file_name NOT LIKE '%/%'
"""

RESENT_EXPORTS = f"""
WITH sent AS (
    SELECT *, {_FEED} AS feed,
        row_number() OVER (PARTITION BY site_id, file_name ORDER BY drop_date)
            - row_number() OVER (PARTITION BY site_id, file_name, file_bytes ORDER BY drop_date) AS streak
    FROM raw_files WHERE feed IS NOT NULL AND file_bytes IS NOT NULL
)
SELECT file_id, site_id, feed, drop_date, first_value(file_id) OVER alike AS first_file_id,
    (drop_date - first_value(drop_date) OVER alike)::INT AS days_unchanged
FROM sent WINDOW alike AS (PARTITION BY site_id, feed, file_bytes, streak ORDER BY drop_date)
QUALIFY first_file_id <> file_id
"""
