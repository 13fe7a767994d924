"""DuckDB reference SQL for the queries in `feeds`. For approximate queries, it computes the exact values."""

from fleetmuster.queries.common_sql import (
    RECENCY_ORDER,
    NIGHTLY,
    STAGED,
    WHITE_SPACE,
    clean_sql,
    equals_ignore_case_sql,
    strip_sql,
)

NORMALIZE_KEYS = f"""
WITH {STAGED}
SELECT feed, raw_serial, serial_number AS merge_key, nullif({strip_sql("raw_serial")}, '') AS match_key,
    merge_key IS DISTINCT FROM match_key AS keys_differ, count(*) AS row_count
FROM staged WHERE raw_serial IS NOT NULL GROUP BY feed, raw_serial, serial_number
"""

FEED_CONTROL_TOTALS = f"""
WITH {STAGED}
SELECT feed, export_date, count(*) AS staged_rows, count(*) - count(serial_number) AS blank_serial_rows,
    count(serial_number) - count(DISTINCT serial_number) AS duplicate_rows,
    count(DISTINCT serial_number) AS surviving_rows
FROM staged GROUP BY ALL
"""

FEED_COLUMN_PROFILE = """
WITH cells AS (
    SELECT 'intune' AS feed, export_date, column_name, content FROM intune_exports
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, export_date, ingested_at))))
    UNION ALL
    SELECT 'sccm', export_date, column_name, content FROM sccm_exports UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq, export_date, ingested_at, resource_id)))
    )
),
counted AS (SELECT *, count(content) OVER (PARTITION BY feed, export_date, column_name, content) AS times FROM cells)
SELECT feed, export_date, column_name, count(*) AS row_count, count(*) - count(content) AS null_count,
    count(*) FILTER (trim(content, ' ') = '') AS blank_count, count(DISTINCT content) AS distinct_count,
    max(length(content))::INT AS max_length, first(content ORDER BY times DESC, content) AS top_value,
    max(times) AS top_count
FROM counted GROUP BY ALL
"""


def _sanitize_sql(column: str) -> str:
    printable = (
        rf"regexp_replace({column}, '[\x00-\x08\x0e-\x1b\x7f-\x84\x86-\x9f]', '', 'g')"
    )
    return f"nullif(trim(regexp_replace({printable}, '{WHITE_SPACE}+', ' ', 'g'), ' '), '')"


SANITIZE_TEXT = f"""
WITH {STAGED},
clean AS (
    SELECT *, {_sanitize_sql("raw_serial")} AS a, {_sanitize_sql("device_name")} AS b, {_sanitize_sql("owner_text")} AS c
    FROM staged
)
SELECT feed, ingest_seq, a AS serial_number, b AS device_name, c AS owner_text,
    (a IS DISTINCT FROM raw_serial) OR (b IS DISTINCT FROM clean.device_name)
        OR (c IS DISTINCT FROM clean.owner_text) AS changed
FROM clean
"""

RECENCY_RANK = f"""
WITH {STAGED}
SELECT feed, ingest_seq, serial_number, activity_text,
    row_number() OVER (PARTITION BY feed, serial_number ORDER BY {RECENCY_ORDER}) AS recency_rank
FROM keyed
"""

LATEST_PER_SERIAL = f"""
WITH {STAGED}
SELECT feed, export_date, serial_number, ingest_seq, device_name, activity_text, owner_text, os_build,
    count(*) OVER (PARTITION BY feed, export_date, serial_number) AS candidate_rows
FROM keyed QUALIFY row_number() OVER (PARTITION BY feed, export_date, serial_number ORDER BY {RECENCY_ORDER}) = 1
"""

LATEST_BY_PARSED_TIME = f"""
WITH {STAGED}
SELECT feed, serial_number, ingest_seq, device_name, activity_time,
    first_value(ingest_seq) OVER (PARTITION BY feed, serial_number ORDER BY {RECENCY_ORDER}) AS text_winner_seq,
    ingest_seq <> text_winner_seq AS winners_differ
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY feed, serial_number ORDER BY activity_time DESC NULLS LAST, ingested_at DESC, ingest_seq DESC
) = 1
"""

LATE_ROW_CORRECTIONS = f"""
WITH {STAGED},
contests AS (
    SELECT feed, export_date, serial_number,
        first(ingest_seq ORDER BY {RECENCY_ORDER}) FILTER (ingested_at::DATE <= export_date) AS on_time_seq,
        first(ingest_seq ORDER BY {RECENCY_ORDER}) AS final_seq,
        first(ingested_at::DATE - export_date ORDER BY {RECENCY_ORDER})::INT AS days_late
    FROM keyed GROUP BY ALL
)
SELECT *, if(on_time_seq IS NULL, 'added', 'replaced') AS correction FROM contests WHERE days_late > 0
"""

DUPLICATE_KEYS = f"""
WITH {STAGED},
repeated AS (
    SELECT feed, export_date, serial_number, count(*) AS record_count, count(DISTINCT raw_serial) AS spellings
    FROM keyed GROUP BY ALL HAVING record_count >= 2
)
SELECT *,
    row_number() OVER (PARTITION BY feed, export_date ORDER BY record_count DESC, serial_number)::INT AS duplicate_rank
FROM repeated QUALIFY duplicate_rank <= 20
"""

SHARED_SERIALS = f"""
WITH {STAGED}
SELECT feed, serial_number, count(*)::INT AS exports_shared, min(export_date) AS first_shared, max(n) AS most_names
FROM (SELECT feed, serial_number, export_date, count(DISTINCT {clean_sql("device_name")}) AS n FROM keyed GROUP BY ALL)
WHERE n >= 2 GROUP BY ALL
"""

_STATES = f"""{NIGHTLY},
states AS (
    SELECT night, serial_number, CASE WHEN count(DISTINCT feed) = 2 THEN 'Co-Managed'
        WHEN min(feed) = 'intune' THEN 'Intune-Only' ELSE 'SCCM-Only' END AS state
    FROM nightly GROUP BY ALL
)"""

MIGRATION_TREND = f"""
WITH {_STATES},
counted AS (
    SELECT night AS run_date, count(*) FILTER (state = 'Co-Managed') AS co_managed,
        count(*) FILTER (state = 'Intune-Only') AS intune_only, count(*) FILTER (state = 'SCCM-Only') AS sccm_only,
        coalesce(avg((state <> 'SCCM-Only')::INT), 0) AS modern_management_rate
    FROM nights LEFT JOIN states USING (night) GROUP BY ALL
)
SELECT *, co_managed + intune_only - lag(co_managed + intune_only) OVER (ORDER BY run_date) AS modern_change
FROM counted
"""

MANAGEMENT_TRANSITIONS = f"""
WITH {_STATES},
steps AS (SELECT night AS run_date, lag(night) OVER (ORDER BY night) AS eve FROM nights QUALIFY eve IS NOT NULL),
earlier AS (SELECT run_date, serial_number, state FROM steps JOIN states ON night = eve),
later AS (SELECT run_date, serial_number, state FROM steps JOIN states ON night = run_date)
SELECT run_date, coalesce(earlier.state, 'Absent') AS from_state, coalesce(later.state, 'Absent') AS to_state,
    count(*) AS device_count
FROM earlier FULL JOIN later USING (run_date, serial_number) GROUP BY ALL
"""

EXPORT_CHURN = f"""
WITH {STAGED},
exports AS (
    SELECT feed, export_date, count(DISTINCT serial_number) AS serial_count,
        lag(export_date) OVER in_order AS previous_date, lag(serial_count, 1, 0) OVER in_order AS previous_count
    FROM staged GROUP BY feed, export_date WINDOW in_order AS (PARTITION BY feed ORDER BY export_date)
),
sightings AS (
    SELECT *, lag(export_date) OVER (PARTITION BY feed, serial_number ORDER BY export_date) AS seen_before
    FROM (SELECT DISTINCT feed, export_date, serial_number FROM keyed)
)
SELECT feed, export_date, previous_date, serial_count,
    count(serial_number) FILTER (seen_before IS NULL) AS new_serials,
    count(*) FILTER (seen_before < previous_date) AS returned_serials,
    previous_count - count(*) FILTER (seen_before = previous_date) AS dropped_serials,
    serial_count * 5 < previous_count * 4 AS cut_short
FROM exports LEFT JOIN sightings USING (feed, export_date)
GROUP BY feed, export_date, previous_date, serial_count, previous_count
"""

NONCOMPLIANCE_SPELLS = f"""
WITH {STAGED},
exports AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS n FROM intune_exports GROUP BY export_date),
winning AS (
    SELECT * FROM keyed JOIN exports USING (export_date) WHERE feed = 'intune'
    QUALIFY row_number() OVER (PARTITION BY export_date, serial_number ORDER BY {RECENCY_ORDER}) = 1
),
failing AS (
    SELECT *, n - row_number() OVER (PARTITION BY serial_number ORDER BY n) AS spell
    FROM winning WHERE {equals_ignore_case_sql("compliance", "noncompliant")}
)
SELECT serial_number, min(export_date) AS first_date, max(export_date) AS last_date, count(*)::INT AS export_count,
    max(n) = (SELECT count(*) FROM exports) AS still_open
FROM failing GROUP BY serial_number, spell
"""

DATABASE_STAGING_LOAD = """
WITH sized AS (
    SELECT 'intune' AS feed, export_date, serial_number, [compliance, os, os_version, last_check_in] AS narrow,
        [device_id, device_name, primary_user_email_address, model, manufacturer, serial_number, azure_ad_device_id]
            AS wide
    FROM intune_exports
    UNION ALL
    SELECT 'sccm', export_date, serial_number, [client_activity, last_online_time, operating_system_build],
        [device_name, primary_users, currently_logged_on_user, operating_system, serial_number]
    FROM sccm_exports
),
exports AS (
    SELECT feed, export_date, count(*) AS n, count(*) - count(serial_number) AS keyless,
        sum(len([v FOR v IN narrow IF length(rtrim(v, ' ')) > 100])
            + len([v FOR v IN wide IF length(rtrim(v, ' ')) > 255])) = 0 AS accepted
    FROM sized GROUP BY ALL
)
SELECT feed, export_date, accepted,
    coalesce(last_value(if(accepted, n, NULL) IGNORE NULLS) OVER so_far, 0) AS rows_in_table,
    coalesce(last_value(if(accepted, keyless, NULL) IGNORE NULLS) OVER so_far, 0) AS null_serials
FROM exports WINDOW so_far AS (PARTITION BY feed ORDER BY export_date)
"""

EXACT_FLEET_SIZE = f"""
WITH {NIGHTLY}
SELECT night AS export_date, count(*) FILTER (keyed.export_date = night) AS keyed_rows,
    count(DISTINCT serial_number) FILTER (keyed.export_date = night) AS devices_night,
    count(DISTINCT serial_number) FILTER (keyed.export_date >= night - 6) AS devices_week,
    count(DISTINCT serial_number) AS devices_to_date
FROM nights LEFT JOIN keyed ON keyed.export_date <= night GROUP BY night
"""

EXACT_FEED_OVERLAP = f"""
WITH {STAGED},
exports AS (SELECT feed, export_date, list_distinct(list(serial_number)) AS serials FROM staged GROUP BY ALL)
SELECT i.export_date AS intune_date, s.export_date AS sccm_date, (sccm_date - intune_date)::INT AS days_apart,
    list_unique(i.serials || s.serials)::BIGINT AS either_devices,
    len(i.serials) + len(s.serials) - either_devices AS common_devices
FROM exports i JOIN exports s ON i.feed = 'intune' AND s.feed = 'sccm'
"""

SORTED_CHECKIN_AGES = f"""
WITH {STAGED}
SELECT feed, export_date, list_sort(list(date_diff('microsecond', activity_time, ingested_at) // 1000000)) AS ages
FROM staged WHERE activity_time <= ingested_at GROUP BY ALL
"""

APPROX_HOT_SERIALS = f"""
WITH {STAGED},
serials AS (
    SELECT feed AS source_name, serial_number FROM staged
    UNION ALL
    SELECT 'logs', {clean_sql("serial_number")} FROM device_logs
)
SELECT source_name, serial_number, count(*) AS estimated_rows,
    sum(estimated_rows) OVER (PARTITION BY source_name)::BIGINT AS source_rows
FROM serials WHERE serial_number IS NOT NULL GROUP BY source_name, serial_number
QUALIFY estimated_rows * 50 >= source_rows
"""

SUPERSEDED_ENROLMENTS = f"""
WITH {STAGED},
latest AS (SELECT * FROM staged QUALIFY export_date = max(export_date) OVER (PARTITION BY feed)),
enrolled AS (
    SELECT *, {clean_sql("coalesce(device_id, resource_id::TEXT)")} AS enrolment_id FROM latest
    WHERE serial_number NOT IN ('DEFAULT SERIAL', '0000000000') AND enrolment_id IS NOT NULL
),
judged AS (
    SELECT *, first(enrolment_id) OVER (
        PARTITION BY feed, serial_number ORDER BY activity_time DESC NULLS LAST, ingested_at DESC, ingest_seq DESC
    ) AS current_enrolment_id
    FROM enrolled
)
SELECT feed, serial_number, enrolment_id, max(activity_time) AS last_activity, current_enrolment_id
FROM judged WHERE enrolment_id <> current_enrolment_id GROUP BY ALL
"""
