"""DuckDB reference SQL for the queries in `fleet`."""

from fleetmuster.queries.common_sql import (
    EVENTS,
    PLACEHOLDER,
    accounts_sql,
    is_blank_sql,
    clean_sql,
    percentage_sql,
    equals_ignore_case_sql,
    short_hostname_sql,
    management_state_sql,
)

_COMPLIANT = equals_ignore_case_sql("compliance_status", "compliant")
_RATES = f"""
    count(*) AS total_endpoints,
    coalesce(avg((in_intune = 1 AND in_sccm IN (0, 1))::INT), 0) AS modern_management_rate,
    coalesce(avg({_COMPLIANT}::INT), 0) AS os_compliance_rate,
    count(*) FILTER ({is_blank_sql("primary_user_email")}) AS unassigned_devices_count"""
_MEASURES = f"""{_RATES},
    'Last Sync: ' || coalesce(strftime(max(modified_date), '%Y-%m-%d %I:%M %p'), 'Unknown') AS last_sync_display"""
_DEVICE_DEPARTMENTS = """
placed AS (
    SELECT * FROM device_dim LEFT JOIN (
        SELECT device_key, department_id FROM department_assignments WHERE department_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY assigned_at DESC NULLS LAST, department_id DESC) = 1
    ) USING (device_key)
)"""

REPORTING_VIEW = f"""
SELECT * EXCLUDE (compliance_status, last_seen_date, modified_date)
        REPLACE (coalesce(primary_user_email, {PLACEHOLDER}) AS primary_user_email),
    {management_state_sql("Orphaned/Stale")} AS management_state,
    if({is_blank_sql("primary_user_email")}, 'Unassigned Device', 'Assigned to User') AS identity_assignment_status,
    coalesce(compliance_status, 'Unknown/Not Enrolled') AS clean_compliance_status,
    modified_date AS last_sync_timestamp
FROM device_dim
"""

EXECUTIVE_KPIS = f"SELECT {_MEASURES} FROM device_dim"

KPI_BY_SLICE = f"""
SELECT grouping(management_state, os_family, hardware_manufacturer)::INT AS totalled,
    management_state, os_family, hardware_manufacturer, {_MEASURES}
FROM (SELECT *, {management_state_sql("Orphaned/Stale")} AS management_state FROM device_dim)
GROUP BY CUBE (management_state, os_family, hardware_manufacturer)
HAVING count(*) > 0
"""

COMPLIANCE_EXCEPTIONS = f"""
SELECT device_key, serial_number, hostname, coalesce(primary_user_email, {PLACEHOLDER}) AS primary_user_email,
    {management_state_sql("Orphaned/Stale")} AS management_state,
    coalesce(compliance_status, 'Unknown/Not Enrolled') AS clean_compliance_status,
    CASE WHEN compliance_status IS NULL THEN 'unenrolled'
        WHEN {equals_ignore_case_sql("compliance_status", "noncompliant")} THEN 'failed' ELSE 'other' END AS reason
FROM device_dim WHERE NOT {_COMPLIANT}
"""

FLEET_DISTRIBUTION = f"""
SELECT {management_state_sql("Orphaned/Error State")} AS management_state, count(*) AS device_count,
    {percentage_sql("count(*)", "SELECT count(*) FROM device_dim")} AS percentage_of_fleet
FROM device_dim GROUP BY 1
"""

_OWNED_COUNT = f"sum((NOT {equals_ignore_case_sql('primary_user_email', 'unassigned@example.invalid')} AND primary_user_email NOTNULL)::INT)"

INTEGRITY_GAPS = f"""
SELECT count(*) AS total_reconciled_assets,
    sum({is_blank_sql("serial_number")}::INT)::BIGINT AS missing_serial_numbers,
    sum({is_blank_sql("hostname")}::INT)::BIGINT AS missing_hostnames,
    sum((primary_user_email IS NULL)::INT)::BIGINT AS unassigned_devices_count,
    {percentage_sql(f"{_OWNED_COUNT}::BIGINT", "count(*)")} AS user_association_completeness_rate
FROM device_dim
"""

_EXCEEDS_MAX_LENGTH = " OR ".join(
    f"length(rtrim({name}, ' ')) > {max_length}"
    for max_length, names in {
        100: (
            "hardware_manufacturer",
            "os_family",
            "os_build_version",
            "compliance_status",
        ),
        255: (
            "serial_number",
            "hostname",
            "azure_ad_device_id",
            "hardware_model",
            "primary_user_email",
        ),
    }.items()
    for name in names
)

DIMENSION_HEALTH = f"""
SELECT *, findings = 0 AS passed FROM (
    UNPIVOT (
        SELECT (SELECT count(*) FROM (SELECT 1 FROM device_dim GROUP BY device_key HAVING count(*) > 1))
                AS repeated_device_keys,
            (SELECT count(*) FROM (SELECT 1 FROM device_dim GROUP BY serial_number HAVING count(*) > 1))
                AS repeated_serials,
            count(*) FILTER ({is_blank_sql("serial_number")}) AS blank_serials,
            count(*) FILTER ({clean_sql("serial_number")} <> serial_number) AS uncleaned_serials,
            count(*) FILTER ({is_blank_sql("hostname")}) AS blank_hostnames,
            count(*) FILTER ({management_state_sql("none")} = 'none') AS orphaned_devices,
            count(*) FILTER (hostname IS NULL OR {_EXCEEDS_MAX_LENGTH}) AS broken_rules
        FROM device_dim
    ) ON COLUMNS(*) INTO NAME check_name VALUE findings
)
"""

STALE_DEVICES = """
SELECT hostname, serial_number, primary_user_email,
    CASE [in_sccm, in_intune] WHEN [1, 0] THEN 'SCCM' WHEN [0, 1] THEN 'Intune' ELSE 'Co-Managed' END AS primary_source,
    modified_date AS last_reconciled_timestamp, (DATE '2025-10-01' - modified_date::DATE)::INT AS days_since_sync
FROM device_dim WHERE days_since_sync > 7
"""

HOSTNAME_COLLISIONS = f"""
SELECT device_key, serial_number, hostname, short_name, count(*) OVER (PARTITION BY short_name) AS devices_sharing,
    row_number() OVER (PARTITION BY short_name ORDER BY modified_date DESC NULLS LAST, device_key DESC) = 1 AS is_newest
FROM (SELECT *, {short_hostname_sql("hostname")} AS short_name FROM device_dim)
WHERE short_name IS NOT NULL
QUALIFY devices_sharing > 1
"""

OS_BUILD_LAG = r"""
WITH dotted AS (
    SELECT *, TRY_CAST(string_split(trim(os_build_version, ' '), '.') AS INT[]) AS parts FROM device_dim
    WHERE os_family IS NOT NULL AND regexp_full_match(trim(os_build_version, ' '), '[0-9]{1,9}(\.[0-9]{1,9})*')
),
padded AS (SELECT *, list_resize(parts, (SELECT max(len(parts)) FROM dotted), 0) AS version FROM dotted)
SELECT device_key, os_family, os_build_version,
    dense_rank() OVER newest_first - 1 AS builds_behind, rank() OVER newest_first - 1 AS devices_ahead
FROM padded WINDOW newest_first AS (PARTITION BY os_family ORDER BY version DESC)
"""

DEVICES_PER_USER = f"""
WITH owned AS (SELECT *, {accounts_sql("primary_user_email")} AS accounts FROM device_dim)
SELECT account, count(*) AS device_count, count(*) FILTER (len(accounts) > 1) AS shared_devices,
    count(*) FILTER ({_COMPLIANT}) AS compliant_devices
FROM (SELECT *, unnest(accounts) AS account FROM owned) GROUP BY account
"""

GHOST_DEVICE_OWNERS = f"""
WITH {EVENTS},
logons AS (
    SELECT serial_number, lower(trim(user_email, ' ')) AS account, count(*) AS times FROM events
    WHERE event_type = 'logon' AND outcome = 'success' AND NOT {is_blank_sql("user_email")} GROUP BY ALL
),
best AS (
    SELECT *, sum(times) OVER (PARTITION BY serial_number)::BIGINT AS total FROM logons
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY times DESC, account) = 1
)
SELECT device_key, serial_number, account AS suggested_owner, coalesce(times, 0) AS owner_logons,
    coalesce(total, 0) AS total_logons
FROM device_dim LEFT JOIN best USING (serial_number) WHERE {is_blank_sql("primary_user_email")}
"""

DEPARTMENT_KPIS = f"""
WITH {_DEVICE_DEPARTMENTS}
SELECT department_id, department_name, {_RATES} FROM placed LEFT JOIN departments USING (department_id) GROUP BY 1, 2
"""

DEPARTMENT_ROLLUP = f"""
WITH RECURSIVE {_DEVICE_DEPARTMENTS},
branch(top, member) AS (
    SELECT department_id, department_id FROM departments
    UNION
    SELECT top, department_id FROM branch JOIN departments ON parent_department_id = member
)
SELECT top AS department_id, count(DISTINCT member) AS branch_departments,
    count(device_key) FILTER (member = top) AS own_devices, count(device_key) AS branch_devices,
    count(device_key) FILTER ({_COMPLIANT}) AS branch_compliant
FROM branch LEFT JOIN placed ON placed.department_id = member GROUP BY top
"""

DEPARTMENT_DAILY_ACTIVITY = f"""
WITH {EVENTS},
held AS (
    SELECT events.*, device_dim.device_key, department_id
    FROM events JOIN device_dim USING (serial_number)
    LEFT JOIN (SELECT * FROM department_assignments WHERE department_id IS NOT NULL) moves
        ON moves.device_key = device_dim.device_key AND assigned_at <= logged_at
    WHERE logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY assigned_at DESC, department_id DESC) = 1
)
SELECT department_id, logged_at::DATE AS log_date, count(*) AS event_count,
    count(*) FILTER (outcome = 'failure') AS failure_count, count(DISTINCT device_key) AS active_devices
FROM held GROUP BY ALL
"""

_TEXT_COLUMNS = (
    "serial_number hostname azure_ad_device_id hardware_manufacturer hardware_model os_family os_build_version "
    "primary_user_email compliance_status"
).split()

EXPORT_CSV_ROUNDTRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM device_dim
"""
