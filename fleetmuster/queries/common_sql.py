"""DuckDB SQL fragments shared by the reference queries.

The fragments are derived from the business rules and use window ranking and joins where the Spark code uses
aggregations. They share no code with the Spark implementation, so they serve as an independent check of its results.
"""

WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
PLACEHOLDER = "'unassigned@example.invalid'"
RECENCY_ORDER = (
    "rtrim(activity_text, ' ') DESC NULLS LAST, ingested_at DESC, ingest_seq DESC"
)

ATTRIBUTE_NAMES = (
    "hostname azure_ad_device_id sccm_resource_id hardware_manufacturer hardware_model os_family os_build_version "
    "primary_user_email in_sccm in_intune compliance_status"
).split()
ATTRIBUTES = ", ".join(ATTRIBUTE_NAMES)


def clean_sql(column: str) -> str:
    """Return SQL that trims spaces from `column`, uppercases it and converts an empty result to null."""
    return f"nullif(upper(trim({column}, ' ')), '')"


def strip_sql(column: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `column` and uppercases it."""
    return (
        f"upper(regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"
    )


def is_blank_sql(column: str) -> str:
    """Return a SQL predicate that is true when `column` is null, empty or only spaces."""
    return f"(coalesce(trim({column}, ' '), '') = '')"


def equals_ignore_case_sql(column: str, value: str) -> str:
    """Return a SQL predicate comparing `column` to a lowercase `value`, ignoring case and trailing spaces."""
    return f"(lower(rtrim({column}, ' ')) IS NOT DISTINCT FROM '{value}')"


def short_hostname_sql(column: str) -> str:
    """Return SQL that extracts and normalizes the part of a hostname before the first dot."""
    return clean_sql(f"split_part({column}, '.', 1)")


def accounts_sql(column: str) -> str:
    """Return SQL that extracts the distinct account names from a comma-separated list of owners."""
    entries = f"[trim(entry, ' ') FOR entry IN string_split(lower({column}), ',')]"
    names = rf"[split_part(string_split(owner, '\')[-1], '@', 1) FOR owner IN {entries} IF owner <> {PLACEHOLDER}]"
    return f"list_distinct([account FOR account IN {names} IF account <> ''])"


def management_state_sql(default_state: str) -> str:
    """Return SQL that derives the management state from the `in_sccm` and `in_intune` flags."""
    return f"""CASE WHEN in_sccm = 1 AND in_intune = 1 THEN 'Co-Managed (Both)'
        WHEN in_sccm = 1 AND in_intune = 0 THEN 'SCCM-Only (Legacy)'
        WHEN in_sccm = 0 AND in_intune = 1 THEN 'Intune-Only (Cloud)' ELSE '{default_state}' END"""


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL that computes a percentage, rounded half up to two decimal places."""
    return f"CAST((({numerator}) * 20000 + ({denominator})) // nullif(2 * ({denominator}), 0) * 0.01 AS DECIMAL(5, 2))"


def activity_time_sql(column: str) -> str:
    """Return SQL that parses activity text as a timestamp, yielding null if it cannot be parsed."""
    trimmed = f"trim({column}, ' ')"
    formats = {
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d [AP]M": "%m/%d/%Y %I:%M %p",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    cases = (
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_strptime({trimmed}, '{fmt}')"
        for pattern, fmt in formats.items()
    )
    return f"CASE {' '.join(cases)} END"


STAGED = f"""
staged AS (
    SELECT *, {clean_sql("raw_serial")} AS serial_number, {activity_time_sql("activity_text")} AS activity_time
    FROM (
        SELECT 'intune' AS feed, ingest_seq, export_date, ingested_at, serial_number AS raw_serial, device_name,
            last_check_in AS activity_text, primary_user_email_address AS owner_text, os AS os_name,
            os_version AS os_build, device_id, azure_ad_device_id, manufacturer, model, compliance
        FROM intune_exports
        UNION ALL BY NAME
        SELECT 'sccm' AS feed, ingest_seq, export_date, ingested_at, serial_number AS raw_serial, device_name,
            last_online_time AS activity_text, primary_users AS owner_text, operating_system AS os_name,
            operating_system_build AS os_build, resource_id
        FROM sccm_exports
    )
),
keyed AS (SELECT * FROM staged WHERE serial_number IS NOT NULL)"""

# The staged rows for each run date: each feed's latest export as of that date.
NIGHTLY = f"""{STAGED},
nights AS (SELECT DISTINCT export_date AS night FROM staged),
served AS (
    SELECT night, feed, max(export_date) AS export_date
    FROM nights JOIN (SELECT DISTINCT feed, export_date FROM staged) ON export_date <= night
    GROUP BY ALL
),
nightly AS (SELECT * FROM served JOIN keyed USING (feed, export_date))"""


def build_golden_ctes(source: str, order_by: str = RECENCY_ORDER) -> str:
    """Build the golden record CTEs from `source`, a relation with non-null serial numbers and a `night` column.

    `paired` joins the top-ranked row from each feed, `golden` merges them, `broken` lists constraint violations and
    `accepted` holds the valid records.
    """
    return f"""
winning AS (
    SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY night, feed, serial_number ORDER BY {order_by}) = 1
),
paired AS (
    SELECT night, serial_number, i, s
    FROM (SELECT night, serial_number, winning AS i FROM winning WHERE feed = 'intune')
    FULL JOIN (SELECT night, serial_number, winning AS s FROM winning WHERE feed = 'sccm') USING (night, serial_number)
),
golden AS (
    SELECT night, serial_number, coalesce(i.device_name, s.device_name) AS hostname,
        i.azure_ad_device_id AS azure_ad_device_id, s.resource_id AS sccm_resource_id,
        i.manufacturer AS hardware_manufacturer, i.model AS hardware_model,
        coalesce(i.os_name, s.os_name) AS os_family, coalesce(i.os_build, s.os_build) AS os_build_version,
        coalesce(i.owner_text, s.owner_text) AS primary_user_email, (s IS NOT NULL)::INT AS in_sccm,
        (i IS NOT NULL)::INT AS in_intune, i.compliance AS compliance_status
    FROM paired
),
widths AS (
    SELECT unnest(['hardware_manufacturer', 'os_family', 'os_build_version', 'compliance_status']) AS column_name,
        100 AS max_length
    UNION ALL
    SELECT unnest(['serial', 'hostname', 'azure_ad_device_id', 'hardware_model', 'primary_user_email']), 255
),
broken AS (
    SELECT night, serial_number, replace(column_name, 'serial', 'serial_number') AS column_name,
        'too_long' AS rule_name, length(rtrim(content, ' '))::INT AS value_length, max_length
    FROM (
        UNPIVOT (SELECT * EXCLUDE (sccm_resource_id, in_sccm, in_intune), serial_number AS serial FROM golden)
        ON COLUMNS(* EXCLUDE (night, serial_number)) INTO NAME column_name VALUE content
    ) JOIN widths USING (column_name)
    WHERE value_length > max_length
    UNION ALL
    SELECT night, serial_number, 'hostname', 'not_null', NULL, NULL FROM golden WHERE hostname IS NULL
),
accepted AS (SELECT * FROM golden ANTI JOIN broken USING (night, serial_number))"""


SINGLE_BATCH = "(SELECT *, DATE '2025-10-06' AS night FROM keyed)"
GOLDEN = f"{STAGED}, {build_golden_ctes(SINGLE_BATCH)}"
NIGHTLY_GOLDEN = f"{NIGHTLY}, {build_golden_ctes('nightly')}"

EVENTS = f"events AS (SELECT DISTINCT * REPLACE ({clean_sql('serial_number')} AS serial_number) FROM device_logs)"
