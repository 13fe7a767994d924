"""DuckDB SQL equivalents of the `matching` queries."""

from fleetmuster.queries.common_sql import (
    SINGLE_BATCH,
    EVENTS,
    GOLDEN,
    STAGED,
    accounts_sql,
    is_blank_sql,
    clean_sql,
    build_golden_ctes,
    percentage_sql,
    short_hostname_sql,
    management_state_sql,
    strip_sql,
)

GOLDEN_RECORD = f"WITH {GOLDEN} SELECT * EXCLUDE (night) FROM golden"

GOLDEN_RECORD_BY_TIME = f"""
WITH {STAGED}, {build_golden_ctes(SINGLE_BATCH, "activity_time DESC NULLS LAST, ingested_at DESC, ingest_seq DESC")}
SELECT * EXCLUDE (night) FROM golden
"""

STAGED_DISTRIBUTION = f"""
WITH {GOLDEN}
SELECT {management_state_sql("Orphaned/Error State")} AS management_state, count(*) AS device_count,
    {percentage_sql("count(*)", "SELECT count(*) FROM golden")} AS percentage_of_fleet
FROM golden GROUP BY 1
"""


def _source_feed_sql(column: str) -> str:
    return f"CASE WHEN i.{column} IS NOT NULL THEN 'intune' WHEN s.{column} IS NOT NULL THEN 'sccm' END"


def _is_masked_sql(column: str) -> str:
    return f"(i.{column} IS NOT NULL AND {is_blank_sql('i.' + column)} AND NOT {is_blank_sql('s.' + column)})::INT"


FIELD_LINEAGE = f"""
WITH {GOLDEN}
SELECT serial_number, i.ingest_seq AS intune_seq, s.ingest_seq AS sccm_seq,
    {_source_feed_sql("device_name")} AS hostname_from, {_source_feed_sql("os_name")} AS os_family_from,
    {_source_feed_sql("os_build")} AS os_build_from, {_source_feed_sql("owner_text")} AS owner_from,
    {" + ".join(map(_is_masked_sql, ["device_name", "os_name", "os_build", "owner_text"]))} AS masked_fields
FROM paired
"""

SOURCE_CONFLICTS = f"""
WITH {GOLDEN},
texts AS (
    SELECT serial_number, 'hostname' AS field_name, i.device_name AS intune_value, s.device_name AS sccm_value
    FROM paired
    UNION ALL
    SELECT serial_number, 'os_build_version', i.os_build, s.os_build FROM paired
),
owners AS (SELECT *, {accounts_sql("i.owner_text")} AS ours, {accounts_sql("s.owner_text")} AS theirs FROM paired)
SELECT * FROM texts
WHERE NOT {is_blank_sql("intune_value")} AND NOT {is_blank_sql("sccm_value")}
    AND lower(trim(intune_value, ' ')) <> lower(trim(sccm_value, ' '))
UNION ALL
SELECT serial_number, 'primary_user_email', i.owner_text, s.owner_text FROM owners
WHERE len(ours) > 0 AND len(theirs) > 0 AND NOT list_has_any(ours, theirs)
"""

# Source-to-target rules: (target field, priority, feed, source column, that column in the feed's top-ranked row).
_MAPPING_RULES = (
    ("hostname", 1, "intune", "device_name", "i.device_name"),
    ("hostname", 2, "sccm", "device_name", "s.device_name"),
    ("azure_ad_device_id", 1, "intune", "azure_ad_device_id", "i.azure_ad_device_id"),
    ("sccm_resource_id", 1, "sccm", "resource_id", "s.resource_id"),
    ("hardware_manufacturer", 1, "intune", "manufacturer", "i.manufacturer"),
    ("hardware_model", 1, "intune", "model", "i.model"),
    ("os_family", 1, "intune", "os", "i.os_name"),
    ("os_family", 2, "sccm", "operating_system", "s.os_name"),
    ("os_build_version", 1, "intune", "os_version", "i.os_build"),
    ("os_build_version", 2, "sccm", "operating_system_build", "s.os_build"),
    ("primary_user_email", 1, "intune", "primary_user_email_address", "i.owner_text"),
    ("primary_user_email", 2, "sccm", "primary_users", "s.owner_text"),
    ("compliance_status", 1, "intune", "compliance", "i.compliance"),
)

MAPPING_COVERAGE = f"WITH {GOLDEN}" + " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target_field, {priority} AS priority, '{feed}' AS source_name, '{column}' AS source_column,
        count({source_ref}) AS offered, count({source_ref}) FILTER ({priority} = 1 OR i{source_ref[1:]} IS NULL) AS supplied,
        count(*) FILTER ({source_ref} <> golden.{target}) AS overruled
    FROM paired JOIN golden USING (serial_number)"""
    for target, priority, feed, column, source_ref in _MAPPING_RULES
)

RECONCILE_THREE_FEEDS = f"""
WITH {GOLDEN}, {EVENTS},
logons AS (
    SELECT * FROM events WHERE event_type = 'logon' AND serial_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY logged_at DESC NULLS LAST, log_id DESC) = 1
)
SELECT serial_number, coalesce(s.device_name, i.device_name) AS hostname,
    coalesce(i.os_build, s.os_build) AS os_build_version,
    coalesce(i.owner_text, user_email, s.owner_text) AS primary_user_email,
    CASE WHEN i.owner_text IS NOT NULL THEN 'intune' WHEN user_email IS NOT NULL THEN 'logs'
        WHEN s.owner_text IS NOT NULL THEN 'sccm' END AS owner_from,
    (i IS NOT NULL)::INT AS in_intune, (s IS NOT NULL)::INT AS in_sccm, (log_id IS NOT NULL)::INT AS in_logs
FROM paired FULL JOIN logons USING (serial_number)
"""

_MATCHABLE = f"""{STAGED},
matchable AS (
    SELECT *, nullif({strip_sql("raw_serial")}, '') AS separate_key,
        coalesce({strip_sql("raw_serial")}, 'NAN') AS match_key
    FROM staged QUALIFY count(DISTINCT feed) OVER (PARTITION BY export_date) = 2
)"""


def _match_sql(join_key: str) -> str:
    return f"""
    SELECT export_date, i.ingest_seq AS intune_seq, s.ingest_seq AS sccm_seq, {join_key} AS serial_number,
        coalesce(i.device_name, s.device_name) AS hostname, coalesce(i.os_name, s.os_name) AS os_name,
        coalesce(i.owner_text, s.owner_text) AS primary_user,
        (s.feed IS NOT NULL)::INT AS in_sccm, (i.feed IS NOT NULL)::INT AS in_intune,
        CASE WHEN s.feed IS NULL THEN 'Intune-Only' WHEN i.feed IS NULL THEN 'SCCM-Only' ELSE 'Co-Managed' END
            AS match_status
    FROM (SELECT * FROM matchable WHERE feed = 'intune') i
    FULL JOIN (SELECT * FROM matchable WHERE feed = 'sccm') s USING (export_date, {join_key})"""


RAW_MATCH = f"WITH {_MATCHABLE} {_match_sql('separate_key')}"

MATCH_STATUS_COUNTS = f"""
WITH {_MATCHABLE},
counted AS (
    SELECT 'separate' AS missing_keys, match_status, count(*) AS row_count
    FROM ({_match_sql("separate_key")}) GROUP BY match_status
    UNION ALL
    SELECT 'match', match_status, count(*) FROM ({_match_sql("match_key")}) GROUP BY match_status
)
SELECT *, row_number() OVER (PARTITION BY missing_keys ORDER BY row_count DESC, match_status)::INT AS frequency_rank
FROM counted
"""

_USABLE_SERIAL = (
    "if(serial_number IN ('DEFAULT SERIAL', '0000000000'), NULL, serial_number)"
)

HOSTNAME_FALLBACK_MATCH = f"""
WITH {STAGED},
named AS (SELECT feed, ingest_seq, {short_hostname_sql("device_name")} AS short_name, {_USABLE_SERIAL} AS serial FROM staged)
SELECT lost.feed, lost.ingest_seq, lost.short_name, count(DISTINCT other.serial) AS candidate_count,
    if(candidate_count = 1, min(other.serial), NULL) AS recovered_serial
FROM named lost LEFT JOIN named other ON other.short_name = lost.short_name AND other.feed <> lost.feed
WHERE lost.serial IS NULL GROUP BY 1, 2, 3
"""

# The built-in edit distance counts bytes, so compare the serials' common prefix and suffix in code points.
NEAR_SERIAL_MATCHES = f"""
WITH {STAGED},
one_sided AS (
    SELECT serial_number AS serial, min(feed) AS feed, list_distinct(list({clean_sql("device_name")})) AS names
    FROM keyed GROUP BY serial_number HAVING count(DISTINCT keyed.feed) = 1
),
pairs AS (
    SELECT i.serial AS a, s.serial AS b, list_has_any(i.names, s.names) AS same_name,
        greatest(length(a), length(b)) AS n
    FROM one_sided i JOIN one_sided s ON i.feed = 'intune' AND s.feed = 'sccm'
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT a AS intune_serial, b AS sccm_serial,
    CASE sign(length(b) - length(a)) WHEN 0 THEN 'substituted' WHEN 1 THEN 'inserted' ELSE 'deleted' END AS edit_kind,
    same_name
FROM pairs WHERE len([k FOR k IN range(n) IF left(a, k) = left(b, k) AND right(a, n - k - 1) = right(b, n - k - 1)]) > 0
"""

DEVICE_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {STAGED},
mentions AS (
    SELECT * FROM (
        SELECT feed, ingest_seq, unnest([
            'serial ' || {_USABLE_SERIAL}, 'device ' || {clean_sql("device_id")}, 'resource ' || resource_id,
            'directory ' || nullif({clean_sql("azure_ad_device_id")}, '00000000-0000-0000-0000-000000000000')
        ]) AS id
        FROM staged
    ) WHERE id IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.id, b.id AS other FROM mentions a JOIN mentions b USING (feed, ingest_seq)),
reached(id, other) AS (
    SELECT id, other FROM neighbours
    UNION
    SELECT reached.id, neighbours.other FROM reached JOIN neighbours ON neighbours.id = reached.other
),
labelled AS (
    SELECT feed, ingest_seq, coalesce(min(other), feed || ingest_seq) AS cluster
    FROM staged LEFT JOIN mentions USING (feed, ingest_seq) LEFT JOIN reached USING (id) GROUP BY feed, ingest_seq
)
SELECT feed, ingest_seq, first_value(feed) OVER in_order AS cluster_feed,
    first_value(ingest_seq) OVER in_order AS cluster_seq, count(*) OVER (PARTITION BY cluster) AS cluster_records
FROM labelled WINDOW in_order AS (PARTITION BY cluster ORDER BY feed, ingest_seq)
"""
