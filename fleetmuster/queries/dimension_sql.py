"""DuckDB reference SQL for the queries in `dimension`.

New surrogate keys may be assigned in any order, so the `..._ROWS` statements leave them null and report the run date
on which each new device was inserted in `inserted_on`.
"""

from fleetmuster.queries.common_sql import (
    ATTRIBUTE_NAMES,
    ATTRIBUTES,
    GOLDEN,
    NIGHTLY_GOLDEN,
    STAGED,
    percentage_sql,
    management_state_sql,
)


def _upsert_sql(stored: str = "device_dim", batches: str = "accepted") -> str:
    return f"""
    SELECT device_key, serial_number, {", ".join(f"latest.{name}" for name in ATTRIBUTE_NAMES)}, last_seen_date,
        night + INTERVAL 6 HOUR AS modified_date, if(device_key IS NULL, first_night, NULL) AS inserted_on
    FROM (
        SELECT *, min(night) OVER (PARTITION BY serial_number) AS first_night FROM {batches}
        QUALIFY night = max(night) OVER (PARTITION BY serial_number)
    ) latest LEFT JOIN {stored} USING (serial_number)
    UNION ALL
    SELECT *, NULL FROM {stored} ANTI JOIN {batches} USING (serial_number)"""


INITIAL_ROWS = f"WITH {GOLDEN} {_upsert_sql(stored='(FROM device_dim WHERE false)')}"
RECONCILED_ROWS = f"WITH {GOLDEN} {_upsert_sql()}"
REPLAYED_ROWS = f"WITH {NIGHTLY_GOLDEN} {_upsert_sql()}"
RESTORED_ROWS = f"""
WITH {NIGHTLY_GOLDEN}, early AS (FROM accepted WHERE night <= DATE '2025-10-02') {_upsert_sql(batches="early")}
"""

CONSTRAINT_VIOLATIONS = f"WITH {GOLDEN} SELECT * EXCLUDE (night) FROM broken"

RECONCILE_ALL_OR_NOTHING = f"""
WITH {GOLDEN},
absent AS (FROM device_dim ANTI JOIN accepted USING (serial_number)),
sizes AS (
    SELECT (SELECT count(*) FROM golden) AS offered, (SELECT count(*) FROM accepted) AS good,
        (SELECT count(*) FROM device_dim) AS stored,
        (SELECT count(*) FROM accepted ANTI JOIN device_dim USING (serial_number)) AS fresh
)
SELECT 1 AS attempt, 'aborted' AS outcome, offered AS batch_rows, offered - good AS bad_rows, 0 AS inserted_rows,
    0 AS updated_rows, stored AS dimension_rows,
    (SELECT count(*) FROM device_dim WHERE modified_date = '2025-10-06 06:00:00') AS restamped_rows
FROM sizes WHERE offered > good
UNION ALL
SELECT 1, 'committed', good, 0, fresh, good - fresh, stored + fresh,
    good + (SELECT count(*) FROM absent WHERE modified_date = '2025-10-06 06:00:00')
FROM sizes WHERE offered = good
UNION ALL
SELECT 2, 'committed', good, 0, if(offered = good, 0, fresh), if(offered = good, good, good - fresh), stored + fresh,
    good + (SELECT count(*) FROM absent WHERE modified_date = '2025-10-06 07:00:00')
FROM sizes
"""

_ATTRIBUTE_COMPARISONS = " UNION ALL ".join(
    f"""SELECT device_key, '{name}' AS column_name, serial_number, device_dim.{name}::TEXT AS old_value,
        accepted.{name}::TEXT AS new_value FROM device_dim JOIN accepted USING (serial_number)"""
    for name in ATTRIBUTE_NAMES
)

ATTRIBUTE_CHANGES = f"""
WITH {GOLDEN}
SELECT *, CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'erased' ELSE 'changed' END AS change_kind
FROM ({_ATTRIBUTE_COMPARISONS}) WHERE old_value IS DISTINCT FROM new_value
"""

RETAINED_DEVICES = f"""
WITH {GOLDEN}
SELECT device_key, serial_number, hostname, modified_date,
    if(serial_number IN (SELECT serial_number FROM golden), 'quarantined', 'absent') AS reason
FROM device_dim ANTI JOIN accepted USING (serial_number)
"""

BASELINE_DRIFT = f"""
WITH {GOLDEN},
snapshot AS ({_upsert_sql()}),
counted AS (
    SELECT {management_state_sql("Orphaned/Error State")} AS management_state,
        count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM (SELECT *, false AS is_new FROM device_dim UNION ALL BY NAME SELECT *, true AS is_new FROM snapshot)
    GROUP BY 1
),
shares AS (
    SELECT *, new_count - old_count AS count_change,
        coalesce({percentage_sql("old_count", "SELECT count(*) FROM device_dim")}, 0.00) AS old_percentage,
        coalesce({percentage_sql("new_count", "SELECT count(*) FROM snapshot")}, 0.00) AS new_percentage
    FROM counted
)
SELECT *, (new_percentage - old_percentage)::DECIMAL(5, 2) AS percentage_change FROM shares
"""

# All states of each serial number. The existing dimension row gets a sentinel date that precedes every run date.
_STATES = f"""{NIGHTLY_GOLDEN},
states AS (
    SELECT DATE '0001-01-01' AS since, serial_number, {ATTRIBUTES} FROM device_dim
    UNION ALL
    SELECT night, serial_number, {ATTRIBUTES} FROM accepted
)"""

CHANGE_LEDGER = f"""
WITH {_STATES},
held AS (
    SELECT * FROM nights JOIN states ON since < night
    QUALIFY since = max(since) OVER (PARTITION BY night, serial_number)
),
compared AS (
    SELECT night, serial_number, golden.in_sccm IS NOT NULL AS offered, since IS NOT NULL AS known,
        {" + ".join(f"(held.{name} IS DISTINCT FROM golden.{name})::INT" for name in ATTRIBUTE_NAMES)} AS differences
    FROM held FULL JOIN golden USING (night, serial_number)
)
SELECT night AS run_date, serial_number,
    CASE WHEN refused THEN 'quarantined' WHEN NOT offered THEN 'absent' WHEN NOT known THEN 'inserted'
        WHEN differences > 0 THEN 'changed' ELSE 'unchanged' END AS change_kind,
    if(change_kind = 'changed', differences, 0) AS changed_fields
FROM compared LEFT JOIN (SELECT DISTINCT night, serial_number, true AS refused FROM broken) USING (night, serial_number)
"""

DEVICE_HISTORY = f"""
WITH {_STATES},
starts AS (
    SELECT * FROM states WINDOW in_order AS (PARTITION BY serial_number ORDER BY since)
    QUALIFY {" OR ".join(f"({name} IS DISTINCT FROM lag({name}) OVER in_order)" for name in ATTRIBUTE_NAMES)}
)
SELECT serial_number, (row_number() OVER in_order)::INT AS version_no, {ATTRIBUTES},
    nullif(since, DATE '0001-01-01') AS valid_from, lead(since) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY serial_number ORDER BY since)
"""

LAST_SEEN_BACKFILL = f"""
WITH {STAGED},
sightings AS (
    SELECT serial_number, last_seen_date AS seen_at, 'stored' AS seen_by FROM device_dim WHERE seen_at IS NOT NULL
    UNION ALL
    SELECT serial_number, activity_time, feed FROM keyed WHERE activity_time <= ingested_at
)
SELECT device_key, serial_number, seen_at AS last_seen_date, seen_by
FROM device_dim LEFT JOIN sightings USING (serial_number)
QUALIFY row_number() OVER (PARTITION BY device_key ORDER BY seen_at DESC, seen_by <> 'stored', seen_by) = 1
"""
