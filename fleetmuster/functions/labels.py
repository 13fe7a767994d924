"""Display labels for a device's management state. Each report maps the same two flags to its own labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class StateLabels:
    """Labels for each combination of a device's presence in the SCCM and Intune feeds."""

    both: str
    sccm_only: str
    intune_only: str
    otherwise: str

    def of(
        self, in_sccm: Column | None = None, in_intune: Column | None = None
    ) -> Column:
        """Return the label for two 0/1 flags, which default to the `in_sccm` and `in_intune` columns."""
        in_sccm = col("in_sccm") if in_sccm is None else in_sccm
        in_intune = col("in_intune") if in_intune is None else in_intune
        return (
            when((in_sccm == 1) & (in_intune == 1), self.both)
            .when((in_sccm == 1) & (in_intune == 0), self.sccm_only)
            .when((in_sccm == 0) & (in_intune == 1), self.intune_only)
            .otherwise(self.otherwise)
        )


# Label sets for the dashboard, the distribution audit, the ageing audit and record-level matching, respectively.
DASHBOARD_STATE = StateLabels(
    "Co-Managed (Both)", "SCCM-Only (Legacy)", "Intune-Only (Cloud)", "Orphaned/Stale"
)
AUDIT_STATE = StateLabels(
    "Co-Managed (Both)",
    "SCCM-Only (Legacy)",
    "Intune-Only (Cloud)",
    "Orphaned/Error State",
)
PRIMARY_SOURCE = StateLabels("Co-Managed", "SCCM", "Intune", "Co-Managed")
MATCH_STATUS = StateLabels("Co-Managed", "SCCM-Only", "Intune-Only", "Absent")

# Dashboard labels for ownership and compliance.
UNASSIGNED = "Unassigned Device"
ASSIGNED = "Assigned to User"
COMPLIANT = "Compliant"
NONCOMPLIANT = "Noncompliant"
NOT_ENROLLED = "Unknown/Not Enrolled"
