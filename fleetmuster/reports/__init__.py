"""Read-only reports, implemented as DataFrame transformations."""
