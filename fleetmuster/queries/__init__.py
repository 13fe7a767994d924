"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They run the library's reports and jobs on the tables of `sources.dataset`. A query that writes tables uses a new trial
warehouse in the shared directory and never modifies its input. Each module has a companion `_sql` module that computes
the same results in plain DuckDB SQL, as an independent check.
"""

from inspect import isfunction

from fleetmuster.queries import (
    activity,
    dimension,
    feeds,
    fleet,
    learned,
    matching,
    streams,
)

# Registry of all public functions defined in the query modules, keyed by name.
QUERIES = {
    name: query
    for module in (matching, dimension, fleet, feeds, activity, streams, learned)
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
