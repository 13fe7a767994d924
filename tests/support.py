"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmuster.sources.dataset import SCHEMAS
from fleetmuster.sources.table import Table


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the schema of input table `table_name`. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def exports(spark, intune=(), sccm=()):
    """Build a staging DataFrame per feed. By default, rows get a sequential `ingest_seq` and belong to one load."""
    load_defaults = {
        "export_date": date(2025, 1, 10),
        "ingested_at": datetime(2025, 1, 10, 2),
    }
    return {
        feed: create_input_df(
            spark,
            f"{feed}_exports",
            (
                {"ingest_seq": seq, **load_defaults, **row}
                for seq, row in enumerate(rows, 1)
            ),
        )
        for feed, rows in {"intune": intune, "sccm": sccm}.items()
    }


def build_landing_rows(contents):
    """Build landing table rows from contents keyed by `<site>/<date>/<name>`, or `<name>` for the default folder."""
    rows = []
    for file_id, (path, content) in enumerate(contents.items(), 1):
        site_id, drop_date, file_name = (
            path if path[0].isdigit() else f"1/2025-01-10/{path}"
        ).split("/", 2)
        rows.append(
            {
                "file_id": file_id,
                "site_id": int(site_id),
                "drop_date": date.fromisoformat(drop_date),
                "file_name": file_name,
                "landed_at": datetime.fromisoformat(f"{drop_date} 01:00"),
                "file_bytes": content.encode() if isinstance(content, str) else content,
            }
        )
    return rows


def write_landing(root, files):
    """Write landing table rows as files under `root` and return its path."""
    for file in files:
        path = Path(
            root, str(file["site_id"]), str(file["drop_date"]), file["file_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"] or b"")
        os.utime(path, (0, file["landed_at"].replace(tzinfo=UTC).timestamp()))
    return str(root)


def write_dataset(data_dir, **tables):
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def to_dicts(rows):
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(rows, *columns):
    """Return the rows as a sorted list of tuples, nulls first, selecting only `columns` if given."""
    values = [tuple(row[column] for column in columns or row) for row in to_dicts(rows)]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert the rows are equal as multisets, matching columns by name and rounding floats to 12 decimal places."""

    def normalize(value):
        return round(value, 12) if isinstance(value, float) else value

    def to_multiset(rows):
        return Counter(
            tuple((name, normalize(value)) for name, value in sorted(row.items()))
            for row in to_dicts(rows)
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"


def assert_same_dimension(actual, expected):
    """Assert the dimensions are equal apart from new surrogate keys.

    New keys must continue from the highest existing key without gaps, in `inserted_on` order.
    """
    actual, expected = to_dicts(actual), to_dicts(expected)
    insert_dates = {
        row["serial_number"]: row["inserted_on"]
        for row in expected
        if row["inserted_on"]
    }
    keys = to_sorted_tuples(actual, "device_key", "serial_number")
    new_keys = [
        (key, insert_dates[serial]) for key, serial in keys if serial in insert_dates
    ]
    max_existing_key = max(
        (row["device_key"] for row in expected if not row["inserted_on"]), default=0
    )
    assert new_keys == list(
        enumerate(sorted(insert_dates.values()), max_existing_key + 1)
    )
    assert_same_rows(
        (
            {**row, "device_key": None} if row["serial_number"] in insert_dates else row
            for row in actual
        ),
        (
            {name: value for name, value in row.items() if name != "inserted_on"}
            for row in expected
        ),
    )


@contextmanager
def settings(spark, **values):
    """Temporarily override session configs. Keyword names omit the `spark.sql.` prefix and use `_` for `.`."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(publication):
    """Make `Table.publish` raise `SimulatedCrash` on call number `publication` (1-based) and all later calls."""
    original_publish = Table.publish
    call_counter = count(1)

    def publish_or_crash(table, *args, **kwargs):
        if next(call_counter) >= publication:
            raise SimulatedCrash
        return original_publish(table, *args, **kwargs)

    with patch.object(Table, "publish", publish_or_crash):
        yield
