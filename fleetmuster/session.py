"""SparkSession setup and session utilities shared by jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with this library's default settings. All jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName("fleetmuster").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            # Jobs build and run many similar plans, so reduce per-plan overhead and enlarge the codegen cache.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle parallelism, which determines the number of splits for hot keys and large files."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast join threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within `spark.sql.files.maxPartitionBytes`."""
    return (
        _estimate_size_bytes(rows) <= rows.sparkSession._jconf.filesMaxPartitionBytes()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark only cleans up unused broadcasts and shuffle files after a GC."""
    spark.sparkContext._jvm.java.lang.System.gc()


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side `rows`. Using Arrow embeds them in the plan, so no task is needed."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns the results in input order. If an action fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
