"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from contextlib import suppress
from functools import cache
from itertools import count
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from fleetmuster.session import is_local, trigger_context_cleanup
from fleetmuster.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetmuster-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes. It must be configured unless the session is in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _create_local_folder()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
    )


def new_folder_path(spark: SparkSession, prefix: str, within: str | None = None) -> str:
    """Generate a unique path under `within`, which defaults to the shared folder."""
    return f"{within or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


class ScratchSpace:
    """A temporary folder for one job's intermediate tables.

    As a context manager, it deletes only its own folder on exit. Use it without `with` when a returned DataFrame
    still reads from the folder, which is then deleted at process exit. With `tidy`, each write first triggers cleanup
    of broadcasts and shuffle files from earlier steps, which accumulate in long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        within: str | None = None,
        tidy: bool = False,
    ):
        self.folder = new_folder_path(spark, prefix, within)
        self._spark = spark
        self._numbers = count()
        self._tidy = tidy
        self._system, self._located = filesystem.resolve_hadoop_path(spark, self.folder)
        atexit.register(self._release_at_exit)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()
        atexit.unregister(self._release_at_exit)

    def release(self) -> None:
        """Delete the folder, invalidating any DataFrames that read from it."""
        self._system.delete(self._located, True)

    def _release_at_exit(self) -> None:
        # If the JVM has already shut down, the folder is not deleted.
        with suppress(Py4JError, ConnectionError):
            self.release()

    def next_step(self) -> None:
        """Trigger Spark context cleanup if `tidy` is set. Call this before a step that writes its table elsewhere."""
        if self._tidy:
            trigger_context_cleanup(self._spark)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage."""
        self.next_step()
        path = f"{self.folder}/{next(self._numbers)}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_counting(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Materialize `df` like `keep`, and count the rows matching `condition` in the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            df.observe(observation, count_if(condition).alias("rows"))
        )
        return materialized_df, observation.get["rows"]
