"""Shared streaming utilities for starting queries and writing micro-batches to tables exactly once.

After a restart, Spark replays the last uncommitted micro-batch. Each table records its last batch ID atomically with
the data, which lets the sink detect a replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from fleetmuster.sources.table import Table

# State never expires in these jobs, so store it in RocksDB rather than on the heap and checkpoint only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream` to `process_batch`.

    `every` is the trigger interval, e.g. "1 minute". If it is None, the query processes all available data and stops.
    `_STATE_STORE_SETTINGS` are applied as defaults for this query only; the session config is restored afterwards.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_STORE_SETTINGS[key])
            return writer.foreachBatch(process_batch).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def start_batch_sink(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` once per micro-batch, skipping a batch that is already committed.

    As its final step, `write_batch` must record the batch ID under `batch` in `table`'s metadata.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.noted("batch"):
            # The batch is already committed, but it must still be evaluated for the query's state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return start(stream, f"{table.path}/_checkpoint", process_batch, output_mode, every)


def append_batch(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    max_parts: int,
    compact_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append `batch_df` to `table` as a new part, compacting to stay within `max_parts`, which must be at least 2.

    Compaction merges the newest parts and applies `compact_fn`. An older part is included only if it spans no more
    batches than the newer parts combined, so rows are rewritten less often as they age.
    """
    snapshot = table.current()
    parts = dict(snapshot.parts if snapshot else {})
    if len(parts) >= max_parts:
        # Each part is labelled with the last batch ID it contains.
        bounds, merge_start = [-1, *map(int, parts)], len(parts) - 2
        while (
            merge_start
            and bounds[merge_start] - bounds[merge_start - 1]
            <= bounds[-1] - bounds[merge_start]
        ):
            merge_start -= 1
        parts_to_merge = {
            label: parts.pop(label) for label in list(parts)[merge_start:]
        }
        parts[str(bounds[-1])] = table.draft(
            compact_fn(table.read(replace(snapshot, parts=parts_to_merge)))
        )[0]
    folder, written_df = table.draft(batch_df)
    table.publish(
        {**parts, str(batch_id): folder},
        written_df.schema,
        after=snapshot,
        batch=batch_id,
    )


class MergeOnReadTable:
    """A table that applies upserts by `key` as appends, avoiding a full rewrite for every batch.

    Reads return the latest row per key. `parts` caps the number of parts a read has to merge.
    """

    def __init__(self, table: Table, key: str, parts: int = 16):
        self.table = table
        self._key = key
        self._parts = parts

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append `batch_df`, superseding any existing rows with the same keys."""
        append_batch(
            self.table,
            batch_df.withColumn("_batch", lit(batch_id).cast("long")),
            batch_id,
            self._parts,
            self._newest,
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. `prefilter` runs before deduplication, so only its output is shuffled."""
        snapshot = self.table.current()
        df = prefilter(self.table.read(snapshot))
        return (self._newest(df) if len(snapshot.parts) > 1 else df).drop("_batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self._key)
            .agg(max_by(struct(*df.columns), "_batch").alias("row"))
            .select("row.*")
        )
