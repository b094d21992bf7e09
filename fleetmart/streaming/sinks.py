"""Exactly-once streaming sink for versioned tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetmart.sources.scratch import scratch_scope
from fleetmart.sources.versioned import VersionedTable

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def write_batches(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[..., None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, batch_id=...)`` for each micro-batch.

    As its last step, ``write_batch`` must commit the batch ID to the table's metadata. Spark
    replays the last batch after a crash, and the stored ID shows whether it was already written.

    The checkpoint is stored in the table directory so the two cannot be mismatched or separated.
    Staged data is cleaned up after each batch, so the query can run indefinitely.
    """

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if not is_last_committed_batch(table, batch_id):
            with scratch_scope(table.spark):
                write_batch(batch, batch_id=batch_id)

    return (
        stream.writeStream.foreachBatch(write_if_uncommitted)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def is_last_committed_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is the table's last committed batch, ignoring its origin."""
    last_id = table.notes().get("batch_id", -1) if table.exists() else -1
    if batch_id < last_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_id}, but its checkpoint at {batch_id}"
        )
    return batch_id == last_id
