"""Helpers for running streaming queries that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import settings_filled_in
from lotwise.sources.storage import scratch_scope
from lotwise.sources.warehouse import Warehouse

# State grows with the data, so keep it on disk in RocksDB and checkpoint changelogs instead of full snapshots.
# Row count tracking is disabled because it requires a read before every write.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
) -> None:
    """Call ``write_batch`` on each micro-batch of the available input and block until the query finishes.

    After an interruption, Spark replays the last batch with the same batch ID. ``write_batch`` must pass that
    ID to the tables it writes so they can skip batches that are already committed.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
    )
    # The query copies the session config on start, so the original config can be restored right after.
    with settings_filled_in(warehouse.spark, STATE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires the ``update`` output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if its first-seen and last-seen batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
