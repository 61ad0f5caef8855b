"""Exactly-once streaming writes to warehouse tables.

Spark replays any micro-batch that was not committed to the checkpoint. To make writes idempotent, each
micro-batch is tagged with a ``Batch``, and a table skips batches that it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starboard.session import with_default_conf
from starboard.storage.table import Batch, Table
from starboard.storage.warehouse import Warehouse

# State never expires here, so it is stored on disk rather than on the heap, unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for progress metrics, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
) -> None:
    """Pass all available data to ``handler`` in micro-batches. Handler exceptions are re-raised unwrapped.

    The checkpoint is stored in the warehouse under ``name``, alongside the target tables.
    """
    spark = stream.sparkSession
    errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart from 0 if the checkpoint is lost, but the query ID also changes, so the pair is unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            handler(batch_df, Batch(f"{name}-{query_id}", batch_id))
        except Exception as error:
            errors.append(error)
            raise

    with with_default_conf(spark, STATE_STORE_DEFAULTS):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]


def append_stateful(table: Table, batch_df: DataFrame, batch: Batch) -> None:
    """Append a batch of a stateful stream. A replayed batch writes nothing, but must run to rebuild the state."""
    if table.holds(batch):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, batch)
