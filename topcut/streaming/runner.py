"""Write a stream to the warehouse, publishing one release per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from topcut.session import temporary_defaults
from topcut.sources.scratch import materialize, short_lived_scratch
from topcut.sources.warehouse import StagedTable, Warehouse

# Streaming state holds one row per tournament and never expires, so store it off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default, the job processes all available files and stops. Set `every` to a trigger interval
    such as "5 minutes" to keep it running. `files_per_batch` limits the micro-batch size.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    stage_batch: Callable[[DataFrame], list[StagedTable]],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Publish the tables staged by `stage_batch` exactly once per micro-batch.

    The batch ID is committed with the staged tables, so a batch replayed after a restart is not
    applied twice. Each batch is materialized once, after the optional `condense` transform, and
    passed to `stage_batch` in the warehouse's session, where joins use adaptive query execution.
    A refresh drops the stream's tables, so the next run reprocesses the source from the beginning.
    """
    last_batch_key = f"last_batch_of_{job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            # Materialize replayed batches too, since evaluation advances the streaming state.
            df = materialize(
                condense(batch_df) if condense else batch_df, reader=warehouse.spark
            )
            if batch_id > warehouse.notes.get(last_batch_key, -1):
                warehouse.publish(*stage_batch(df), **{last_batch_key: batch_id})

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    refresh_release = warehouse.notes.get("started_over_in")
    checkpoint = f"{job_name}-since-{refresh_release}" if refresh_release else job_name
    with temporary_defaults(warehouse.spark, STATE_STORE_CONFIG):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", f"{warehouse.target}/_checkpoints/{checkpoint}"
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
