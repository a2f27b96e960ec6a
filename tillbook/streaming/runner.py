"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import preferring
from tillbook.sources import storage
from tillbook.sources.schema import TableSpec
from tillbook.sources.scratch import scratch_scope, stage
from tillbook.sources.warehouse import Warehouse

# State grows with the number of customers or orders, so use RocksDB to keep it off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval.

    If ``poll_seconds`` is None, the query processes all available data and then stops.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


def read_stream(
    spark: SparkSession, source: str, spec: TableSpec, pace: TriggerConfig
) -> DataFrame:
    """Read a source table as a stream using its declared schema."""
    if not storage.glob_paths(spark, f"{source}/{spec.file_name}"):
        raise FileNotFoundError(f"There is no {spec.file_name} to follow in {source}.")
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the path can be either a directory or a single file.
    return reader.parquet(f"{source}/{{{spec.file_name}}}")


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: TriggerConfig,
) -> None:
    """Apply the new or updated rows of each micro-batch to the warehouse in one transaction.

    The batch ID is committed atomically with the tables. If the job stops before Spark checkpoints
    that batch, the replay is detected and its writes are skipped.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materialize replayed batches too, because that is what commits the state store.
            staged_df = stage(batch_df, reader=warehouse.spark)
            if batch_id > warehouse.notes.get(last_batch_key, -1):
                with warehouse.transaction():
                    process_batch(staged_df)
                    warehouse.notes[last_batch_key] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    with preferring(warehouse.spark, STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
