"""Micro-batch processing helpers for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.scratch import create_scratch_folder
from lanewise.sources.tables import write_table

# State grows with key cardinality, so use RocksDB to keep it off the heap. Existing session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a job-specific folder under ``output_dir``, so that jobs never share a checkpoint."""
    return f"{output_dir or create_scratch_folder(spark, 'stream')}/{job_name}"


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call ``process_batch`` on each currently available micro-batch, blocking until all are processed.

    The checkpoint is stored under ``folder``. After an interruption, Spark replays the unfinished
    batch with the same rows and batch id.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        writer.option(
            "checkpointLocation", f"{folder}/_checkpoint"
        ).start().awaitTermination()
    finally:
        for key in unset_keys:
            conf.unset(key)


def write_quarantine(df: DataFrame, folder: str, batch_id: int) -> None:
    """Overwrite this batch's partition of the ``quarantine`` table with ``df``, so that replays are idempotent."""
    write_table(df, f"{folder}/quarantine", f"batch={batch_id}")
