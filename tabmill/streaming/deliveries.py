"""Stream Parquet files from a landing directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabmill.runtime import get_task_slots
from tabmill.sources import files

BATCH_BYTES_PER_SLOT = 256 * 1024 * 1024

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_SLOT * get_task_slots(spark)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files from ``input_dir`` with an explicit schema and a micro-batch size limit."""
    limit = batch_bytes or _max_batch_bytes(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", limit)
        .parquet(input_dir)
    )


def replay_as_stream(
    df: DataFrame, landing_dir: str, source_dir: str | None = None, min_batches: int = 3
) -> DataFrame:
    """Backfill by streaming an existing table in at least ``min_batches`` size-limited batches.

    If ``df`` is backed by the Parquet directory ``source_dir`` and it has enough files, they are
    streamed in place. A file cannot span micro-batches, so any other table is first split into
    files in ``landing_dir``.
    """
    spark, input_dir = df.sparkSession, landing_dir
    if not files.exists(spark, f"{landing_dir}/_SUCCESS"):
        if (
            source_dir
            and len(files.sizes(spark, f"{source_dir}/*.parquet")) >= min_batches
        ):
            input_dir = source_dir
        else:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / min_batches)
            )
            writer.mode("overwrite").parquet(landing_dir)
    batch_bytes = sum(files.sizes(spark, f"{input_dir}/*.parquet")) // min_batches
    return read_file_stream(
        spark, input_dir, df.schema, min(batch_bytes, _max_batch_bytes(spark))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the writer's last checkpoint, then stop.

    Call ``writer.start()`` instead to keep the query running.
    """
    writer.trigger(availableNow=True).start().awaitTermination()


def run_available_now_with_rocksdb(
    spark: SparkSession, writer: DataStreamWriter
) -> None:
    """Like :func:`run_available_now`, but use RocksDB if no state store is configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return run_available_now(writer)
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        run_available_now(writer)
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
