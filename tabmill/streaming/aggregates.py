"""Streaming aggregates maintained incrementally in an upsert table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tabmill.operators.reshaping import cells, attach_slot_names
from tabmill.sources.upserts import UpsertTable


def running_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts and mergeable statistics, keeping one state row per numeric column."""
    grouped = cells(df, columns).groupBy("slot")
    stats_df = grouped.agg(
        expr("count(value) AS value_count"),
        expr("count_if(value IS NULL) AS missing_count"),
        expr("avg(value) AS mean"),
        expr("stddev(value) * IF(min(value) < max(value), 1, 0) AS std"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return attach_slot_names(stats_df, columns)


def build_upsert_writer(
    agg_df: DataFrame, table: UpsertTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation.

    There is no watermark, so late data is never dropped. The batch ID is used as the table
    version, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Force evaluation: the aggregation state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", checkpoint_dir)
