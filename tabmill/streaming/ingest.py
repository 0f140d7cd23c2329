"""Streaming ingestion of raw CSV lines into a typed table and a quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tabmill.operators.reshaping import union_with_source_label
from tabmill.runtime import run_concurrently
from tabmill.sources import csv_lines
from tabmill.sources.csv_lines import LOADED, REJECTED, SKIPPED, CsvLayout

TABLES = {LOADED: "typed_rows", REJECTED: "quarantine", SKIPPED: "skipped_lines"}

_LINEAGE_COLUMNS = ("line_id", "dataset", "file_name")


def ingest_lines(
    lines: DataFrame, layout: CsvLayout, output_dir: str
) -> DataStreamWriter:
    """Build a writer that parses each line once and routes it to one of the output ``TABLES``.

    Each micro-batch overwrites its own partition of each table, so replays are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        dfs_by_outcome = {
            LOADED: csv_lines.get_valid_records(batch_df, _LINEAGE_COLUMNS),
            REJECTED: csv_lines.rejected_lines(batch_df),
            SKIPPED: batch_df.filter(col("outcome") == SKIPPED).select(
                *_LINEAGE_COLUMNS
            ),
        }
        writes = [
            partial(
                df.write.parquet,
                f"{output_dir}/{TABLES[outcome]}/batch={batch_id}",
                "overwrite",
            )
            for outcome, df in dfs_by_outcome.items()
        ]
        try:
            run_concurrently(batch_df.sparkSession, writes)
        finally:
            batch_df.unpersist()

    writer = csv_lines.classify_lines(lines, layout).writeStream.foreachBatch(
        write_batch
    )
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint")


def count_ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the lines in each output table by dataset and file."""
    dfs_by_outcome = {
        outcome: spark.read.parquet(f"{output_dir}/{table}").select(*_LINEAGE_COLUMNS)
        for outcome, table in TABLES.items()
    }
    return csv_lines.count_line_outcomes(
        union_with_source_label(dfs_by_outcome, "outcome")
    )
