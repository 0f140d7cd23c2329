"""Batch and streaming ingestion of house data from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmill.sources import csv_lines, files
from tabmill.sources.reports import Outputs
from tabmill.sources.tables import read_table
from tabmill.streaming.deliveries import run_available_now, replay_as_stream
from tabmill.streaming.ingest import count_ingested_lines, ingest_lines

_COLUMN_TYPES = {
    "id": "bigint",
    "neighborhood": "string",
    "lot_frontage": "double",
    "gr_liv_area": "bigint",
    "bsmt_full_bath": "double",
    "garage_area": "double",
    "heating_qc": "string",
    "exter_qual": "string",
    "remarks": "string",
    "sale_price": "bigint",
}
LAYOUT = csv_lines.CsvLayout(
    _COLUMN_TYPES, {"train": list(_COLUMN_TYPES), "test": list(_COLUMN_TYPES)[:-1]}
)


def read_house_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``house_csv_lines`` table, falling back to ``train*.csv`` and ``test*.csv``."""
    if files.exists(spark, f"{data_dir}/house_csv_lines.parquet"):
        columns = ["line_id", "dataset", "file_name", "line_no", "line"]
        return read_table(spark, data_dir, "house_csv_lines", columns)
    return csv_lines.read_lines(spark, data_dir, list(LAYOUT.headers))


def csv_load_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines with a common schema and report how many lines were excluded."""
    outputs = Outputs(spark, output_dir, "csv_load_train_test")
    classified = csv_lines.classify_lines(read_house_lines(spark, data_dir), LAYOUT)
    parsed = outputs.write("parsed_lines", classified.drop("line"))
    outputs.report("line_counts", csv_lines.count_line_outcomes(parsed, ["dataset"]))
    return csv_lines.get_valid_records(parsed)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their rejection reasons."""
    classified = csv_lines.classify_lines(read_house_lines(spark, data_dir), LAYOUT)
    rejected = csv_lines.rejected_lines(classified).drop("dataset")
    return Outputs(spark, output_dir, "csv_rejected_lines").write(
        "quarantine", rejected
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the train, test and common schemas from all values in the files."""
    return csv_lines.infer_train_test_schema(read_house_lines(spark, data_dir))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream CSV lines into typed and quarantine tables, and return line counts per file.

    Rerunning with the same ``output_dir`` resumes the stream and ingests newly arrived lines.
    """
    outputs = Outputs(spark, output_dir, "stream_csv_ingest")
    source_path = f"{data_dir}/house_csv_lines.parquet"
    lines = replay_as_stream(
        read_house_lines(spark, data_dir), outputs.path("landing"), source_path
    )
    run_available_now(ingest_lines(lines, LAYOUT, outputs.folder))
    return count_ingested_lines(spark, outputs.folder)
