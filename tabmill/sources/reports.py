"""Helpers for building and writing a job's output tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabmill.runtime import run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 100


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that, unlike a parallelized list, needs no Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def build_shape_report(
    spark: SparkSession, shapes: Mapping[str, Iterable[Sequence]]
) -> DataFrame:
    """Build one row per table and stage from ``(stage, row_count, column_count)`` entries."""
    rows = [
        (name, i, *shape)
        for name, stages in shapes.items()
        for i, shape in enumerate(stages)
    ]
    schema = "table_name string, stage_no int, stage string, row_count bigint, column_count int"
    return create_local_df(spark, rows, schema)


class Outputs:
    """A job's output directory, with one subdirectory per table that is overwritten on rerun.

    Without ``output_dir``, the job writes to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.folder = (output_dir or new_scratch_path(spark, job_name)).rstrip("/")
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite").parquet(
            self.path(name)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small table with :meth:`write` and log up to ``LOGGED_REPORT_ROWS`` rows."""
        written_df = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                written_df.limit(LOGGED_REPORT_ROWS).toPandas().to_string(index=False),
            )
        return written_df

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        dfs = run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, dfs))
