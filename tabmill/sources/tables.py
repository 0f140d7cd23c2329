"""Locate and read input tables by name."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from tabmill.functions.columns import require_columns
from tabmill.runtime import new_scratch_path
from tabmill.sources import files
from tabmill.sources.csv_tables import read_csv

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Convert to snake case: ``SalePrice`` to ``sale_price``, ``SK_ID_CURR`` to ``sk_id_curr``."""
    return _CAMEL_CASE_BOUNDARY.sub("_", name).lower()


def resolve_parquet_dir(
    spark: SparkSession,
    data_dir: str,
    name: str,
    dataset: str | None = None,
    text_columns: Collection[str] = (),
) -> str:
    """Return a directory containing ``<name>.parquet``, converting from CSV if necessary.

    Returns ``data_dir`` if it has the Parquet table. Otherwise, reads ``<name>.csv``, falling back
    to ``<dataset>.csv`` (e.g. ``train.csv``). Jobs scan their input several times, so the CSV is
    converted once into a new scratch directory. Its column names are converted to snake case,
    and ``text_columns`` are always kept as strings.
    """
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return data_dir
    candidates = [f"{data_dir}/{stem}.csv" for stem in (name, dataset) if stem]
    path = next((path for path in candidates if files.exists(spark, path)), None)
    if path is None:
        searched_paths = " nor ".join(candidates)
        raise FileNotFoundError(
            f"found neither {data_dir}/{name}.parquet nor {searched_paths}"
        )
    df = read_csv(spark, path, text_columns=text_columns)
    parquet_dir = new_scratch_path(spark, "parsed")
    df.toDF(*map(snake_case, df.columns)).write.parquet(f"{parquet_dir}/{name}.parquet")
    return parquet_dir


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] = (),
    dataset: str | None = None,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet or CSV table (file or directory) located by :func:`resolve_parquet_dir`."""
    parquet_dir = resolve_parquet_dir(spark, data_dir, name, dataset, text_columns)
    return require_columns(
        spark.read.parquet(f"{parquet_dir}/{name}.parquet"), required, name
    )
