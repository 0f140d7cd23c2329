"""Read and write UTF-8 CSV with headers, preserving numeric precision and special characters.

Use :mod:`tabmill.sources.csv_lines` for input that may contain malformed lines.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tabmill.functions.columns import quote, replace_columns, nan_to_null_exprs
from tabmill.operators.reshaping import cells, widen_to_common_types
from tabmill.runtime import run_concurrently
from tabmill.sources import files
from tabmill.sources.csv_values import infer_field_types, null_if_missing_sql

SCHEMA_FILE = "_schema.json"
MULTILINE_SETTING = "spark.tabmill.csv.multiline"

_OUTPUT_FILE_PATTERN = re.compile(
    r"part-.*\.csv|_SUCCESS|_temporary|_schema\.json(\.draft)?"
)
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files, followed by a sidecar schema file.

    Overwrites previous output of this function and raises if ``path`` contains anything else.
    ``single_file`` writes all rows in one task, so use it only for small tables.
    """
    if unexpected := [
        n
        for n in files.list_names(df.sparkSession, path)
        if not _OUTPUT_FILE_PATTERN.fullmatch(n)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of a CSV output"
        )
    string_df = replace_columns(
        df, {c: f"CAST({sql} AS STRING)" for c, sql in nan_to_null_exprs(df).items()}
    )
    # In a single-column table, an empty field would be a blank line, which readers skip.
    null_value = "NA" if len(df.columns) == 1 else ""
    writer = (string_df.repartition(1) if single_file else string_df).write.mode(
        "overwrite"
    )
    writer.options(**_CSV_OPTIONS, nullValue=null_value).csv(path)
    files.write_text_atomically(
        df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.json()
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_csv` has finished writing to ``path``."""
    return files.exists(spark, f"{path}/{SCHEMA_FILE}")


def _infer_types(raw_df: DataFrame) -> dict[str, str]:
    inferred_df = infer_field_types(
        cells(raw_df, raw_df.columns, as_type="STRING"), ["slot"]
    )
    types_by_index = {row.slot: row.data_type for row in inferred_df.collect()}
    return {
        name: types_by_index.get(i, "double") for i, name in enumerate(raw_df.columns)
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
    verbatim: bool = False,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory, failing on a malformed record or header mismatch.

    Types come from ``schema``, then from the schema saved by :func:`write_csv`, and are otherwise
    inferred from all values. ``text_columns`` (case-insensitive) are kept as raw strings, so an ID
    such as ``007`` is not parsed as a number. With ``verbatim``, only unquoted empty fields are
    read as null, so strings such as ``NA`` are preserved.

    Large files are split across tasks, which requires one record per line. If fields contain line
    breaks, pass ``multiline`` or set ``MULTILINE_SETTING`` to read each file in a single task. This
    is the default for :func:`write_csv` output, where each file was written by a single task.
    """
    has_schema_file = is_write_complete(spark, path)
    if multiline is None:
        multiline = (
            has_schema_file
            or spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"
        )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    if has_schema_file:
        schema_json = files.read_text(spark, f"{path}/{SCHEMA_FILE}")
        schema = schema or StructType.fromJson(json.loads(schema_json))
        reader = reader.option("lineSep", "\n")
    if verbatim:
        # The default nullValue would also convert quoted empty fields to null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    if schema is None:
        raw_df = reader.csv(path)
        types = _infer_types(raw_df)
    else:
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        raw_df = reader.schema(string_schema).csv(path)
        types = {field.name: field.dataType.simpleString() for field in schema}
    excluded_columns = {name.lower() for name in text_columns}
    cast_columns = [name for name in types if name.lower() not in excluded_columns]
    exprs = {
        c: quote(c) if verbatim else null_if_missing_sql(quote(c)) for c in cast_columns
    }
    return replace_columns(
        raw_df, {c: f"CAST({exprs[c]} AS {types[c]})" for c in cast_columns}
    )


def load_train_test(
    spark: SparkSession,
    input_dir: str,
    multiline: bool | None = None,
    text_columns: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read ``train.csv`` and ``test.csv``, widening shared columns to a common type."""
    read = partial(read_csv, spark, multiline=multiline, text_columns=text_columns)
    reads = [partial(read, f"{input_dir}/{name}.csv") for name in ("train", "test")]
    return widen_to_common_types(*run_concurrently(spark, reads))
