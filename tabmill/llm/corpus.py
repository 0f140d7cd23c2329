"""Shared corpus helpers for document columns, Arrow UDFs and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, transform
from pyspark.sql.pandas.types import from_arrow_type

from tabmill.functions.columns import column
from tabmill.runtime import new_scratch_path, ship_package

Batches = Iterator[pa.RecordBatch]

BATCH_TEXT_BYTES = 4 * 1024 * 1024


def null_to_empty(text: str | Column) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column(text), lit(""))


def to_utf8_bytes(text: str | Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: pa.DataType, text: str | Column
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text value using an Arrow UDF."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(to_utf8_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches_by_text_size(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so each contains at most ``BATCH_TEXT_BYTES`` of text plus one document.

    Arrow's memory pool retains freed memory, so it is explicitly released after each batch.
    """
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BATCH_TEXT_BYTES
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared scratch space as Parquet and reading it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return transform(array(value), lambda x: body(x))[0]
