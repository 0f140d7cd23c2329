"""Save and load fitted tree models."""

from __future__ import annotations

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from tabmill.sources import files
from tabmill.sources.reports import create_local_df

FORMAT_VERSION = 1


def save_trees(
    spark: SparkSession, path: str, metadata: dict, nodes: np.ndarray
) -> None:
    """Write a node table and its metadata under ``path``, overwriting any existing trees."""
    buffer = io.BytesIO()
    np.save(buffer, nodes, allow_pickle=False)
    record = (FORMAT_VERSION, json.dumps(metadata), buffer.getvalue())
    model_df = create_local_df(
        spark, [record], "version int, details string, nodes binary"
    )
    model_df.write.mode("overwrite").parquet(f"{path}/trees")


def load_trees(spark: SparkSession, path: str) -> tuple[dict, np.ndarray]:
    """Load the metadata and node table written by :func:`save_trees`."""
    version, metadata_json, node_bytes = spark.read.parquet(f"{path}/trees").first()
    if version != FORMAT_VERSION:
        raise ValueError(f"{path} has model format {version}, not {FORMAT_VERSION}")
    return json.loads(metadata_json), np.load(
        io.BytesIO(node_bytes), allow_pickle=False
    )


def has_trees(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`save_trees` has completed at ``path``."""
    return files.exists(spark, f"{path}/trees/_SUCCESS")
