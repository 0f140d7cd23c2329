"""A keyed Parquet table that supports idempotent, atomic upserts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tabmill.functions.columns import column, quote, select_columns
from tabmill.runtime import materialize
from tabmill.sources import files

CHANGES_BETWEEN_SNAPSHOTS = 16

_VERSION_DIR_PATTERN = re.compile(r"/((\d+)-(changes|snapshot))/_SUCCESS$")


class UpsertTable:
    """A merge-on-read table with one directory per version; reads return each key's latest row.

    Upsert cost scales with the changed rows, not the table size. A version is visible only once
    Spark writes its ``_SUCCESS`` marker and is immutable afterwards, so an interrupted write
    leaves the previous state intact. Periodically, an upsert writes a full snapshot instead, and
    reads start from that snapshot. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their directories, from the latest applicable snapshot on."""
        committed = map(
            _VERSION_DIR_PATTERN.search,
            files.find(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        version_dirs: dict[int, str] = {}
        for match in sorted(filter(None, committed), key=lambda match: int(match[2])):
            dir_name = match[1]
            version = int(match[2])
            kind = match[3]
            if before is None or version < before:
                if kind == "snapshot":
                    version_dirs.clear()
                version_dirs[version] = f"{self.path}/{dir_name}"
        return version_dirs

    def _versioned_rows(self, version_dirs: dict[int, str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_version", "long")
        if not version_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*version_dirs.values())

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = struct(
            *[column(name) for name in self.schema.names if name not in self.keys]
        )
        keys = [column(key) for key in self.keys]
        latest_df = rows.groupBy(*keys).agg(max_by(values, "_version").alias("_values"))
        return select_columns(latest_df.select(*keys, "_values.*"), self.schema.names)

    def latest_version(self) -> int | None:
        """Return the latest committed version, if any."""
        return max(self._folders(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        version_dirs = self._folders(before)
        rows = self._versioned_rows(version_dirs)
        return self._latest(rows) if len(version_dirs) > 1 else rows.drop("_version")

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert ``rows`` (must be unique by key), unless the table is at or past ``version``."""
        version_dirs = self._folders()
        if version_dirs and version <= max(version_dirs):
            return False
        kind = "changes"
        version_col = lit(version).cast("long")
        versioned_df = select_columns(rows, self.schema.names).withColumn(
            "_version", version_col
        )
        if len(version_dirs) > CHANGES_BETWEEN_SNAPSHOTS:
            merged_df = self._latest(
                versioned_df.unionByName(self._versioned_rows(version_dirs))
            )
            kind = "snapshot"
            versioned_df = merged_df.withColumn("_version", version_col)
        versioned_df.write.mode("overwrite").parquet(
            f"{self.path}/{version:012d}-{kind}"
        )
        return True

    def restate(self, increments: DataFrame, since: int, version: int) -> bool:
        """Replace everything added from version ``since`` onwards with ``increments``.

        Only changed rows are written, so restating the same increments is a no-op.
        """
        measures = [name for name in self.schema.names if name not in self.keys]
        negated_df = self.read().withColumns({name: -column(name) for name in measures})
        combined_df = (
            self.read(before=since).unionByName(negated_df).unionByName(increments)
        )
        net_df = combined_df.groupBy(*self.keys).agg(
            *[F.sum(column(c)).alias(c) for c in measures]
        )
        deltas_df = materialize(
            net_df.filter(" OR ".join(f"{quote(c)} != 0" for c in measures))
        )
        return not deltas_df.isEmpty() and self.add(deltas_df, version)

    def add(self, increments: DataFrame, version: int) -> bool:
        """Like :meth:`upsert`, but add ``increments`` to the current values."""
        current_df = self.read()
        join_condition = [
            current_df[quote(key)].eqNullSafe(increments[quote(key)])
            for key in self.keys
        ]
        matched_df = current_df.join(increments, join_condition, "left_semi")
        sums = [
            F.sum(column(c)).alias(c) for c in self.schema.names if c not in self.keys
        ]
        return self.upsert(
            matched_df.unionByName(increments).groupBy(*self.keys).agg(*sums), version
        )
