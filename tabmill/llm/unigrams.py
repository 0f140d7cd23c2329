"""An exact unigram model with add-one smoothing, used as a baseline for other language models.

The count table can be arbitrarily large. A bounded set of the most frequent tokens is sent to every
task, so the bulk of the corpus is never shuffled. The remaining tokens are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    zeroifnull,
)

from tabmill.llm.corpus import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    materialize,
)

END_TOKEN = b"\n"
MAX_COMMON_TOKENS = 500_000
MAX_COMMON_TOKEN_LENGTH = 32
LOOKUP_RESULT_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<binary>"
)


def to_token_lines(texts: pa.Array) -> list[bytes]:
    """Convert each text to space-separated, ASCII-lowercased words followed by the end token."""
    return [b" ".join([*text.as_py().lower().split(), END_TOKEN]) for text in texts]


def _split_tokens(lines: list[bytes]) -> pa.ListArray:
    return pc.split_pattern(pa.array(lines, pa.binary()), " ")


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches):
        counts = pc.value_counts(_split_tokens(to_token_lines(batch["text"])).flatten())
        yield pa.record_batch(counts.flatten(), ["token", "times"])


def look_up_common_tokens(
    common_counts: pa.Table, lines: list[bytes]
) -> dict[str, np.ndarray | pa.Array]:
    """Return each line's common-token totals and unmatched tokens as ``LOOKUP_RESULT_SCHEMA``."""
    tokens = _split_tokens(lines)
    flat_tokens = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    indices = pc.index_in(flat_tokens, common_counts["token"].combine_chunks())
    counts = common_counts["times"].take(indices).fill_null(0).to_numpy()
    n_known = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
    rare_offsets = offsets - np.r_[0, np.cumsum(n_known)]
    return {
        "n_tokens": np.diff(offsets),
        "n_known": n_known,
        "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
        "rare": pa.ListArray.from_arrays(rare_offsets, flat_tokens.filter(counts == 0)),
    }


@dataclass(frozen=True)
class UnigramCounts:
    """Count tables for common and rare tokens, with the total and distinct token counts."""

    common: pa.Table
    rare: DataFrame
    total: int
    distinct: int

    def complete(self, lookup_results: DataFrame) -> DataFrame:
        """Compute ``n_known`` and ``base_score`` from :func:`look_up_common_tokens` results."""
        indexed = materialize(
            lookup_results.withColumn("row", monotonically_increasing_id()), "looked-up"
        )
        rare_totals = (
            indexed.select("row", explode("rare").alias("token"))
            .join(self.rare, "token")
            .groupBy("row")
            .agg(
                expr("count(*) AS rare_known"),
                expr("sum(log10(times + 1)) AS rare_logs"),
            )
        )
        log_count_sum = col("log_counts") + zeroifnull("rare_logs")
        scores = {
            "n_known": col("n_known") + zeroifnull("rare_known"),
            "base_score": log_count_sum
            - col("n_tokens") * math.log10(self.total + self.distinct + 1),
        }
        return (
            indexed.join(rare_totals, "row", "left")
            .withColumns(scores)
            .drop("row", "rare", "log_counts", "rare_known", "rare_logs")
        )


def count_unigrams(
    texts: DataFrame, max_common_tokens: int = MAX_COMMON_TOKENS
) -> UnigramCounts:
    """Count all tokens in the binary ``text`` column, which must not contain nulls."""
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token binary, times long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("times").alias("times")), "unigrams"
    )
    frequency_bucket = length(F.bin("times"))
    bucket_stats = counts.groupBy(frequency_bucket.alias("band")).agg(
        count("*").alias("tokens"), F.sum("times").alias("times")
    )
    bucket_stats = sorted(bucket_stats.collect(), reverse=True)
    cumulative_sizes = accumulate(row.tokens for row in bucket_stats)
    common_buckets = [
        row.band
        for row, size in zip(bucket_stats, cumulative_sizes)
        if size <= max_common_tokens
    ]
    is_common = frequency_bucket.isin(common_buckets) & (
        length("token") <= MAX_COMMON_TOKEN_LENGTH
    )
    return UnigramCounts(
        counts.filter(is_common).toArrow().combine_chunks(),
        counts.filter(~is_common),
        sum(row.times for row in bucket_stats),
        sum(row.tokens for row in bucket_stats),
    )
