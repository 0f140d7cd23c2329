"""Detect benchmark items in documents using MinHash containment search, without Python UDFs.

A document contains an item if it includes enough of the item's word shingles. Fixed-length MinHash
signatures cannot detect this, because a short item and a long document have near-zero Jaccard
similarity. Sketches are therefore partitioned by size, following Zhu et al. (2016):

* Items are bucketed by shingle count, in powers of two. An item's sketch is its k smallest hashes
  (bottom-k), where k exceeds the number of shingles a match may be missing in that bucket.
* A document's sketch is all of its hashes up to the largest in any item sketch, so it grows with
  the document. It probes only the buckets whose items it is long enough to contain.

A document that contains an item must overlap that item's sketch, so there are no false negatives.
Candidate pairs are then verified against the exact shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tabmill.llm.corpus import select_id_and_text, null_to_empty
from tabmill.operators.joins import lookup_join, semi_join, anti_join
from tabmill.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sketches are sized so that a match shares this many hashes, which prevents a single common
# phrase from producing a candidate pair.
SKETCH_HITS = 3


@dataclass(frozen=True)
class ContainmentSettings:
    """Search settings. A match must contain at least ``threshold`` of an item's distinct shingles."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def needed(self, num_shingles: Column) -> Column:
        """Return the minimum shared shingles for a match, allowing for floating-point error."""
        return ceil(num_shingles * self.threshold - 1e-9)


def _explode_shingles(texts: DataFrame, key: str, shingle_size: int) -> DataFrame:
    """Return a row per shingle: ``key``, ``positions`` (total per text), ``shingle`` and ``hash``."""
    tokenized = texts.select(
        key, regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    num_positions = size("words") - shingle_size + 1
    starts = when(num_positions > 0, sequence(lit(0), num_positions - 1))
    word_cols = [col("words")[col("start") + i] for i in range(shingle_size)]
    return tokenized.select(key, "words", explode(starts).alias("start")).select(
        key,
        num_positions.alias("positions"),
        concat_ws(" ", *word_cols).alias("shingle"),
        xxhash64(*word_cols).alias("hash"),
    )


def _build_item_shingles(
    benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return each item's distinct shingles with their ``rank`` by hash and the per-item count."""
    items = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", null_to_empty("text").alias("text")
    )
    keyed_items = items.withColumn(
        "item", struct("item_id", xxhash64("text").alias("wording"))
    )
    item_window = Window.partitionBy("item")
    return (
        _explode_shingles(keyed_items, "item", settings.shingle_words)
        .select("item", "shingle", "hash")
        .distinct()
        .withColumn("rank", row_number().over(item_window.orderBy("hash")))
        .withColumn("item_shingles", count("*").over(item_window))
    )


def _build_item_sketches(
    shingles: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return a row per item and sketch hash, with the minimum document length and hit count."""
    num_shingles = col("item_shingles")
    bucket_min = F.pow(2, length(F.bin(num_shingles)) - 1).cast("long")
    bucket_max = 2 * bucket_min - 1
    sketch_size = least(
        num_shingles, bucket_max - settings.needed(bucket_max) + SKETCH_HITS
    )
    return shingles.filter(col("rank") <= sketch_size).select(
        "hash",
        "item",
        settings.needed(bucket_min).alias("least_positions"),
        (sketch_size - (num_shingles - settings.needed(num_shingles))).alias(
            "least_hits"
        ),
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    max_hash = sketches.agg(F.max("hash")).first()[0]
    probes = _explode_shingles(docs, "doc_id", settings.shingle_words).filter(
        col("hash") <= max_hash
    )
    return (
        lookup_join(probes.drop("shingle"), sketches, ["hash"], "inner")
        .filter("positions >= least_positions")
        .groupBy("doc_id", "item", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter("hits >= least_hits")
        .select("doc_id", "item")
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their
    ratio, ``containment``. Words are lowercased runs of letters and digits. Rows with a null ID,
    null text or text shorter than one shingle never match. Rows with the same ``doc_id`` are
    treated as one document, and duplicate items count once. Empty input produces no matches.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    item_shingles = materialize(_build_item_shingles(benchmark, settings))
    candidate_pairs = materialize(
        _find_candidate_pairs(
            texts, _build_item_sketches(item_shingles, settings), settings
        )
    )

    candidate_docs = semi_join(texts, candidate_pairs, "doc_id")
    doc_shingles = _explode_shingles(
        candidate_docs, "doc_id", settings.shingle_words
    ).select("doc_id", "shingle")
    return (
        lookup_join(
            doc_shingles,
            item_shingles.select("shingle", "item", "item_shingles"),
            ["shingle"],
            "inner",
        )
        .groupBy("doc_id", "item", "item_shingles")
        .agg(count_distinct("shingle").alias("shared_shingles"))
        .filter(col("shared_shingles") >= settings.needed(col("item_shingles")))
        .join(candidate_pairs, ["doc_id", "item"], "left_semi")
        .select("doc_id", "item.item_id", "shared_shingles", "item_shingles")
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_items`, preserving all columns."""
    return anti_join(docs, find_benchmark_items(docs, benchmark, settings), "doc_id")
