"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints within Hamming distance ``d`` differ by at most one bit in at least one of
``d // 2 + 1`` segments. Each fingerprint is therefore indexed under 64 signatures, each a segment
with one wildcard bit (Zhang et al. 2013), and fingerprints that share a signature are compared
exactly, so there are no false negatives. Fingerprints are deduplicated before the search, skewed
signatures are split into tiles, and tasks emit only spanning edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabmill.functions.columns import collection_literal
from tabmill.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from tabmill.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    apply_text_udf,
    materialize,
)
from tabmill.operators.joins import lookup_join, semi_join, anti_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_STEP = 60_000


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. ``tile_size`` only limits the fingerprints compared at once."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) of a text as a signed long.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_STEP):
        shifted = (
            words[start + i : start + i + SHINGLES_PER_STEP] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _segment_bit_ranges(max_distance: int) -> list[range]:
    """Return the bit positions of each fingerprint segment."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]


def _build_bitmask(positions: range, exclude: int | None = None) -> int:
    mask = sum(1 << position for position in positions if position != exclude)
    return int.from_bytes(mask.to_bytes(8), signed=True)


def _group_by_signature(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Group fingerprints by signature into bounded ``members`` arrays, in place of a self-join.

    A skewed signature is hash-partitioned into tiles, and each pair of tiles forms a group.
    """
    segments = [
        {
            "mask": _build_bitmask(bits),
            "variants": [
                {"wildcard": b, "kept": _build_bitmask(bits, b)} for b in bits
            ],
        }
        for bits in _segment_bit_ranges(settings.max_distance)
    ]
    layout = collection_literal(
        segments,
        "array<struct<mask:long, variants:array<struct<wildcard:int, kept:long>>>>",
    )
    segment_values = distinct_fingerprints.select(
        "fingerprint", posexplode(layout["mask"]).alias("segment", "mask")
    )
    segment_values = segment_values.withColumn(
        "bits", col("fingerprint").bitwiseAND(col("mask"))
    )
    signature_cols = ["wildcard", "variant"]

    def explode_signatures(df: DataFrame, passthrough_col: str) -> DataFrame:
        variants = df.select(
            passthrough_col, "bits", inline(layout[col("segment")]["variants"])
        )
        return variants.selectExpr(
            passthrough_col, "wildcard", "bits & kept AS variant"
        )

    # A signature matches two segment values, so its size is at most twice the larger count.
    skewed_segments = (
        segment_values.groupBy("segment", "bits")
        .count()
        .filter(col("count") > settings.tile_size)
    )
    tile_counts = (
        explode_signatures(skewed_segments, "count")
        .groupBy(*signature_cols)
        .agg(ceil(2 * F.max("count") / settings.tile_size).alias("tiles"))
    )
    indexed = lookup_join(
        explode_signatures(segment_values, "fingerprint"), tile_counts, signature_cols
    )
    num_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    paired_tile = (tile + col("step")) % num_tiles
    return (
        indexed.withColumn(
            "step", explode(sequence(lit(1), greatest(num_tiles - 1, lit(1))))
        )
        .withColumn(
            "tile_pair",
            least(tile, paired_tile) * num_tiles + greatest(tile, paired_tile),
        )
        .select(*signature_cols, "tile_pair", "fingerprint")
        .repartition(*signature_cols, "tile_pair")
        .groupBy(*signature_cols, "tile_pair")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _find_close_pairs(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each group's fingerprint pairs within Hamming distance ``max_distance``.

    Each pass compares every member with the one ``offset`` positions later, across all groups.
    """
    for batch in batches:
        members = pc.list_flatten(batch["members"]).to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        group_end = np.repeat(np.cumsum(sizes), sizes)
        left_idx = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left_idx = left_idx[left_idx + offset < group_end[left_idx]]
            diff_bits = (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
            match_idx = left_idx[np.bitwise_count(diff_bits) <= max_distance]
            yield np.stack([members[match_idx], members[match_idx + offset]])


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null
    ID can connect other rows but never supplies the component ID, which is null only if all IDs in
    the component are null. Empty input returns an empty result.
    """
    fingerprint_fn = partial(fingerprint, shingle_words=settings.shingle_words)
    fingerprints = select_id_and_text(docs).select(
        "doc_id",
        apply_text_udf(fingerprint_fn, pa.int64(), "text").alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "copies")

    edges = map_batches(
        _group_by_signature(distinct_fingerprints, settings),
        lambda batches: spanning_edges(
            _find_close_pairs(batches, settings.max_distance)
        ),
        EDGE_SCHEMA,
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    membership = components.union(components.select("root", "root").distinct())
    duplicate_groups = materialize(
        distinct_fingerprints.join(membership, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select(
            "fingerprint", "least_id", coalesce("root", "fingerprint").alias("root")
        ),
        "groups",
    )
    component_ids = duplicate_groups.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = lookup_join(duplicate_groups, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def fingerprint_to_hex(bits: str | Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(bits), FINGERPRINT_BITS // 4, "0"))


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    Rows that share an ID are treated as one document, keeping the row whose text sorts first.
    Rows with a null ID cannot be distinguished and are all kept.
    """
    dedup_status = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("rows"))
    )
    affected_ids = materialize(
        dedup_status.filter("NOT stays OR stays AND rows > 1"), "duplicates"
    )
    unaffected_docs = anti_join(docs, affected_ids, "doc_id")
    repeated_ids = affected_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unaffected_docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_docs = semi_join(docs, repeated_ids, "doc_id").select(
        struct("*"), row_number
    )
    return unaffected_docs.union(
        ranked_docs.toDF("row", "place").filter("place = 1").select("row.*")
    )
