"""Extracts the main text of web pages by removing boilerplate repeated across their host.

A host's pages are concatenated into one stream of word and block tokens. Suffixes that start with
the same n-gram (a "run") are adjacent in its suffix array, which gives the number of distinct pages
containing each n-gram. Blocks covered by repeated n-grams are removed as boilerplate.

The repetition threshold depends on the markup. An article may be duplicated or quote a stock
phrase, so its text is removed only if it occurs on most of the host's pages. Blocks marked up as
menus, comments and the like are removed even if unique, as they always are on a single-page host.

Large hosts are partitioned into slices of bounded size. This does not change the result: an n-gram
on a given fraction of a host's pages reaches that fraction in at least one slice. The suffix arrays
generate candidates, then every slice counts all of its host's candidates (Savasere et al. 1995).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from tabmill.llm.corpus import Batches, map_batches, to_utf8_bytes
from tabmill.llm.hashing import hash_ngrams, sorted_distinct, hash_tokens
from tabmill.llm.html_blocks import BlockRole, extract_page_blocks
from tabmill.operators.joins import lookup_join

_BLOCK_TYPE = pa.struct({"tag": pa.string(), "role": pa.int8(), "text": pa.string()})
_PARSED_SCHEMA = (
    "page_id long, url string, host string, host_pages long, slices long, slice long, "
    "blocks array<struct<tag:string, role:tinyint, text:string>>"
)


@dataclass(frozen=True)
class ExtractionSettings:
    """Boilerplate detection thresholds. Slice limits bound task size without affecting the result.

    An n-gram of ``run_tokens`` tokens counts as repeated if it occurs on ``unmarked_share`` of a
    host's pages, with a minimum of two. Inside an article, ``article_share`` and ``article_pages``
    apply instead. A block is removed if repeated n-grams cover at least ``coverage`` of its tokens.
    """

    run_tokens: int = 8
    unmarked_share: float = 0.05
    article_share: float = 0.8
    article_pages: int = 5
    coverage: float = 0.8
    slice_pages: int = 256
    slice_bytes: int = 4 * 1024 * 1024


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix offsets sorted by their first ``depth`` tokens, and the ranks of those prefixes.

    Uses prefix doubling (Manber and Myers 1993). Ties stay in stream order.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        prefix_length += step
        order = np.argsort(keys)
        sorted_ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if prefix_length == depth:
            return np.sort(sorted_ranks << 32 | order) & 0xFFFFFFFF, sorted_ranks
        ranks[order] = sorted_ranks


class _TokenStream:
    """The concatenated tokens of a slice. Each block adds its tag, its words and an end marker."""

    def __init__(self, pages: pa.Table, ngram_size: int) -> None:
        block_lists = pages["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.block_pages = pc.list_parent_indices(block_lists).to_numpy()
        tags = self.blocks.field("tag")
        texts = self.blocks.field("text")
        tagged_texts = pc.binary_join_element_wise("<", tags, "> ", texts, " </>", "")
        words = pc.split_pattern(tagged_texts, " ")
        encoded = pc.dictionary_encode(words.flatten().cast(pa.binary()))
        self.tokens = encoded.indices.to_numpy()
        self.block_starts = words.offsets.to_numpy()
        self.pages = np.repeat(self.block_pages, np.diff(self.block_starts))

        hashes = hash_tokens(encoded.dictionary.to_numpy(zero_copy_only=False))
        self.runs = hash_ngrams(hashes[self.tokens], ngram_size).view(np.int64)
        self.starts_run = np.zeros(len(self.tokens), bool)
        num_ngrams = len(self.runs)
        self.starts_run[:num_ngrams] = (
            self.pages[:num_ngrams] == self.pages[ngram_size - 1 :]
        )

    def find(self, ngrams: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each match and its index in ``ngrams``."""
        ngram_indices = (
            pc.index_in(self.runs, ngrams.combine_chunks()).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero(
            (ngram_indices >= 0) & self.starts_run[: len(ngram_indices)]
        )
        return starts, ngram_indices[starts].astype(np.int64)


def _parse_html_batches(batches: Batches) -> Batches:
    for batch in batches:
        blocks = [
            extract_page_blocks(html.as_py().decode(errors="replace"))
            for html in batch["html"]
        ]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE))
        )


def _find_candidate_repeats(settings: ExtractionSettings, pages: pa.Table) -> pa.Table:
    """Use a slice's suffix array to find the n-grams that occur on enough of its distinct pages."""
    stream = _TokenStream(pages, settings.run_tokens)
    order, ranks = build_suffix_array(stream.tokens, settings.run_tokens)
    order, ranks = order[stream.starts_run[order]], ranks[stream.starts_run[order]]
    is_new_ngram = np.diff(ranks, prepend=-1) != 0
    is_new_page = is_new_ngram | (np.diff(stream.pages[order], prepend=-1) != 0)
    page_counts = np.add.reduceat(
        is_new_page, np.flatnonzero(is_new_ngram), dtype=np.int64
    )

    host_pages = pages["host_pages"][0].as_py()
    min_pages = min(_min_pages_by_role(settings, host_pages).values())
    is_frequent = page_counts * host_pages >= min_pages * len(pages)
    ngrams = stream.runs[order[is_new_ngram][is_frequent]]
    host_columns = {
        name: pa.repeat(pages[name][0], len(ngrams)) for name in ("host", "slices")
    }
    return pa.table(host_columns | {"run": ngrams})


def _count(
    settings: ExtractionSettings, pages: pa.Table, nominees: pa.Table
) -> pa.Table:
    """Count the pages in a slice that contain each of the host's candidate n-grams."""
    stream = _TokenStream(pages, settings.run_tokens)
    starts, ngram_indices = stream.find(nominees["run"])
    ngram_page_pairs = sorted_distinct(ngram_indices << 32 | stream.pages[starts])
    counts = np.bincount(ngram_page_pairs >> 32, minlength=len(nominees))
    return (
        nominees.drop_columns("slice")
        .append_column("pages", [counts])
        .filter(counts > 0)
    )


def _min_pages_by_role(
    settings: ExtractionSettings, host_pages: int
) -> dict[BlockRole, int]:
    def compute_threshold(share: float, pages: int) -> int:
        return max(int(np.ceil(share * host_pages - 1e-9)), pages)

    return {
        BlockRole.UNMARKED: compute_threshold(settings.unmarked_share, 2),
        BlockRole.ARTICLE: compute_threshold(
            settings.article_share, settings.article_pages
        ),
    }


def _remove_boilerplate(
    settings: ExtractionSettings, pages: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Remove ``FURNITURE`` blocks and blocks covered by repeated n-grams from a slice's pages."""
    stream = _TokenStream(pages, settings.run_tokens)
    starts, ngram_indices = stream.find(repeats["run"])
    page_counts = repeats["pages"].to_numpy()[ngram_indices]
    max_page_counts = np.zeros(len(stream.tokens), np.int64)
    for offset in range(settings.run_tokens):
        max_page_counts[starts + offset] = np.maximum(
            max_page_counts[starts + offset], page_counts
        )

    roles = stream.blocks.field("role").to_numpy()
    block_sizes = np.diff(stream.block_starts)
    min_pages = _min_pages_by_role(settings, pc.max(pages["host_pages"]).as_py() or 0)
    thresholds = np.where(
        roles == BlockRole.ARTICLE,
        min_pages[BlockRole.ARTICLE],
        min_pages[BlockRole.UNMARKED],
    )
    is_covered = max_page_counts >= np.repeat(thresholds, block_sizes)
    covered_counts = np.add.reduceat(
        is_covered, stream.block_starts[:-1], dtype=np.int64
    )
    keep_mask = (roles != BlockRole.FURNITURE) & (
        covered_counts < settings.coverage * block_sizes
    )
    # A page with no blocks left is a duplicate rather than a template, so keep its article.
    is_duplicate = np.bincount(stream.block_pages[keep_mask], minlength=len(pages)) == 0
    keep_mask |= is_duplicate[stream.block_pages] & (roles == BlockRole.ARTICLE)

    offsets = np.searchsorted(stream.block_pages[keep_mask], np.arange(len(pages) + 1))
    texts = pa.ListArray.from_arrays(
        offsets, stream.blocks.field("text").filter(keep_mask)
    )
    return pages.select(["page_id", "url"]).append_column(
        "text", pc.binary_join(texts, "\n")
    )


def _extract_host() -> Column:
    """Extract the host from ``url``. A page without one is treated as its own host."""
    hostname = regexp_extract(
        "url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    fallback_host = concat_ws("", lit("#"), "page_id")
    return coalesce(nullif(lower(hostname), lit("")), fallback_host)


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id, url, html``.

    The text consists of the retained blocks in page order, joined by newlines. It is empty for null
    HTML or a page without an article. Duplicate rows count as separate pages, and a page that only
    duplicates others keeps its article. Pages are never truncated, and empty input produces an
    empty result.
    """
    pages_with_host_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        _extract_host().alias("host"),
        to_utf8_bytes("html").alias("html"),
    )
    num_slices = greatest(
        count("*") / settings.slice_pages, F.sum(length("html")) / settings.slice_bytes
    )
    host_stats_df = pages_with_host_df.groupBy("host").agg(
        count("*").alias("host_pages"), ceil(num_slices).alias("slices")
    )
    sliced_df = lookup_join(pages_with_host_df, host_stats_df, ["host"]).withColumn(
        "slice", pmod(xxhash64("page_id", "url"), "slices")
    )
    # The three steps below reuse this shuffle, so the HTML is parsed only once.
    parsed_df = map_batches(sliced_df, _parse_html_batches, _PARSED_SCHEMA).repartition(
        "host", "slice"
    )

    def apply_per_slice(
        ngrams_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        replicated_df = ngrams_df.withColumn(
            "slice", expr("explode(sequence(0L, slices - 1))")
        )
        cogrouped = parsed_df.groupBy("host", "slice").cogroup(
            replicated_df.groupBy("host", "slice")
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    ngram_schema = "host string, slices long, run long"
    candidates_df = parsed_df.groupBy("host", "slice").applyInArrow(
        lambda table: _find_candidate_repeats(settings, table), ngram_schema
    )
    repeats_df = (
        apply_per_slice(
            candidates_df.distinct(),
            partial(_count, settings),
            f"{ngram_schema}, pages long",
        )
        .groupBy("host", "slices", "run")
        .agg(F.sum("pages").alias("pages"))
    )
    text_schema = "page_id long, url string, text string"
    return apply_per_slice(
        repeats_df, partial(_remove_boilerplate, settings), text_schema
    )
