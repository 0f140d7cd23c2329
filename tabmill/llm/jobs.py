"""Built-in corpus jobs. Each takes a SparkSession and the directory containing the input tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, size

from tabmill.llm.decontamination import find_benchmark_items
from tabmill.llm.hash_forest import build_forest, nearest_neighbours
from tabmill.llm.language_model import fit_language_model
from tabmill.llm.main_text import extract_main_text
from tabmill.llm.packing import pack_documents
from tabmill.llm.pii import pseudonymize_text
from tabmill.llm.quality import QualityModel, fit_quality
from tabmill.llm.simhash import fingerprint_to_hex, find_near_duplicate_groups
from tabmill.llm.toxicity import fit_toxicity
from tabmill.llm.warc import chunk_pages, parse_page_id, read_archives, write_archives
from tabmill.sources.reports import Outputs
from tabmill.sources.tables import read_table

log = logging.getLogger(__name__)

SCORE_THRESHOLD = 0.7
# Holdout folds as (modulus, remainder): held out if crc32(doc_id) % modulus == remainder.
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (7, 2)
QUERY_STRIDE = 100
TOKENIZER_FILE = "word_bpe_49k.json"
PSEUDONYM_KEY_CONF = "spark.tabmill.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "trial key, not a secret"


def held_out(fold: tuple[int, int]) -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
    modulus, remainder = fold
    return (crc32(col("doc_id").cast("string").cast("binary")) % modulus).eqNullSafe(
        remainder
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages", ["page_id", "url", "html"])


def _build_predictions(
    docs_df: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out(fold).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= SCORE_THRESHOLD).cast("int")
    )


def train_quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels_df = read_table(
        docs_df.sparkSession, data_dir, "labels", ["doc_id", "quality"]
    )
    return fit_quality(docs_df, labels_df.filter(~held_out(QUALITY_FOLD)))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training data."""
    return read_table(spark, data_dir, "benchmark", ["item_id", "text"])


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured pseudonym key, or warn and fall back to an insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return DEMO_PSEUDONYM_KEY


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = (
        tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs_df, f"{resolved_dir}/{TOKENIZER_FILE}").select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels."""
    docs_df = _read_documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs_df, labels_df.filter(~held_out(TOXICITY_FOLD)))
    return _build_predictions(docs_df, model.score(), TOXICITY_FOLD)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    queries_df = embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    neighbours_df = nearest_neighbours(build_forest(embeddings_df), queries_df, k=10)
    return neighbours_df.toDF("query_id", "rank", "vec_id", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    return find_benchmark_items(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels."""
    docs_df = _read_documents(spark, data_dir)
    return _build_predictions(
        docs_df, train_quality_model(docs_df, data_dir).score(), QUALITY_FOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the packing manifest."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    docs_df = _read_documents(spark, data_dir)
    scores_df = fit_language_model(docs_df.filter(~held_out(LANGUAGE_FOLD))).score(
        docs_df
    )
    return scores_df.select(
        "doc_id", held_out(LANGUAGE_FOLD).alias("held_out"), *scores_df.columns[1:]
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of replaced PII."""
    pseudonymized_cols = inline(
        array(pseudonymize_text("text", get_pseudonym_key(spark)))
    )
    docs_df = _read_documents(spark, data_dir).select("doc_id", pseudonymized_cols)
    return docs_df.select("doc_id", "text", size("kinds").alias("n_replaced"), "kinds")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``archives`` and read back the record metadata."""
    archive_dir = Outputs(spark, output_dir, "archived_pages").path("archives")
    manifest = write_archives(chunk_pages(_read_pages(spark, data_dir)), archive_dir)
    records_df = read_archives(manifest).filter("is_last")
    return records_df.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        (col("chunk_no") + 1).alias("chunks"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(_read_pages(spark, data_dir))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


_ALL = (
    archived_pages,
    page_texts,
    quality_scores,
    toxicity_scores,
    language_model_scores,
    near_duplicates,
    benchmark_leaks,
    pseudonymized_documents,
    packed_pieces,
    embedding_neighbours,
)
JOBS = {job.__name__: job for job in _ALL}
