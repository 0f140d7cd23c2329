"""Score documents by their likelihood under a language model trained on the corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabmill.llm.context_mixing import MixingModel, fit_mixing_model
from tabmill.llm.corpus import (
    Batches,
    split_batches_by_text_size,
    select_id_and_text,
    map_batches,
    to_utf8_bytes,
)
from tabmill.llm.unigrams import (
    MAX_COMMON_TOKENS,
    LOOKUP_RESULT_SCHEMA,
    UnigramCounts,
    count_unigrams,
    look_up_common_tokens,
    to_token_lines,
)


def _score_batches(mixing: MixingModel, common: pa.Table, batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches):
        lines = to_token_lines(batch["text"])
        metrics = {"bits": mixing.line_bits(lines), "n_bytes": list(map(len, lines))}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]} | metrics | look_up_common_tokens(common, lines)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A context-mixing model and unigram counts fitted on the same corpus.

    Both tokenize text into words, lowercase ASCII letters and append an end token.
    """

    mixing: MixingModel
    unigrams: UnigramCounts

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score the full text of each input row, including duplicates and rows with a null id.

        ``score`` is the mixing model's log10 probability and ``bits_per_byte`` its cross-entropy.
        ``base_score`` is the unigram log10 probability with add-one smoothing; ``n_known`` of the
        ``n_tokens`` are in its vocabulary. Null or empty text is scored as just the end token.
        """
        texts_df = select_id_and_text(docs_df).withColumn("text", to_utf8_bytes("text"))
        scored_df = map_batches(
            texts_df,
            partial(_score_batches, self.mixing, self.unigrams.common),
            f"doc_id long, bits double, n_bytes long, {LOOKUP_RESULT_SCHEMA}",
        )
        return self.unigrams.complete(scored_df).select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self.unigrams.total).cast("long").alias("train_tokens"),
            "base_score",
            (col("bits") * -math.log10(2)).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def fit_language_model(
    docs_df: DataFrame, common_tokens: int = MAX_COMMON_TOKENS
) -> LanguageModel:
    """Fit both models on the full ``text`` of every row. Empty input produces untrained models.

    ``common_tokens`` caps the number of unigram counts held per task and does not affect results.
    """
    texts_df = docs_df.select(to_utf8_bytes("text").alias("text"))
    return LanguageModel(
        fit_mixing_model(texts_df), count_unigrams(texts_df, common_tokens)
    )
