import math
from importlib import resources

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabmill.llm import jobs
from tabmill.llm.context_mixing import MixingModel, iter_byte_ngrams
from tabmill.llm.language_model import fit_language_model
from tabmill.llm.unigrams import to_token_lines
from tests.llm.corpora import EDGE_CASE_ROWS, to_binary_array, generate_text
from tests.tables import assert_same_table, collect_sorted_rows, run_sql

ROWS = [(i, f"{generate_text(i)} Red Fox ran off") for i in range(200)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def docs(documents):
    return documents(ROWS).withColumn("held_out", jobs.held_out(jobs.LANGUAGE_FOLD))


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter("NOT held_out"), common_tokens=100)


def compute_line_bits(model, *texts):
    return model.line_bits(to_token_lines(to_binary_array(texts)))


def test_baseline_matches_equivalent_sql(docs, model, tmp_path):
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    sql = (resources.files("tabmill.llm") / "add_one_scores.sql").read_text()
    unique_id_filter = "doc_id IS DISTINCT FROM 1007"
    expected = run_sql(
        f"SELECT * EXCLUDE held_out FROM (\n{sql}) WHERE {unique_id_filter}",
        str(tmp_path),
    )
    scores = model.score(docs)
    assert_same_table(
        scores.filter(unique_id_filter).select(expected.column_names).toArrow(),
        expected,
    )

    score_rows = collect_sorted_rows(scores.select("doc_id", "score"))
    assert len(score_rows) == len(ROWS) and score_rows[-1] == score_rows[-2]
    for doc_id, text in ROWS[195:]:
        (expected_bits,) = compute_line_bits(model.mixing, text or "")
        assert dict(score_rows)[doc_id] == pytest.approx(-expected_bits * math.log10(2))


def test_ngrams_do_not_cross_document_boundaries():
    ((packed_ngrams, _),) = iter_byte_ngrams([b"abcde", b"\n", b"x"])
    ngrams = [int(ngram).to_bytes(5) for ngram in packed_ngrams]
    assert ngrams[::2] == [b"\n\n\n\na", b"\n\nabc", b"abcde", b"\n\n\n\nx"]


@pytest.mark.parametrize("context", [b" ran", b"\n\n\n\n", b"\xff\x00zq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.mixing.gram_bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_learned_weights_outperform_uniform_weights_on_unseen_text(model):
    unseen_text = generate_text("unseen", 3000)
    untrained_model = MixingModel.untrained()
    uniform_model = MixingModel(
        model.mixing.states, untrained_model.weights, untrained_model.refinement
    )
    assert (
        compute_line_bits(model.mixing, unseen_text)
        < compute_line_bits(uniform_model, unseen_text) - 200
    )
    # Each word has 1.58 bits of entropy for its length plus 3.91 per syllable, and averages 5 bytes.
    assert 1.85 < compute_line_bits(model.mixing, unseen_text) / len(unseen_text) < 1.95


def test_scores_are_independent_of_batch_size(model, monkeypatch):
    texts = [generate_text(1), "", generate_text(2, 3), "x"]
    expected_bits = compute_line_bits(model.mixing, *texts)
    monkeypatch.setattr("tabmill.llm.context_mixing.GRAMS_HELD_AT_ONCE", 3)
    np.testing.assert_allclose(
        compute_line_bits(model.mixing, *texts), expected_bits, rtol=1e-6
    )


def test_word_order_matters(model):
    fluent_bits, shuffled_bits = compute_line_bits(
        model.mixing, "red fox ran off", "off ran red fox"
    )
    assert fluent_bits < shuffled_bits - 10


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(documents):
    untrained_model = fit_language_model(documents([]))
    (row,) = untrained_model.score(documents([(1, "two words")])).collect()
    assert row[1:5] == (3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)
    assert untrained_model.score(documents([])).isEmpty()
