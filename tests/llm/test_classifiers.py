import numpy as np
import pytest

from tabmill.llm import jobs
from tabmill.llm.linear import SampleLimits, sample_labelled_texts, minimize
from tabmill.llm.quality import (
    BIAS_FEATURE,
    QualitySettings,
    fit_linear_svm,
    fit_quality,
    log_count_ratios,
)
from tabmill.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicitySettings,
    generate_counterfactuals,
    fit_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.tables import read_pandas, collect_sorted_rows, sample_dir

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_counterfactuals_only_swap_identity_terms_within_category():
    counterfactuals = generate_counterfactuals(
        "A Muslim woman, a muslim manager.", IDENTITY_TERMS, 20
    )
    religions = {text.split()[1] for text in counterfactuals}
    assert len(religions) > 1 and religions <= set(IDENTITY_TERMS[0]) - {"muslim"}
    assert all(
        text.endswith(f"a {text.split()[1]} manager.") for text in counterfactuals
    )
    assert generate_counterfactuals("no group here", IDENTITY_TERMS, 3) == []


def test_pairing_removes_false_positives_on_neutral_mentions(documents, table):
    # Deliberately biased synthetic corpus: one identity term only appears next to an insult.
    insults = ["idiot", "moron", "loser", "fool", "jerk", "oaf"]
    rows = [(i, f"{generate_text(i, 12)} gay {insults[i % 6]}") for i in range(60)]
    rows += [(i, f"{generate_text(i, 12)} straight") for i in range(60, 200)]
    labels = table(LABEL_SCHEMA, [(i, 1, int(i < 60)) for i in range(200)])
    baseline_model = fit_toxicity(
        documents(rows), labels, settings=ToxicitySettings(pairing=0)
    )
    paired_model = fit_toxicity(documents(rows), labels)
    mention = b"my gay neighbour"
    counterfactual = b"my straight neighbour"
    assert (
        baseline_model.probability(mention) > 0.7
        and paired_model.probability(mention) < 0.05
    )
    assert paired_model.probability(mention) == pytest.approx(
        paired_model.probability(counterfactual), abs=0.01
    )
    assert paired_model.probability(b"my neighbour is an idiot") > 0.9


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((60, 6)) < 0.4
    labels = (features[:, 0] + rng.normal(0, 0.4, 60) > 0.5).astype(int)
    rows = list(map(np.flatnonzero, features))
    ratios = log_count_ratios(rows, labels, 6, 1.0)
    features_by_class = [features[labels == value] for value in (1, 0)]
    positive_freqs, negative_freqs = (
        (1 + subset.sum(axis=0)) / (2 + len(subset)) for subset in features_by_class
    )
    np.testing.assert_allclose(ratios, np.log(positive_freqs / negative_freqs))

    settings = QualitySettings(cost=0.3, epochs=5000, tolerance=1e-7)
    weights, bias = fit_linear_svm(rows, labels, ratios, settings)
    scaled = np.column_stack([features * ratios, np.full(60, BIAS_FEATURE)])

    def objective(w):
        return (
            w @ w / 2 + 0.3 * np.maximum(1 - (2 * labels - 1) * (scaled @ w), 0).sum()
        )

    solution = np.append(weights / ratios, bias / BIAS_FEATURE)
    perturbed_losses = [
        objective(solution + step) for step in rng.normal(0, 0.003, (2000, 7))
    ]
    assert objective(solution) <= min(perturbed_losses) + 1e-5


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.array([1, 30, 1000])
    solution = minimize(lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), 3)
    np.testing.assert_allclose(solution, 2, atol=1e-3)


def test_sample_is_bounded_and_deduplicated(documents, table):
    rows = [(i, generate_text(i if i < 40 else "copy")) for i in range(100)]
    labels = table(
        LABEL_SCHEMA,
        [(i, int(i > 3), None) for i in range(120)] + [(None, 1, 1), (5, 7, 7)],
    )
    sample = sample_labelled_texts(
        documents(rows), labels, "quality", SampleLimits(documents=20)
    )
    assert (sample.seen, sample.taken, sample.rows.count()) == ((4, 37), (4, 10), 14)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scoring_handles_edge_case_rows_and_empty_tables(documents, table, fit):
    rows = [(i, generate_text(i) + " ### idiot" * (i % 2)) for i in range(40)]
    labels = [(i, 1 - i % 2, i % 2) for i in [*range(40), 1001, 1007]] + [
        (1002, None, None)
    ]
    docs = documents(rows + EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        docs.select("doc_id", fit(docs, table(LABEL_SCHEMA, labels)).score())
    )
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[1001] == dict(scores)[1002]
        and abs(dict(scores)[0] - dict(scores)[1]) > 0.5
    )

    untrained_model = fit(documents([]), table(LABEL_SCHEMA, []))
    assert untrained_model.probability(b"anything") == 0.5
    assert documents([]).select(untrained_model.score()).collect() == []


@pytest.mark.parametrize(
    "job, label, accuracy",
    [(jobs.toxicity_scores, "toxic", 0.95), (jobs.quality_scores, "quality", 0.98)],
)
def test_held_out_accuracy_without_label_leakage(spark, tmp_path, job, label, accuracy):
    data_dir = sample_dir("sf0.01")
    scores = job(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    labels = read_pandas(data_dir, "labels").join(scores, "doc_id")
    held_out = labels[labels["held_out"]]
    assert (held_out["predicted"] == held_out[label]).mean() > accuracy

    labels.loc[labels["held_out"], label] = 1 - held_out[label]
    labels[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")
    read_pandas(data_dir, "documents")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    assert (
        job(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        .equals(scores)
    )
