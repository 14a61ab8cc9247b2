import random

import numpy as np
import pytest

from jobmart.llm import queries, toxicity
from jobmart.llm.corpus import read_corpus_table
from jobmart.llm.lasso import fit_lasso, sigmoid
from jobmart.llm.toxicity import drop_toxic, score_toxicity, train_classifier_chain
from tests.helpers import collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    document,
    make_documents,
    edge_case_rows,
    generate_text,
)

CATEGORIES = ["insult", "threat", "toxic"]

# Synthetic test data: nonsense words stand in for toxic terms.
INSULTS = ["Zorgle!", "zorgles", "blarp"]
THREATS = ["skrunch", "(vexxit)"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_terms = [rng.choice(INSULTS)] * is_insult + [
            rng.choice(THREATS)
        ] * is_threat
        rows.append(
            document(doc_id, " ".join([generate_text(doc_id, 40), *toxic_terms]))
        )
        labels.append(
            (
                doc_id,
                is_insult,
                None if doc_id % 9 == 0 else is_threat,
                is_insult or is_threat,
            )
        )
    schema = "doc_id long, insult boolean, threat boolean, toxic boolean"
    return make_corpus_df(spark, rows), spark.createDataFrame(labels, schema)


@pytest.fixture(scope="module")
def chain(labelled):
    docs, labels = labelled
    return train_classifier_chain(docs, labels.filter("doc_id < 600"), CATEGORIES)


def test_predicts_all_categories_correctly_on_held_out_documents(labelled, chain):
    docs, labels = labelled
    scores = {row["doc_id"]: row for row in collect_rows(score_toxicity(docs, chain))}
    for expected in collect_rows(labels.filter("doc_id >= 600")):
        assert all(
            expected[name] in (None, scores[expected["doc_id"]][name])
            for name in CATEGORIES
        )


def test_last_classifier_uses_upstream_probabilities(chain):
    assert (chain[-1].model.weights[1:3] > 2).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(
    labelled, monkeypatch
):
    fits = []

    def record_fit(presence, inputs, labels, train_mask, penalty):
        model = fit_lasso(presence, inputs, labels, train_mask, penalty)
        fits.append((inputs, train_mask, sigmoid(model.log_odds(presence, inputs))))
        return model

    monkeypatch.setattr(toxicity, "fit_lasso", record_fit)
    train_classifier_chain(
        *labelled, ["insult", "toxic"], max_training_rows=300, folds=3
    )
    final_inputs = fits[-1][0]
    assert final_inputs.shape == (300, 1)
    assert (sum(~train_mask for _, train_mask, _ in fits[:3]) == 1).all()
    for _, train_mask, probabilities in fits[:3]:
        np.testing.assert_allclose(
            final_inputs[~train_mask, 0], probabilities[~train_mask]
        )


@pytest.mark.parametrize("abuse", ["grub grub", "grubby Grubs!"])
def test_distinguishes_repeated_term_from_single_occurrence(spark, abuse):
    # Synthetic test data: most non-toxic texts contain the toxic term once.
    suffixes = [abuse, "grub", "", "grubby", "", "Grubs!"]
    rows = [
        document(n, f"{generate_text(n, 40)} {suffixes[n % 6]}") for n in range(600)
    ]
    docs = make_corpus_df(spark, rows)
    labels = docs.filter("doc_id < 360").selectExpr("doc_id", "doc_id % 6 = 0 AS toxic")
    flagged_df = score_toxicity(
        docs, train_classifier_chain(docs, labels, ["toxic"])
    ).filter("toxic")
    assert {row["doc_id"] for row in collect_rows(flagged_df)} == set(range(0, 600, 6))


def test_held_out_accuracy_and_recall_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trained_chain = train_classifier_chain(
        docs, labels.filter("doc_id % 4 <> 0"), ["toxic"]
    )
    held_out_labels = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    rows = collect_rows(
        score_toxicity(docs, trained_chain).join(held_out_labels, "doc_id")
    )
    assert np.mean([row["toxic"] == row["truth"] for row in rows]) >= 0.94
    assert np.mean([row["toxic"] for row in rows if row["truth"]]) >= 0.6


def test_drops_long_text_with_toxic_suffix_and_preserves_edge_case_rows(spark, chain):
    docs = make_corpus_df(
        spark,
        edge_case_rows()
        + make_documents([generate_text("padding", 30_000) + " BLARP"], 900),
    )
    filtered_df = drop_toxic(docs, chain, ["toxic"])
    assert collect_rows(filtered_df) == collect_rows(docs)[:-1]


def test_scores_every_row_even_without_usable_labels(spark, corpus_dir, documents):
    rows = collect_rows(queries.toxicity_scores(spark, corpus_dir))
    assert [row["doc_id"] for row in rows] == [row["doc_id"] for row in documents]
    assert all(
        0 <= row["toxic_score"] <= 1 and row["kept"] != row["toxic"] for row in rows
    )
    assert sum(row["toxic"] for row in rows) <= 0.15 * len(rows)
