"""Tests for the weak-label model and the quality classifier trained on its labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import generate_prose, read_documents, create_documents_df
from tests.support import collect_sorted_rows, to_pandas
from tillwatch.llm import queries
from tillwatch.llm.corpus import read_table
from tillwatch.llm.quality_classifier import fit_quality_model, score_quality
from tillwatch.llm.weak_labels import ABSTAIN, GOOD, fit_label_model


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = (rng.random((30_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, 1 - true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior[GOOD] == pytest.approx(0.7, abs=0.02)


def test_classifier_matches_true_labels_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    model = fit_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"))
    scored_pdf = to_pandas(score_quality(docs_df, model)).merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert scored_pdf.query("quality == 1")["kept"].mean() > 0.98
    assert scored_pdf.query("quality == 0")["kept"].mean() < 0.1


def test_model_is_independent_of_partitioning_and_keeps_clean_documents(spark):
    rng = random.Random(4)
    docs_df = create_documents_df(
        spark, [generate_prose(rng, rng.randint(20, 200)) for _ in range(150)]
    )
    model, repartitioned_model = (
        fit_quality_model(df, training_texts=40)
        for df in (docs_df, docs_df.repartition(3))
    )
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)
    assert collect_sorted_rows(
        score_quality(docs_df, model).select("kept").distinct()
    ) == [(True,)]


def test_scores_every_row_and_texts_without_words_score_zero(spark, corpus):
    rows = collect_sorted_rows(queries.quality_classifier(spark, corpus))
    docs = read_documents(corpus)
    assert Counter(doc_id for doc_id, _, _ in rows) == Counter(
        doc.doc_id for doc in docs
    )
    assert all(
        0 <= score <= 1 and is_kept == (score >= 0.5) for _, score, is_kept in rows
    )
    assert all(
        (doc.doc_id, 0, False) in rows for doc in docs if not split_words(doc.text)
    )
