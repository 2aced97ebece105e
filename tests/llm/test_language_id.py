"""Tests for language identification on sample data and synthetic languages."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    generate_prose,
    read_documents,
    create_documents_df,
    write_corpus,
)
from tests.support import collect_sorted_rows, to_pandas
from tillwatch.llm import queries
from tillwatch.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from tillwatch.sources.literals import create_literal_df


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_holdout_accuracy_is_high_and_false_rejection_rate_is_low(spark, sample_dir):
    df = to_pandas(queries.language_id(spark, sample_dir)).merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert df["held_out"].equals(df["doc_id"].map(is_held_out))
    assert df.query("held_out").eval("lang == lang_pred").mean() > 0.97
    assert (
        df.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
        .query("quality == 1")["rejected"]
        .mean()
        < 0.01
    )


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    rows = collect_sorted_rows(
        queries.language_id(spark, corpus), "doc_id", "lang_pred", "score"
    )
    docs = read_documents(corpus)
    expected = Counter(
        (doc.doc_id, not any(map(str.isalpha, doc.text or ""))) for doc in docs
    )
    assert (
        Counter((doc_id, language == "und") for doc_id, language, _ in rows) == expected
    )
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_holdout_labels_and_sources_do_not_leak_into_predictions(
    spark, odd_corpus, tmp_path
):
    docs = [doc._replace(source="other") for doc in read_documents(odd_corpus)]
    docs = [
        doc._replace(lang="leak") if is_held_out(doc.doc_id) else doc for doc in docs
    ]
    relabelled_dir = write_corpus(tmp_path, docs, [])
    assert collect_sorted_rows(
        queries.language_id(spark, relabelled_dir)
    ) == collect_sorted_rows(queries.language_id(spark, odd_corpus))


def test_fits_one_centroid_per_script_and_rejects_unknown_languages(spark):
    rng = random.Random(9)
    labels = {"north": "both", "east": "both", "south": "south"}
    rows = [
        (generate_prose(rng, rng.randint(20, 200), language), label)
        for language, label in labels.items()
        for _ in range(60)
    ]
    model = fit_language_model(
        create_literal_df(spark, rows, "text string, lang string"),
        centroids_per_language=2,
    )
    assert model.languages == ("both", "both", "south", "south")
    assert np.dot(*model.centroids.T[:2]) < 0.2

    texts = [
        generate_prose(rng, n_words, language)
        for language in (*labels, "west")
        for n_words in (6, 300)
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, [*texts, "日本語の文"]), model),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert [language for _, language, _ in predictions[:6]] == ["both"] * 4 + [
        "south"
    ] * 2
    assert [rejected for _, _, rejected in predictions] == [False] * 6 + [True] * 3


def test_predicts_undetermined_without_usable_labels_and_raises_on_too_many(spark):
    model = fit_language_model(
        create_literal_df(
            spark, [("words", None), ("123", "digits")], "text string, lang string"
        )
    )
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["words"]), model),
        "lang_pred",
        "rejected",
    ) == [("und", True)]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'words' AS text", "id AS lang")
        )


def test_fits_language_with_only_duplicate_rows(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "'the same words' AS text", "'echo' AS lang"
    )
    assert fit_language_model(duplicates_df, texts_per_language=3).languages == (
        "echo",
    )


def test_duplicates_do_not_reduce_idf_below_one(spark):
    duplicates_df = spark.range(500).selectExpr(
        "IF(id = 0, 'the other text', 'the same text') AS text", "'en' AS lang"
    )
    assert fit_language_model(duplicates_df).idf.min() == 1
