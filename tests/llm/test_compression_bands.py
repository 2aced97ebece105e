"""Tests for the quality filters. The low-quality text is synthetic."""

from __future__ import annotations

import base64
import random
from collections import Counter

import pandas as pd

from tests.llm import brute_force
from tests.llm.corpora import generate_prose, read_documents, create_documents_df
from tests.support import collect_sorted_rows, to_pandas
from tillwatch.llm import queries
from tillwatch.llm.compression_bands import (
    QualityThresholds,
    apply_compression_bands,
    fit_quality_thresholds,
)


def test_word_statistics_match_brute_force(spark, corpus):
    rows = collect_sorted_rows(queries.quality_rules(spark, corpus))
    assert Counter(row[:7] for row in rows) == Counter(
        map(brute_force.word_statistics, read_documents(corpus))
    )
    assert not any(
        base_failed and kept for base_failed, kept in (row[6:8] for row in rows)
    )


def test_assigns_expected_reject_reasons(spark):
    rng = random.Random(3)
    noise = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(150))
    padding = " ".join(f"{'=' * 60}{i}" for i in range(100))
    filler_words = [f"{word}x" for word in generate_prose(rng, 50).split()]
    repeated_text = generate_prose(rng, 25)
    reasons = {
        generate_prose(rng, 49): "too_short",
        generate_prose(rng, 50): None,
        generate_prose(rng, 20_000): None,
        " ".join([repeated_text, *filler_words, repeated_text]): None,
        " ".join([repeated_text, *filler_words[1:], repeated_text]): "repeated_words",
        padding: "repetitive",
        noise: "incompressible",
        f"{generate_prose(rng, 1500)} {padding}": "repetitive_chunks",
        f"{generate_prose(rng, 1500)} {noise}": "incompressible_chunks",
    }
    actual = collect_sorted_rows(
        apply_compression_bands(create_documents_df(spark, reasons)),
        "doc_id",
        "reject_reason",
        "kept",
    )
    assert actual == [
        (doc_id, reason, reason is None)
        for doc_id, reason in enumerate(reasons.values())
    ]


def test_compression_bands_keep_good_documents_and_reject_bad_ones_missed_by_word_rules(
    spark, sample_dir
):
    df = to_pandas(queries.quality_rules(spark, sample_dir)).merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert df.query("quality == 1 and not base_failed")["kept"].mean() > 0.99
    assert df.query("quality == 0 and not base_failed")["kept"].mean() < 0.6


def test_fitted_thresholds_reject_borderline_text_despite_duplicates_and_noise(spark):
    rng = random.Random(5)
    clean_texts = [
        generate_prose(rng, round(100 * 8 ** rng.random())) for _ in range(900)
    ]
    padded = " ".join(f"{word}------" for word in generate_prose(rng, 150).split())
    noise = [
        base64.b64encode(rng.randbytes(len(text) * 3 // 4)).decode()
        for text in clean_texts
    ]
    random_hex = " ".join(rng.randbytes(3).hex() for _ in range(300))
    spam_texts = (
        [padded] * 2000
        + [f"{text} {i}" for text in (padded, random_hex) for i in range(1000)]
        + noise
    )
    eval_df = create_documents_df(spark, [padded, *clean_texts])
    assert collect_sorted_rows(apply_compression_bands(eval_df).where("NOT kept")) == []
    for texts in (clean_texts, [*clean_texts, *spam_texts, None, ""]):
        result_df = apply_compression_bands(
            eval_df, fit_quality_thresholds(create_documents_df(spark, texts))
        )
        rejected = collect_sorted_rows(
            result_df.where("NOT kept"), "doc_id", "reject_reason"
        )
        assert rejected[0] == (0, "repetitive")
        assert len(rejected) < 5


def test_fit_leaves_thresholds_unchanged_with_too_few_distinct_texts(spark):
    for texts in ([], [None, ""] * 50, [generate_prose(random.Random(1), 200)] * 50):
        assert fit_quality_thresholds(
            create_documents_df(spark, texts), QualityThresholds(min_words=7)
        ) == QualityThresholds(min_words=7)
