"""Tests for benchmark contamination detection. The questions and answers are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from tests.llm import brute_force
from tests.llm.corpora import read_documents, create_documents_df
from tests.support import assert_matches_sql, collect_sorted_rows
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.corpus import read_table
from tillwatch.llm.decontamination import find_contamination
from tillwatch.sources.literals import create_literal_df


def test_result_matches_brute_force(spark, corpus):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = brute_force.find_benchmark_hits(read_documents(corpus), items)
    assert Counter(
        collect_sorted_rows(queries.decontamination(spark, corpus))
    ) == Counter(expected)


def test_result_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.decontamination(spark, tiny_dir),
        queries_sql.BENCHMARK_HITS_SQL,
        tiny_dir,
    )


def test_matches_every_full_ngram_and_ignores_shorter_overlaps(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(["x", *words[start : start + width]])
        for width in (9, 10)
        for start in range(24 - width)
    ]
    benchmark = create_literal_df(
        spark, [(1, " ".join(words))], "item_id bigint, text string"
    )
    hits = collect_sorted_rows(
        find_contamination(create_documents_df(spark, texts), benchmark),
        "doc_id",
        "n_hit",
    )
    assert [n_hit for _, n_hit in hits] == [0] * 15 + [10] * 14


def test_question_and_answer_spans_use_original_text_offsets(spark):
    item = ("q1", "Où est la gare?", "To the left")
    benchmark = create_literal_df(
        spark, [item], "item_id string, ask string, say string"
    )
    text = "日本 🙂 -- Où  EST\nla, gare!! It is... to THE left."
    (row,) = find_contamination(
        create_documents_df(spark, [text]), benchmark, fields=["ask", "say"]
    ).collect()
    assert [text[span["start"] : span["end"]] for span in row["hit_spans"]] == [
        "Où  EST\nla, gare",
        "to THE left",
    ]
    assert row["item_ids"] == ["q1"]


def test_batched_benchmark_scan_matches_single_scan(spark, odd_corpus):
    docs, benchmark = (
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    unbatched_df, batched_df = (
        find_contamination(docs, benchmark, item_bytes_per_scan=size)
        for size in (10_000, 70)
    )
    assert Counter(map(repr, batched_df.collect())) == Counter(
        map(repr, unbatched_df.collect())
    )
