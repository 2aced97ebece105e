"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import Document, read_documents
from tests.support import collect_sorted_rows
from tillwatch.llm.corpus import DOCUMENT_COLUMNS
from tillwatch.llm.token_files import read_token_files


def test_each_stage_produces_expected_output(spark, corpus, tmp_path, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, *args):
            stage_inputs.append(docs_df)
            return stage(spark, docs_df, *args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    report_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert [tuple(docs_df.columns) for docs_df in stage_inputs[1:]] == [
        DOCUMENT_COLUMNS
    ] * 4
    filtered, deduplicated, decontaminated, mixed = (
        [Document(*row) for row in collect_sorted_rows(docs_df, *Document._fields)]
        for docs_df in stage_inputs[1:]
    )

    input_docs = read_documents(corpus)
    assert Counter(filtered) <= Counter(
        doc for doc in input_docs if any(map(str.isalpha, doc.text or ""))
    )
    assert len(filtered) >= 0.8 * len(input_docs)

    canonical_docs = [
        doc
        for doc, (_, _, canonical_id) in zip(
            filtered, brute_force.simhash_groups(filtered)
        )
        if doc.doc_id == canonical_id
    ]
    assert Counter(deduplicated) == Counter(set(canonical_docs))

    benchmark_items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    assert decontaminated == [
        doc
        for doc, hits in zip(
            deduplicated, brute_force.find_benchmark_hits(deduplicated, benchmark_items)
        )
        if not hits[-1]
    ]

    assert Counter(mixed) <= Counter(decontaminated * 3)
    word_counts = {
        doc: len(brute_force.split_words(doc.text)) for doc in decontaminated
    }
    for source, (_, target) in brute_force.compute_source_targets(
        decontaminated
    ).items():
        max_words = max(
            count for doc, count in word_counts.items() if doc.source == source
        )
        assert (
            abs(sum(word_counts[doc] for doc in mixed if doc.source == source) - target)
            <= max_words + 0.005 * target
        )

    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(report_df, "doc_id")
    ) == Counter(doc.doc_id for doc in mixed)
    assert read_token_files(spark, str(tmp_path)).count() == len(mixed)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    input_rows = collect_sorted_rows(docs_df, *DOCUMENT_COLUMNS)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages[1:]:
        assert (
            set()
            < set(collect_sorted_rows(stage(spark, docs_df, odd_corpus)))
            < set(input_rows)
        )
    assert final_stage(spark, docs_df, odd_corpus).count() == len(input_rows)
