"""Tests for cross-document line deduplication."""

from __future__ import annotations

from collections import Counter

from tests.llm import brute_force
from tests.llm.corpora import read_documents, create_documents_df
from tests.support import assert_matches_sql, collect_sorted_rows
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.line_dedup import drop_common_lines


def test_result_matches_brute_force(spark, corpus):
    expected = brute_force.remove_common_lines(read_documents(corpus))
    assert Counter(collect_sorted_rows(queries.line_dedup(spark, corpus))) == Counter(
        expected
    )


def test_result_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.line_dedup(spark, tiny_dir), queries_sql.LINE_DEDUP_SQL, tiny_dir
    )


def test_thresholds_are_inclusive_and_count_code_points_and_documents(spark):
    texts = ["éab\néa\nxyz\nxyz\nxyz", "\téAB \néa\nÉab\néab", "éab\néa", "xyz"]
    deduped_df = drop_common_lines(
        create_documents_df(spark, texts), min_chars=3, min_documents=3
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "dropped_lines", "kept_text") == [
        (0, [0], "éa\nxyz\nxyz\nxyz"),
        (1, [0, 3], "éa\nÉab"),
        (2, [], "éab\néa"),
        (3, [], "xyz"),
    ]


def test_reassembles_text_with_many_common_lines(spark):
    deduped_df = drop_common_lines(
        create_documents_df(spark, ["menu\nx\n" * 100_000, "menu"]),
        min_chars=4,
        min_documents=2,
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_lines", "kept_text") == [
        (0, 200_001, "x\n" * 100_000),
        (1, 1, "menu"),
    ]
