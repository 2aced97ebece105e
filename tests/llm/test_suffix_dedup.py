"""Tests for byte-level substring deduplication and the suffix index."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import Document, read_documents, create_documents_df
from tests.support import collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.suffix_dedup import remove_matches
from tillwatch.llm.suffix_index import MERGE_SCAN_SETTINGS, SuffixIndex, merge_scan
from tillwatch.session import changed_settings

WIDTH = 70


def test_result_matches_brute_force(spark, corpus):
    expected = brute_force.remove_duplicate_substrings(read_documents(corpus))
    assert Counter(
        collect_sorted_rows(queries.suffix_array_dedup(spark, corpus))
    ) == Counter(expected)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate texts from random, periodic and copied fragments, most of them near the minimum match length."""
    rng = random.Random(8)
    generated = ["".join(random.Random(0).choices("abc", k=400))]

    def generate_fragment() -> str:
        source = rng.choice(generated)
        length = rng.choice([WIDTH - 1, WIDTH, WIDTH + 1, rng.randrange(200)])
        periodic_text = "".join(rng.choices("abc", k=rng.randint(1, 50))) * 200
        return rng.choice(
            [
                source[rng.randrange(len(source)) :],
                periodic_text,
                "".join(rng.choices("abcé", k=200)),
            ]
        )[:length]

    while len(generated) < 300:
        generated.append(
            "x" + "".join(generate_fragment() for _ in range(rng.randint(1, 5)))
        )
    return generated


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory) -> SuffixIndex:
    """Build an index in five batches, reopening it for each batch and injecting one failed write."""
    index_dir = str(tmp_path_factory.mktemp("suffix index"))
    docs_df = create_documents_df(spark, texts)
    for batch in range(5):
        suffix_index = SuffixIndex(spark, index_dir, shards=3, match_bytes=WIDTH)
        if batch == 2:
            with pytest.raises(PySparkException, match="made to fail"):
                suffix_index.add(
                    docs_df.repartition(2).withColumn(
                        "text", F.raise_error("made to fail").cast("string")
                    )
                )
        suffix_index.add(docs_df.filter(F.col("doc_id") % 5 == batch).repartition(2))
    return suffix_index


def test_incremental_index_finds_all_duplicates(spark, texts, index):
    cleaned_df = remove_matches(
        create_documents_df(spark, texts), index.matches(), WIDTH
    )
    expected = brute_force.remove_duplicate_substrings(
        [Document(*doc) for doc in enumerate(texts)], WIDTH
    )
    actual_df = cleaned_df.select(
        "doc_id", F.size("removed_spans"), F.sha2("kept_bytes", 256)
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, spans, digest) for doc_id, _, _, spans, digest in expected
    ]


def test_levels_merge_in_powers_of_two_and_deduplicate_by_head(index):
    assert index.levels() == [range(0, 4), range(4, 5)]
    expected_heads = {
        head
        for batches in (range(0, 2), range(2, 4))
        for head in collect_sorted_rows(index.level(batches), "head")
    }
    assert collect_sorted_rows(index.level(range(0, 4)), "head") == sorted(
        expected_heads
    )


def test_merge_scan_does_not_shuffle_sort_or_leak_tables(spark, index, capsys):
    with changed_settings(spark, MERGE_SCAN_SETTINGS):
        merge_scan(*map(index.level, index.levels())).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert spark.sql("SHOW TABLES LIKE 'tillwatch_suffixes_*'").isEmpty()


def test_opening_index_with_different_settings_raises(spark, index):
    with pytest.raises(ValueError, match="other settings"):
        SuffixIndex(spark, index.folder, shards=4, match_bytes=WIDTH)
