"""Tests for source mixing by Sainte-Laguë apportionment."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import read_documents
from tests.support import large_data_conf, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.mixing import apply_mix, plan_mix
from tillwatch.session import changed_settings
from tillwatch.sources.literals import create_literal_df

WEIGHTS = {"a": 53, "b": 24, None: 23}


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents for four sources of 10,000 words each, plus a single-word source."""
    rows = [
        (doc_id, "w " * 100, ["a", "b", None, "unwanted"][doc_id % 4])
        for doc_id in range(400)
    ]
    return create_literal_df(
        spark, [*rows, (400, "w", "tiny")], "doc_id bigint, text string, source string"
    )


def test_sources_meet_targets_with_at_most_3x_upsampling(spark, corpus):
    rows = collect_sorted_rows(queries.source_mixing(spark, corpus))
    docs = read_documents(corpus)
    expected_sizes = Counter(
        (doc.doc_id, len(brute_force.split_words(doc.text)), doc.source) for doc in docs
    )
    assert (
        Counter((doc_id, size, source) for doc_id, size, *_, source in rows)
        == expected_sizes
    )
    targets = brute_force.compute_source_targets(docs)
    words_by_source = Counter()
    for _, size, source_size, target, sampled_words, source in rows:
        assert (source_size, target) == pytest.approx(targets[source])
        assert 0 <= sampled_words <= 3 * size
        words_by_source[source] += sampled_words
    assert words_by_source == pytest.approx(
        {source: target for source, (_, target) in targets.items()}, rel=0.005
    )


def test_allocates_equal_size_blocks_by_highest_quotient(docs):
    mix = plan_mix(docs, WEIGHTS, block_words=8, blocks_per_shard=7)
    block_counts, allocation_order = Counter(), []
    for _ in range(5000):
        allocation_order.append(
            max(
                WEIGHTS,
                key=lambda source: Fraction(
                    WEIGHTS[source], 2 * block_counts[source] + 1
                ),
            )
        )
        block_counts[allocation_order[-1]] += 1
    expected = Counter(
        (slot // 7, source) for slot, source in enumerate(allocation_order)
    )
    quotas = {
        (shard, source): blocks
        for shard, source, blocks in collect_sorted_rows(mix.quotas())
    }
    assert [quotas[0, source] for source in WEIGHTS] == [3, 2, 2]
    assert quotas == expected
    assert collect_sorted_rows(mix.pieces.groupBy("seat").agg(F.sum("n_words"))) == [
        (slot, 8) for slot in range(5000)
    ]


def test_mix_depends_on_seed_not_partitioning_and_uses_no_python_udfs(
    spark, docs, capsys
):
    baseline_df, other_seed_df = (
        plan_mix(docs, [1], share=0.5, seed=seed).per_row() for seed in (1, 2)
    )
    with changed_settings(spark, large_data_conf(hot_key_rows=1)):
        repartitioned_rows = collect_sorted_rows(
            plan_mix(docs.repartition(5), [1], share=0.5, seed=1).per_row()
        )
    assert (
        repartitioned_rows
        == collect_sorted_rows(baseline_df)
        != collect_sorted_rows(other_seed_df)
    )
    assert repartitioned_rows[-1] == (400, 1, 1, 3.0, 3, "tiny")
    baseline_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_samples_whole_documents_in_target_proportions(docs):
    rows = collect_sorted_rows(
        apply_mix(docs, plan_mix(docs, WEIGHTS)), "doc_id", "copy", "source", "text"
    )
    assert len(set(rows)) == len(rows) and {text for *_, text in rows} == {"w " * 100}
    expected = {source: 4 * weight for source, weight in WEIGHTS.items()}
    assert Counter(source for _, _, source, _ in rows) == pytest.approx(expected, abs=1)
