"""Tests for deduplicating paragraphs and passages across documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import lower_ascii, split_words, sliding_windows
from tests.llm.corpora import read_documents, create_documents_df, generate_words
from tests.support import collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.minhash import cluster_similar_sets, tune_bands
from tillwatch.llm.paragraph_dedup import MatchConfig, remove_repeated_passages
from tillwatch.sources.literals import create_literal_df


def is_similar(a: set, b: set) -> bool:
    return 5 * len(a & b) >= 4 * len(a | b)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    return set(sliding_windows(split_words(lower_ascii(text)), width))


def test_tuned_bands_meet_target_recall_at_threshold():
    banding = tune_bands(0.8, recall=0.99)
    num_pairs = 4000
    elements = np.random.default_rng(5).integers(0, 2**64, (num_pairs, 50), np.uint64)
    left, right = (
        banding.keys(side.ravel(), 45 * np.arange(num_pairs))
        for side in (elements[:, :45], elements[:, 5:])
    )
    assert banding.collision_chance(0.8) >= 0.99 and banding.collision_chance(0.3) < 0.1
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.collision_chance(0.8), abs=0.006
    )


def test_large_bucket_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(6)
    sets = [frozenset(range(40))]
    while len(sets) < 300:
        base = rng.choice(sets)
        subset = base - set(rng.sample(sorted(base), rng.randrange(7)))
        sets.append(subset | set(rng.sample(range(300), rng.randrange(8))))
    pairs = [
        (a, b) for a, b in combinations(range(300), 2) if is_similar(sets[a], sets[b])
    ]
    components = brute_force.find_connected_components(range(300), pairs)
    assert 20 < len({min(group) for group in components.values()}) < 150
    clusters_df = cluster_similar_sets(
        create_literal_df(
            spark,
            [(0, node, 1) for node in range(300)],
            "bucket bigint, node bigint, copies bigint",
        ),
        create_literal_df(
            spark, enumerate(map(list, sets)), "node bigint, elements array<bigint>"
        ),
        0.8,
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        (node, min(group)) for node, group in components.items() if node != min(group)
    )


def test_deduplicates_paragraphs_transitively_by_exact_jaccard_similarity(spark):
    rng = random.Random(7)
    chain = generate_words(rng, 60)
    short = generate_words(rng, 19)
    other = generate_words(rng, 60)

    def join_words(words: list[str]) -> str:
        return " ".join(words)

    # Shifting a 49-word window by five words gives a Jaccard similarity of 40/50; shifting by six gives 39/51.
    expected_by_text = {
        f"{join_words(chain[:49])}\n{join_words(short)}\n{join_words(other[:49])}\n{join_words(chain[:49])}": None,
        f"head\n  {join_words(chain[10:59]).upper()}\r\ntail": "head\ntail",
        f"{join_words(short)}\n{join_words(chain[5:54])}": f"{join_words(short)}\n",
        join_words(other[6:55]): None,
    }
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, expected_by_text),
        MatchConfig(recall=0.99999, passage_words=None),
    )
    expected = [
        (doc_id, (cleaned_text or text).encode())
        for doc_id, (text, cleaned_text) in enumerate(expected_by_text.items())
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "kept_bytes") == expected


def test_deduplicates_long_passages_and_preserves_unique_texts(spark, corpus):
    docs = read_documents(corpus)
    rows = collect_sorted_rows(
        queries.paragraph_dedup(spark, corpus), "doc_id", "kept_text"
    )
    assert Counter(doc_id for doc_id, _ in rows) == Counter(doc.doc_id for doc in docs)

    input_docs = {(doc.doc_id, doc.text or "") for doc in docs}
    input_hashes = {
        hash(shingle) for _, text in input_docs for shingle in get_shingles(text, 50)
    }
    output_counts = Counter(
        hash(shingle) for _, text in set(rows) for shingle in get_shingles(text, 50)
    )
    assert all(
        count == 1
        for shingle_hash, count in output_counts.items()
        if shingle_hash in input_hashes
    )

    docs_by_shingle = defaultdict(list)
    for doc in input_docs:
        for shingle in get_shingles(doc[1], 12):
            docs_by_shingle[hash(shingle)].append(doc)
    overlapping_docs = {
        doc for group in docs_by_shingle.values() if len(group) > 1 for doc in group
    }
    assert input_docs - overlapping_docs <= set(rows)
