"""Tests for SimHash near-duplicate groups and the Golay keys used to find candidate pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import read_documents
from tests.support import collect_sorted_rows
from tillwatch.llm import golay, queries
from tillwatch.llm.simhash import drop_near_duplicates, find_similar_fingerprint_pairs
from tillwatch.sources.literals import create_literal_df


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force.simhash_groups(read_documents(corpus))
    assert Counter(
        collect_sorted_rows(queries.simhash_near_dedup(spark, corpus))
    ) == Counter(expected)


def test_golay_code_is_perfect_and_corrects_three_bit_errors():
    assert set(np.bincount(golay.decode(np.arange(2**23)))) == {2**11}
    assert not golay.decode(golay.bit_flip_masks(range(23), 3)).any()
    assert set(
        golay.decode(golay.GENERATOR_POLYNOMIAL ^ golay.bit_flip_masks(range(23), 3))
    ) == {1}


@settings(deadline=None, database=None, max_examples=300)
@given(
    bits=st.integers(0, 2**64 - 1),
    changed=st.sets(st.integers(0, 63), max_size=golay.MAX_DISTANCE),
)
def test_fingerprints_within_hamming_distance_share_a_key(bits, changed):
    pair = np.array([bits, bits ^ sum(1 << bit for bit in changed)], np.uint64).view(
        np.int64
    )
    for distance in range(len(changed), golay.MAX_DISTANCE + 1):
        left_keys, right_keys = (
            set(golay.fuzzy_keys(pair[[side]], distance)[0]) for side in (0, 1)
        )
        assert left_keys & right_keys
        assert distance > 2 or len(left_keys) <= 33


@pytest.mark.parametrize("crowded_bucket", [1, 16, 10_000])
def test_splitting_large_buckets_preserves_all_similar_pairs(spark, crowded_bucket):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    unsigned_fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(700)
    }
    fingerprints = sorted(
        np.array(list(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    pairs_df = find_similar_fingerprint_pairs(
        create_literal_df(spark, zip(fingerprints), "fingerprint bigint"),
        2,
        crowded_bucket,
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert collect_sorted_rows(pairs_df.distinct()) == expected


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [(4, "a b c d", "x"), (2, "A b  c d", "z"), (2, "A b  c d", "y")]
    rows += [(3, None, None), (5, "", "x"), (6, "e", "x")]
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, rows, "doc_id bigint, text string, row string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (2, "A b  c d", "y"),
        (3, None, None),
        (6, "e", "x"),
    ]
