"""Tests for single-task and distributed connected components."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.support import collect_sorted_rows
from tillwatch.llm.components import connected_components
from tillwatch.sources.literals import create_literal_df


@pytest.mark.parametrize("links_per_task", [10_000, 100])
def test_finds_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-100, 100), 200)))
    star = [(999, leaf) for leaf in range(200, 320)]
    edges = [
        *chain,
        *star,
        *[(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(70)],
        (7, 7),
        star[0],
    ]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_literal_df(spark, [*edges, (None, 5)], "a bigint, b bigint")
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, links_per_task)) == expected
    )
