"""MinHash LSH banding (Broder, 1997): generate candidate pairs and cluster sets by exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import (
    join_skewed_aggregate,
    find_duplicates_by_key,
    materialise,
)
from tillwatch.llm.kernels import HASH_MULTIPLIER

# Floating-point tolerance, so that a similarity exactly at the threshold is not lost to rounding.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets collide if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int
    seed: int = 42

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, element_hashes: np.ndarray, set_offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set, given the concatenated element hashes and each set's start offset."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.bands, self.rows), np.uint32
        )
        element_hashes = (element_hashes >> np.uint64(32)).astype(np.uint32)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(set_offsets), 1))
        for band, row in np.ndindex(self.bands, self.rows):
            min_hashes = np.minimum.reduceat(
                element_hashes * (multipliers[band, row] | 1) + increments[band, row],
                set_offsets,
            )
            keys[:, band] = keys[:, band] * HASH_MULTIPLIER + min_hashes
        return keys.view(np.int64)


def tune_bands(threshold: float, recall: float, max_hashes: int = 48) -> LshBanding:
    """Choose the banding that achieves ``recall`` at the similarity ``threshold`` with the fewest false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The similarity must be above 0 and at most 1, and the recall between 0 and 1"
        )
    candidates = [
        LshBanding(
            math.ceil(math.log1p(-recall) / math.log1p(_EPSILON - threshold**rows)),
            rows,
        )
        for rows in range(1, max_hashes + 1)
        if threshold**rows > 2 * _EPSILON
    ]
    feasible = [
        banding for banding in candidates if banding.bands * banding.rows <= max_hashes
    ]
    if not feasible:
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )
    return min(
        feasible,
        key=lambda banding: banding.collision_chance(
            np.linspace(0, threshold, 100)
        ).sum(),
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: float
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return overlap * (1 + threshold + _EPSILON) >= size_sum * threshold


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    paired_sets = (
        pairs.distinct()
        .join(sets.toDF("a", "in_a"), "a")
        .join(sets.toDF("b", "in_b"), "b")
    )
    is_similar = _meets_jaccard_threshold(
        F.size(F.array_intersect("in_a", "in_b")),
        F.size("in_a") + F.size("in_b"),
        threshold,
    )
    return materialise(paired_sets.filter(is_similar).select("a", "b"), "similar-pairs")


def _prefix_filter_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to find every potentially similar pair of sets from different components.

    With elements ordered rarest first, ``room`` is the suffix length from an element onwards. At the first element
    that two similar sets share, it must allow the required overlap in both (Xiao et al., WWW 2008). Sets in an
    element's most frequent (``main``) component are not paired with each other.
    """
    suffix_length, size = F.col("room"), F.col("size")
    sized_sets = sets.withColumn("size", F.size("elements"))
    shared_elements = find_duplicates_by_key(
        sized_sets.withColumn("element", F.explode("elements")).drop("elements"),
        "element",
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("element")
    )
    ranked = shared_elements.withColumn(
        "room", F.row_number().over(frequency_window)
    ).drop("count")
    prefixes = materialise(
        ranked.filter(suffix_length * (1 + _EPSILON) >= threshold * size), "prefixes"
    )

    in_index_prefix = _meets_jaccard_threshold(suffix_length, 2 * size, threshold)
    by_element_component = prefixes.filter(in_index_prefix).groupBy(
        "element", "component"
    )
    by_element = by_element_component.agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    ).groupBy("element")
    element_stats = by_element.agg(
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.min(size).alias("least"),
    )
    viable = join_skewed_aggregate(prefixes, element_stats, "element").filter(
        _meets_jaccard_threshold(suffix_length, size + F.col("least"), threshold)
    )
    viable = materialise(
        viable.withColumn("in_main", F.col("component") == F.col("main")),
        "viable-prefixes",
    )

    entry = F.struct("node", "component", "size", "room")
    larger = viable.select("element", "in_main", entry.alias("a"))
    in_main_join_keys = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    smaller = viable.filter(in_index_prefix).select(
        "element", F.explode(in_main_join_keys).alias("in_main"), entry.alias("b")
    )
    pairs = larger.join(smaller, ["element", "in_main"]).filter(
        (F.col("a.component") != F.col("b.component"))
        & (F.col("a.size") >= F.col("b.size"))
        & _meets_jaccard_threshold(
            F.least("a.room", "b.room"), F.col("a.size") + F.col("b.size"), threshold
        )
    )
    return pairs.select(
        F.least("a.node", "b.node"), F.greatest("a.node", "b.node")
    ).toDF("a", "b")


def cluster_similar_sets(
    bucket_members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node`` and ``component`` for colliding sets, linked where exact Jaccard similarity meets ``threshold``.

    ``bucket_members`` has ``bucket``, ``node`` and ``copies``; ``sets`` has ``node`` and its distinct ``elements``.
    Buckets are never expanded into all pairs. Each member is first compared with the bucket's leader, the node with
    the most copies, which resolves a cluster of near-duplicates in linear time. If the other members still span
    several components, exact prefix filtering finds the remaining pairs, so every similar colliding pair is connected.
    """
    leaders = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("copies", "node"))["node"].alias("leader")
    )
    non_leaders = materialise(
        join_skewed_aggregate(bucket_members, leaders, "bucket").filter(
            F.col("node") != F.col("leader")
        ),
        "bucket-members",
    )
    edges = _verify_candidate_pairs(
        non_leaders.select("node", "leader").toDF("a", "b"), sets, threshold
    )
    components = connected_components(edges)

    labelled = non_leaders.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved_buckets = (
        labelled.select("bucket", "component")
        .distinct()
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
    )
    unresolved_nodes = (
        join_skewed_aggregate(labelled, unresolved_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    extra_edges = _verify_candidate_pairs(
        _prefix_filter_candidates(
            materialise(unresolved_nodes.join(sets, "node"), "unsettled"), threshold
        ),
        sets,
        threshold,
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )
