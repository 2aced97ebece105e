"""Distributed connected components for graphs of any size.

Each task contracts its partition of the edges into star graphs. Between contractions, every edge is redirected to the
minimum neighbour of its smaller endpoint, which is the large-star step of Kiveris et al. (SoCC 2014). That step is an
aggregation and a join, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import materialise

EDGES_PER_TASK = 500_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    edges = pa.Table.from_batches(buffered_batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["component"].chunks)
    ).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(leaves), "component": nodes.take(roots[leaves])}
    )


def _has_overlapping_stars(stars_df: DataFrame) -> bool:
    """Return whether any node is a leaf of two stars, or a leaf of one and the centre of another."""
    roles_df = stars_df.select("node", F.lit(1).alias("leaf")).union(
        stars_df.select("component", F.lit(0))
    )
    star_counts_df = roles_df.groupBy("node").agg(
        (F.sum("leaf") + 1 - F.min("leaf")).alias("stars")
    )
    return star_counts_df.filter(F.col("stars") > 1).count() > 0


def _propagate_min_labels(stars_df: DataFrame) -> DataFrame:
    min_labels_df = (
        stars_df.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    return stars_df.join(min_labels_df, "component", "left").select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable node, given edges in columns ``a`` and ``b``.

    The minimum node of each component is omitted. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b"), F.least("a", "b")
    )
    distinct_edges_df = materialise(
        oriented_df.toDF("node", "component").distinct(), "links"
    )
    num_partitions = max(1, math.ceil(distinct_edges_df.count() / edges_per_task))
    stars_df = materialise(
        distinct_edges_df.repartition(num_partitions).mapInArrow(
            _contract_edges, distinct_edges_df.schema
        ),
        "stars",
    )
    while num_partitions > 1 and _has_overlapping_stars(stars_df):
        stars_df = materialise(
            _propagate_min_labels(stars_df)
            .repartition(num_partitions, "node")
            .mapInArrow(_contract_edges, distinct_edges_df.schema),
            "stars",
        )
    return stars_df
