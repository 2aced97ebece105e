"""Exact substring deduplication: remove every long byte sequence that repeats in a corpus, using a ``SuffixIndex``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    join_skewed_aggregate,
    select_keyed_texts,
    find_duplicates_by_key,
    get_shuffle_partitions,
    materialise,
    materialise_with_cleanup,
)
from tillwatch.llm.kernels import flat_map_texts
from tillwatch.llm.spans import remove_byte_ranges
from tillwatch.llm.suffix_index import MATCH_BYTES, SuffixIndex
from tillwatch.sources.storage import create_scratch_folder

_WINDOWS_PER_GROUP = 28
_WINDOW_GROUP_SCHEMA = "core binary, flanks binary, core_start int, low int, high int"


def _build_window_groups(
    texts: list[bytes], places: list[list[dict]], match_bytes: int
) -> Iterator[tuple]:
    """Group the windows of partial matches by their offset from the anchor.

    Windows in a group share most of their bytes. That ``core`` is hashed, and the ``flanks`` around it are stored raw.
    """
    rows = []
    for text_index, (text, positions) in enumerate(zip(texts, places)):
        for position in positions:
            first, end = position["first"], position["end"]
            first_core_start = first + (position["anchor"] - first) % _WINDOWS_PER_GROUP
            for core_start in range(
                first_core_start, end + _WINDOWS_PER_GROUP - 1, _WINDOWS_PER_GROUP
            ):
                group_start = core_start - _WINDOWS_PER_GROUP + 1
                low = max(first, group_start)
                high = min(end - 1, core_start)
                core_end = group_start + match_bytes
                flanks = text[low:core_start] + text[core_end : high + match_bytes]
                rows.append(
                    (
                        text_index,
                        xxhash.xxh3_128_digest(text[core_start:core_end]),
                        flanks,
                        core_start,
                        low,
                        high,
                    )
                )
    yield tuple(zip(*rows))


def _find_candidate_window_groups(
    docs: DataFrame, partial_matches: DataFrame, match_bytes: int
) -> DataFrame:
    """Return partial matches' window groups with a repeated core, flagged ``alike`` if all groups sharing it are equal."""
    positions = partial_matches.groupBy("doc").agg(
        F.collect_set(F.struct("anchor", "first", "end")).alias("places")
    )
    raw_groups = flat_map_texts(
        select_keyed_texts(docs).join(positions, "doc"),
        partial(_build_window_groups, match_bytes=match_bytes),
        _WINDOW_GROUP_SCHEMA,
    )
    window_groups = materialise(raw_groups, "strips")
    flank_hash = F.xxhash64(F.col("core_start") - F.col("low"), "flanks")
    core_stats = window_groups.groupBy("core").agg(
        F.count("*").alias("count"),
        (F.min(flank_hash) == F.max(flank_hash)).alias("alike"),
    )
    return join_skewed_aggregate(
        window_groups, core_stats.filter(F.col("count") > 1).drop("count"), "core"
    )


def _find_repeated_windows(window_groups: DataFrame, match_bytes: int) -> DataFrame:
    """Compare the groups' windows individually and return the repeated ranges as ``doc``, ``start`` and ``end``."""
    start = F.col("start")
    windows = window_groups.withColumn(
        "start", F.explode(F.sequence("low", "high"))
    ).select(
        "doc",
        "start",
        "core",
        (F.col("core_start") - start).alias("lead"),
        F.substring("flanks", start - F.col("low") + 1, _WINDOWS_PER_GROUP - 1).alias(
            "flanks"
        ),
    )
    # Windows that start less than one window length apart overlap, so each bin can be merged into a single range.
    binned = find_duplicates_by_key(windows, "core", "lead", "flanks").groupBy(
        "doc", F.floor(start / match_bytes).alias("cell")
    )
    return binned.agg(
        F.min(start).alias("start"), (F.max(start) + match_bytes).alias("end")
    ).drop("cell")


def remove_matches(
    docs: DataFrame, matches: DataFrame, match_bytes: int = MATCH_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to all documents in an index, given its ``matches``.

    Individual windows are compared only at the two ends of a repeat. Index entries or window groups resolve the rest.
    """
    spark = docs.sparkSession
    partial_matches = matches.filter("partial")

    def find_repeated_ranges() -> DataFrame:
        window_groups = materialise_with_cleanup(
            spark,
            lambda: _find_candidate_window_groups(docs, partial_matches, match_bytes),
            "shared-strips",
        )
        entry_ranges = matches.filter("whole").select(
            "doc", "first", F.col("until") - 1 + match_bytes
        )
        group_ranges = window_groups.filter("alike").select(
            "doc", "low", F.col("high") + match_bytes
        )
        boundary_ranges = _find_repeated_windows(
            window_groups.filter(~F.col("alike")), match_bytes
        )
        return boundary_ranges.union(entry_ranges.union(group_ranges).distinct())

    return remove_byte_ranges(
        docs, materialise_with_cleanup(spark, find_repeated_ranges, "repeated-ranges")
    )


def _split_by_id_range(docs: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split all rows into id ranges with roughly equal row counts, so that scans can skip files outside a range."""
    doc_id = F.col("doc_id")
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [docs]
    inner_splits = [
        docs.filter((doc_id > low) & (doc_id <= high))
        for low, high in pairwise(bounds)
        if low < high
    ]
    return [
        docs.filter(doc_id.isNull() | (doc_id <= bounds[0])),
        *inner_splits,
        docs.filter(doc_id > bounds[-1]),
    ]


def remove_repeated_bytes(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, num_batches: int = 4
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without any repeated substring of ``match_bytes`` bytes.

    A substring is repeated if it also starts at any other position, even in the same document, and every occurrence is
    removed. Matches never cross documents, and a span boundary may split a multi-byte character. The corpus is added
    to a scratch index in ``num_batches`` batches, which does not affect the result. To add batches incrementally as
    they arrive, maintain a ``SuffixIndex`` instead.

    Null and short texts are unchanged. Duplicate rows match each other, so their whole text is removed if it is long
    enough. Ids may be null or non-unique.
    """
    spark = docs.sparkSession

    def find_matches() -> DataFrame:
        index = SuffixIndex(
            spark,
            create_scratch_folder(spark, "suffix-index"),
            get_shuffle_partitions(spark),
            match_bytes,
        )
        for batch in _split_by_id_range(docs, num_batches):
            index.add(batch)
        return index.matches()

    return remove_matches(
        docs,
        materialise_with_cleanup(spark, find_matches, "suffix-matches"),
        match_bytes,
    )
