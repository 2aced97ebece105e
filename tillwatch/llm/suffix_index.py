"""An incremental suffix index, stored as levels of suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets its own suffix array, which is merge-joined against the existing levels. Two levels with
the same number of batches are merged into one, so there are at most log n levels and each suffix is rewritten at most
log n times.

The arrays are sparse (Grabowski and Raniszewski, SPIRE 2015). Every window of ``match_bytes`` bytes selects a
content-defined position (its minimizer), and only suffixes that start at such an *anchor* are indexed. This samples
about one suffix in 85 for 200-byte windows and misses no matches, since equal windows select the same anchor.
Each entry has:

* ``head``: the leading bytes of the suffix, used as the sort key;
* ``first`` and ``end``: the range of start offsets of the windows that selected it;
* ``context``: a hash of all the bytes in those windows.

Adjacent entries with the same head are a match. If their contexts are also equal, all their windows are repeats
(``whole``); otherwise only some may be (``partial``), and they must be verified against the texts. Once matches are
recorded, one entry per head is enough, so a passage in a billion documents costs no more to store or scan than any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    DOC_KEY_TYPE,
    shuffle_cleanup,
    select_keyed_texts,
    materialise,
)
from tillwatch.llm.kernels import (
    HASH_MULTIPLIER,
    flat_map_texts,
    minimizers,
    run_starts,
)
from tillwatch.session import changed_settings
from tillwatch.sources import storage

MATCH_BYTES = 200
HEAD_BYTES = 32
# These settings let Spark join two levels bucket by bucket, without a shuffle or a sort.
MERGE_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
    "spark.sql.sources.bucketing.enabled": True,
}

_WINDOWS_PER_BATCH = 2**18
_SUFFIXES_PER_RUN = 2**18
_BYTES_PER_RUN = 2**24
# Periodic text yields runs of identical entries, which are collapsed; ``until`` is the ``end`` of the last in the run.
_POSITION_SCHEMA = "anchor int, first int, end int, until int"
_POSITION_COLUMNS = ("doc", "anchor", "first", "end", "until")
_ENTRY_SCHEMA = f"{_POSITION_SCHEMA}, head binary, context long, whole boolean, partial boolean, leads boolean"
_MATCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, {_POSITION_SCHEMA}, whole boolean, partial boolean"
)


def _sample_suffixes(
    text: bytes, offset: int, match_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the positions, heads and contexts of the suffixes selected by the batch of windows starting at ``offset``."""
    chunk = text[offset : offset + _WINDOWS_PER_BATCH + match_bytes - 1]
    num_heads = len(chunk) - HEAD_BYTES + 1
    anchors = minimizers(
        np.ndarray(num_heads, "<u8", chunk, strides=1) * HASH_MULTIPLIER,
        match_bytes - HEAD_BYTES + 1,
    )
    bounds = np.append(run_starts(anchors), len(anchors))
    spans = zip(bounds[:-1].tolist(), (bounds[1:] + (match_bytes - 1)).tolist())
    contexts = np.array(
        [xxhash.xxh3_64_intdigest(chunk[start:end]) for start, end in spans], np.uint64
    )
    run_indices = run_starts(contexts)
    starts = bounds[run_indices]
    positions = np.array(
        [
            anchors[starts],
            starts,
            bounds[run_indices + 1],
            np.append(starts[1:], len(anchors)),
        ]
    )
    heads = np.ndarray(num_heads, f"V{HEAD_BYTES}", chunk, strides=1)[positions[0]]
    return positions.T + offset, heads, contexts[run_indices].view(np.int64)


def _flag_pair_members(pair_mask: np.ndarray) -> np.ndarray:
    return np.append(pair_mask, False) | np.append(False, pair_mask)


def _build_sorted_run(samples: list[tuple]) -> tuple:
    """Sort sampled suffixes and compare adjacent entries within the task, so only one entry per head is shuffled."""
    sample_text_indices, positions, heads, contexts = zip(*samples)
    text_indices = np.repeat(sample_text_indices, list(map(len, positions)))
    positions, heads, contexts = map(np.concatenate, (positions, heads, contexts))
    order = np.lexsort((contexts, heads.view(f"S{HEAD_BYTES}")))
    heads, contexts = heads[order], contexts[order]
    anchors, starts, ends, repeat_ends = positions[order].T
    same_head = heads[1:] == heads[:-1]
    same_context = contexts[1:] == contexts[:-1]
    is_whole_match = _flag_pair_members(same_head & same_context) | (repeat_ends > ends)
    flags = (
        is_whole_match,
        _flag_pair_members(same_head & ~same_context),
        np.append(True, ~same_head),
    )
    return (
        text_indices[order],
        anchors,
        starts,
        ends,
        repeat_ends,
        heads.tolist(),
        contexts,
        *flags,
    )


def _generate_sorted_runs(texts: list[bytes], match_bytes: int) -> Iterator[tuple]:
    samples, num_buffered = [], 0
    for text_index, text in enumerate(texts):
        for offset in range(0, len(text) - match_bytes + 1, _WINDOWS_PER_BATCH):
            samples.append((text_index, *_sample_suffixes(text, offset, match_bytes)))
            num_buffered += len(samples[-1][1])
            if num_buffered >= _SUFFIXES_PER_RUN:
                yield _build_sorted_run(samples)
                samples, num_buffered = [], 0
    if samples:
        yield _build_sorted_run(samples)


def _compare_neighbours(entries: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("head").orderBy("context", "doc", "first")
    context = F.col("context")
    prev_context = F.col("before")
    next_context = F.col("after")
    flags = {
        "whole": context.eqNullSafe(prev_context) | context.eqNullSafe(next_context),
        "partial": F.coalesce(
            (context != prev_context) | (context != next_context), F.lit(False)
        ),
        "leads": prev_context.isNull(),
    }
    neighbours = {
        "before": F.lag(context).over(window_spec),
        "after": F.lead(context).over(window_spec),
    }
    return entries.withColumns(neighbours).withColumns(flags).drop(*neighbours)


def _select_matches(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("whole") | F.col("partial")).select(
        *_POSITION_COLUMNS, "whole", "partial"
    )


def merge_scan(new: DataFrame, old: DataFrame) -> DataFrame:
    """Merge-join two suffix arrays, each with one entry per head, and return both sides of every match."""

    def select_entries(suffix_array: DataFrame, side: str) -> DataFrame:
        return suffix_array.select(
            "head",
            F.struct(*_POSITION_COLUMNS).alias(side),
            F.col("context").alias(f"{side}_context"),
        )

    pairs = select_entries(new, "new").join(
        select_entries(old, "old").hint("merge"), "head"
    )
    same_context = F.col("new_context") == F.col("old_context")
    return pairs.select(
        F.inline(F.array("new", "old")),
        same_context.alias("whole"),
        (~same_context).alias("partial"),
    )


@dataclass(frozen=True)
class SuffixIndex:
    """A suffix index stored in ``folder``, which must be accessible to every executor. Supports one writer at a time.

    Each level is a Parquet table bucketed by head into ``shards`` sorted files. Choose enough shards for the final
    index size, at a few million entries each. A step is committed only once it is fully written, so a failed job can
    safely retry its batch. Levels that were merged into a larger one are not deleted; the folder's owner must expire them.
    """

    spark: SparkSession
    folder: str
    shards: int
    match_bytes: int = MATCH_BYTES

    def __post_init__(self) -> None:
        if self.shards < 1 or self.match_bytes < HEAD_BYTES:
            raise ValueError(
                f"An index needs a shard, and matches of at least {HEAD_BYTES} bytes"
            )
        if storage.glob_paths(
            self.spark, f"{self.folder}/*-shards"
        ) and not storage.exists(self.spark, self._root):
            raise ValueError(
                f"The index in {self.folder} was built with other settings"
            )

    @property
    def _root(self) -> str:
        return f"{self.folder}/{self.match_bytes}-bytes-{self.shards}-shards"

    def _match_folders(self) -> list[str]:
        return storage.glob_paths(self.spark, f"{self._root}/matches-*")

    def levels(self) -> list[range]:
        """Return each level's batch range, largest first. Level sizes correspond to the set bits of the batch count."""
        num_batches = len(self._match_folders())
        sizes = [
            1 << bit
            for bit in reversed(range(num_batches.bit_length()))
            if num_batches >> bit & 1
        ]
        return [range(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))]

    def matches(self) -> DataFrame:
        """Return all matches recorded so far, each with its position and whether it is ``whole``, ``partial`` or both."""
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(*self._match_folders())

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record both sides of every match within it and against all earlier batches."""
        levels = self.levels()
        attempt_id = uuid.uuid4().hex
        staging_path = f"{self._root}/staged-{attempt_id}"
        final_path = f"{self._root}/matches-{sum(map(len, levels)):08d}-{attempt_id}"
        generate_runs = partial(_generate_sorted_runs, match_bytes=self.match_bytes)
        with storage.scratch_scope(), shuffle_cleanup(self.spark), changed_settings(
            self.spark, MERGE_SCAN_SETTINGS
        ):
            runs = materialise(
                flat_map_texts(
                    select_keyed_texts(docs),
                    generate_runs,
                    _ENTRY_SCHEMA,
                    _BYTES_PER_RUN,
                ),
                "suffix-runs",
            )
            suffix_array = self._write(runs.filter("leads"), f"batch-{attempt_id}")
            matches = _select_matches(runs).union(_select_matches(suffix_array))
            for batches in levels:
                matches = matches.union(
                    merge_scan(suffix_array.filter("leads"), self.level(batches))
                )
            matches.hint("rebalance").write.parquet(staging_path)
        storage.commit_staged_folder(self.spark, staging_path, final_path)

    def level(self, batches: range) -> DataFrame:
        """Return a level's suffix array, with one entry per head. Its two halves are merged lazily on first access."""
        if len(batches) == 1:
            return self._read(
                f"batch-{self._match_folders()[batches.start].rpartition('-')[2]}"
            ).filter("leads")
        name = f"level-{batches.start}-{batches.stop}"
        if not storage.exists(self.spark, f"{self._root}/{name}"):
            midpoint = len(batches) // 2
            staging_name = f"staged-{uuid.uuid4().hex}"
            self._write(
                self.level(batches[:midpoint]).union(self.level(batches[midpoint:])),
                staging_name,
            )
            storage.commit_staged_folder(
                self.spark, f"{self._root}/{staging_name}", f"{self._root}/{name}"
            )
        return self._read(name).filter("leads")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark reads bucketing and sort metadata only from the catalog.
        """
        name = f"tillwatch_suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame, name: str) -> DataFrame:
        suffix_array = _compare_neighbours(entries.repartition(self.shards, "head"))
        options = {"path": self._location(name), "parquet.enable.dictionary": "false"}
        with self._table_name() as table:
            suffix_array.write.bucketBy(self.shards, "head").sortBy("head").saveAsTable(
                table, "parquet", **options
            )
            return self.spark.table(table)

    def _read(self, name: str) -> DataFrame:
        location = self._location(name).replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (doc {DOC_KEY_TYPE}, {_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (head) SORTED BY (head) INTO {self.shards} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _location(self, name: str) -> str:
        return unquote(storage.qualify_uri(self.spark, f"{self._root}/{name}"))
