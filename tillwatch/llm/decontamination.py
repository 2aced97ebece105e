"""Benchmark contamination detection: find test questions and answers in training text with Aho-Corasick matching."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    with_struct_fields,
    join_annotations,
    doc_key,
    materialise,
)
from tillwatch.llm.kernels import map_texts, true_runs

WINDOW_WORDS = 10
# The automaton and window index use about 100x the size of their benchmark items in memory, per Python worker.
ITEM_BYTES_PER_SCAN = 4 * 2**20

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. The mapping is byte for byte, so offsets stay valid.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>, contaminated boolean"
)

WindowIndex = dict[bytes, tuple[str, ...]]


def _join_and_pad_words(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, so that patterns match only on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], window_words: int
) -> tuple[ahocorasick.Automaton, WindowIndex]:
    """Build the Aho-Corasick automaton and an inverted index from each window to the ids of the items containing it.

    The patterns are non-overlapping half windows, since every window fully contains one of them. This needs one
    automaton state per input byte, whereas adding every sliding window would need ``window_words`` times as many.
    """
    automaton = ahocorasick.Automaton()
    ids_by_window = defaultdict(set)
    half_width = (window_words + 1) // 2
    # Each pattern maps to its candidate windows, as (start offset in words back from the pattern's end, width).
    half_window_candidates = frozenset(
        (lookback, window_words) for lookback in range(half_width, 2 * half_width)
    )
    for item_id, text in items:
        words = bytes(text).translate(_NORMALISATION_TABLE).split()
        if not words:
            continue
        width = min(window_words, len(words))
        for start in range(len(words) - width + 1):
            ids_by_window[b" ".join(words[start : start + width])].add(item_id)
        step, candidates = (
            (half_width, half_window_candidates)
            if width == window_words
            else (width, frozenset([(width, width)]))
        )
        for start in range(0, len(words) - step + 1, step):
            pattern = _join_and_pad_words(words[start : start + step])
            automaton.add_word(
                pattern,
                (
                    candidates | automaton.get(pattern)
                    if pattern in automaton
                    else candidates
                ),
            )
    automaton.make_automaton()
    return automaton, {
        window: tuple(ids - {None}) for window, ids in ids_by_window.items()
    }


def _scan_text(
    text: bytes,
    automaton: ahocorasick.Automaton,
    window_index: WindowIndex,
    prior_hits: dict | None,
) -> tuple:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    hit_mask = np.zeros(len(words), bool)
    item_ids = set()
    if prior_hits:
        item_ids.update(prior_hits["item_ids"])
        for span in prior_hits["hit_spans"]:
            hit_mask[span["first_word"] : span["end_word"]] = True

    padded_text = _join_and_pad_words(words)
    cursor = 0
    words_read = 0
    for end, candidates in automaton.iter(padded_text) if window_index else ():
        cursor, words_read = end, words_read + padded_text.count(" ", cursor, end)
        for lookback, width in candidates:
            start = words_read - lookback
            matched_ids = (
                window_index.get(b" ".join(words[start : start + width]))
                if start >= 0
                else None
            )
            if matched_ids is not None:
                hit_mask[start : start + width] = True
                item_ids.update(matched_ids)
    if not hit_mask.any():
        return len(words), 0, [], [], False

    byte_values = np.frombuffer(normalised, np.uint8)
    word_starts, word_ends = true_runs(byte_values != 0x20)
    char_offsets = np.append(0, np.cumsum((byte_values & 0xC0) != 0x80))
    span_starts, span_ends = true_runs(hit_mask)
    spans = np.column_stack(
        [
            char_offsets[word_starts[span_starts]],
            char_offsets[word_ends[span_ends - 1]],
            span_starts,
            span_ends,
        ]
    )
    return (
        len(words),
        int(hit_mask.sum()),
        sorted(item_ids),
        list(map(tuple, spans.tolist())),
        True,
    )


def _build_contamination_column(
    items: DataFrame, window_words: int, *prior_hit_cols: Column
) -> Column:
    broadcast_matcher = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window_words)
    )

    def scan_batch(
        texts: list[bytes], batch_prior_hits: list[dict | None] | None = None
    ) -> Iterator[tuple]:
        for text, prior_hits in zip(texts, batch_prior_hits or [None] * len(texts)):
            yield _scan_text(text, *broadcast_matcher.value, prior_hits)

    return map_texts(scan_batch, _RESULT_SCHEMA, *prior_hit_cols)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    item_bytes_per_scan: int = ITEM_BYTES_PER_SCAN,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), ``hit_spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and the text ``fields``, such as a question and an answer. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive words of
    one field, or the whole field if shorter. A document word is a hit if it falls within a matching window. Each span
    is a maximal run of hits, with ``start`` and exclusive ``end`` as code point offsets into the original text.

    The benchmark's size is checked before broadcasting. Up to ``item_bytes_per_scan``, it needs one automaton, one
    scan and no shuffle. A larger benchmark is hash-partitioned into parts of about that size, with one scan per
    partition and the same result.

    Texts that are null or have no words match nothing, on either side. An item with a null id produces hits but is
    omitted from ``item_ids``, which is deduplicated. Each row's result depends on its own text, regardless of its id.
    """
    texts = F.explode(F.array(*[F.col(field).cast("binary") for field in fields]))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).filter(F.length("text") > 0)
    total_bytes = (
        items.agg(
            F.sum(F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)))
        ).first()[0]
        or 1
    )
    n_scans = math.ceil(total_bytes / item_bytes_per_scan)
    if n_scans == 1:
        return with_struct_fields(
            docs, _build_contamination_column(items, window_words)
        )

    def find_hits(partition: DataFrame) -> DataFrame:
        contaminated = with_struct_fields(
            docs.select("doc_id", "text"),
            _build_contamination_column(partition, window_words),
        ).filter("contaminated")
        return materialise(
            contaminated.select(
                doc_key().alias("doc"), "item_ids", "hit_spans"
            ).distinct(),
            "benchmark-hits",
        )

    *prior_partitions, last_partition = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_scans) == scan)
        for scan in range(n_scans)
    )
    merge_aggs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("item_ids", "hit_spans")
    ]
    prior_hits = (
        reduce(lambda acc, df: acc.union(df), map(find_hits, prior_partitions))
        .groupBy("doc")
        .agg(*merge_aggs)
    )
    return join_annotations(
        docs,
        prior_hits,
        lambda annotation: _build_contamination_column(
            last_partition, window_words, annotation
        ),
    )
