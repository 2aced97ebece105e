"""Exact and near-duplicate paragraph removal across documents, using MinHash LSH.

A paragraph is a line that meets a minimum word count. Paragraph similarity misses passages that are embedded in other
text or span many short lines, so overlapping, content-defined excerpts are compared as well. Excerpts only match
exactly, so they need no LSH banding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    join_skewed_aggregate,
    select_keyed_texts,
    find_duplicates_by_key,
    materialise,
    materialise_with_cleanup,
)
from tillwatch.llm.kernels import WordBatch, flat_map_texts, minimizers, run_starts
from tillwatch.llm.minhash import LshBanding, cluster_similar_sets, tune_bands
from tillwatch.llm.spans import remove_byte_ranges
from tillwatch.operators.skew import reset_partitioning

_SPAN_COLUMNS = ("doc", "start", "end")


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching duplicate passages. Word comparison is ASCII case-insensitive."""

    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity between two paragraphs' shingle sets."""
    recall: float = 0.99
    """Required recall for pairs exactly at the similarity threshold. Recall is higher for more similar pairs."""
    min_paragraph_words: int = 20
    passage_words: int | None = 50
    """Every window of this many words contains an excerpt of half that length. None disables excerpt matching."""


def _hash_word_spans(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray, seed: int
) -> list[bytes]:
    hashes = words.hashes.tobytes()
    return [
        xxhash.xxh3_128_digest(hashes[a:b], seed)
        for a, b in zip((8 * starts).tolist(), (8 * ends).tolist())
    ]


def _extract_paragraphs(
    words: WordBatch, shingles: np.ndarray, config: MatchConfig, banding: LshBanding
) -> tuple:
    line_bounds = words.line_edges()
    is_paragraph = np.diff(line_bounds) >= max(
        config.min_paragraph_words, config.shingle_words
    )
    first_words = line_bounds[:-1][is_paragraph]
    end_words = line_bounds[1:][is_paragraph]
    shingle_counts = end_words - first_words - config.shingle_words + 1
    offsets = np.cumsum(shingle_counts) - shingle_counts
    buckets = banding.keys(
        shingles[
            np.repeat(first_words - offsets, shingle_counts)
            + np.arange(shingle_counts.sum())
        ],
        offsets,
    )
    # A paragraph's span covers its whole line, including the line break unless it is the last line of the text.
    text_indices = words.owners[first_words]
    line_starts = np.append(0, np.flatnonzero(words.data == 0x0A) + 1)
    next_line = np.searchsorted(line_starts, words.starts[first_words], "right")
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1] - 1
    start = line_starts[next_line - 1] - text_starts
    end = np.minimum(line_starts[next_line], text_ends) - text_starts
    return (
        text_indices,
        start,
        end,
        _hash_word_spans(words, first_words, end_words, seed=0),
        list(buckets),
    )


def _extract_excerpts(
    words: WordBatch, shingles: np.ndarray, passage_words: int
) -> tuple:
    excerpt_words = passage_words // 2 + 1
    anchors = minimizers(shingles, passage_words - excerpt_words + 1)[
        words.window_starts(passage_words)
    ]
    first_words = anchors[run_starts(anchors)]
    hashes = np.array(
        _hash_word_spans(words, first_words, first_words + excerpt_words, seed=1),
        object,
    )
    # Periodic text yields the same excerpt repeatedly. Collapse each run into one row that spans it.
    runs = np.union1d(run_starts(hashes), run_starts(words.owners[first_words]))
    last_words = (
        first_words[np.append(runs, len(first_words))[1:] - 1] + excerpt_words - 1
    )
    text_indices = words.owners[first_words[runs]]
    offsets = words.text_starts[text_indices]
    return (
        text_indices,
        words.starts[first_words[runs]] - offsets,
        words.ends[last_words] - offsets,
        hashes[runs],
        [None] * len(runs),
    )


def _extract_passages(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract paragraphs and excerpts with their byte range, content hash (``node``) and, for paragraphs, LSH buckets."""
    banding = tune_bands(config.similarity, config.recall)

    def extract_batch(batch: list[bytes]) -> Iterator[tuple]:
        words = WordBatch(batch, lower=True)
        shingles = words.window_hashes(config.shingle_words)
        yield _extract_paragraphs(words, shingles, config, banding)
        if config.passage_words:
            yield _extract_excerpts(words, shingles, config.passage_words)

    return flat_map_texts(
        texts, extract_batch, "start int, end int, node binary, buckets array<bigint>"
    )


def _find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one distinct paragraph."""
    banded = paragraphs.select(F.explode("buckets").alias("bucket"), "node")
    node_hash = F.hash("node")
    buckets = banded.groupBy("bucket").agg(
        (F.min(node_hash) != F.max(node_hash)).alias("mixed")
    )
    members = reset_partitioning(
        join_skewed_aggregate(banded, buckets.filter("mixed"), "bucket")
    )
    return members.groupBy("bucket", "node").agg(F.count("*").alias("copies"))


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Build the shingle set of each distinct paragraph from one representative occurrence."""

    def extract_shingles(
        batch: list[bytes], spans_by_text: list[list[dict]]
    ) -> Iterator[tuple]:
        spans = [
            (text_index, span)
            for text_index, text_spans in enumerate(spans_by_text)
            for span in text_spans
        ]
        words = WordBatch(
            [
                batch[text_index][span["start"] : span["end"]]
                for text_index, span in spans
            ],
            lower=True,
        )
        shingles = words.window_hashes(shingle_words)[
            words.window_starts(shingle_words)
        ]
        shingle_sets = np.split(
            shingles.view(np.int64), np.cumsum(words.counts - shingle_words + 1)[:-1]
        )
        yield [text_index for text_index, _ in spans], [
            span["node"] for _, span in spans
        ], shingle_sets

    representatives = (
        paragraphs.groupBy("node")
        .agg(F.min(F.struct(*_SPAN_COLUMNS)).alias("at"))
        .select("node", "at.*")
    )
    spans_by_doc = representatives.groupBy("doc").agg(
        F.collect_list(F.struct("node", "start", "end")).alias("places")
    )
    shingled = flat_map_texts(
        join_skewed_aggregate(texts, spans_by_doc, "doc"),
        extract_shingles,
        "node binary, elements array<bigint>",
    )
    return shingled.select(
        "node", F.array_distinct("elements").alias("elements")
    ).distinct()


def _find_duplicate_occurrences(docs: DataFrame, config: MatchConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    passages = materialise(_extract_passages(texts, config), "passages")
    paragraphs = passages.filter(F.col("buckets").isNotNull())
    excerpts = passages.filter(F.col("buckets").isNull())

    def cluster_paragraphs() -> DataFrame:
        members = materialise(
            _find_bucket_collisions(paragraphs), "colliding-paragraphs"
        )
        candidates = reset_partitioning(
            join_skewed_aggregate(paragraphs, members.select("node").distinct(), "node")
        )
        shingle_sets = materialise(
            _build_shingle_sets(texts, candidates, config.shingle_words), "shingle-sets"
        )
        return cluster_similar_sets(members, shingle_sets, config.similarity)

    clustered = paragraphs.join(
        materialise_with_cleanup(
            docs.sparkSession, cluster_paragraphs, "paragraph-classes"
        ),
        "node",
        "left",
    )
    labelled = clustered.select(
        *_SPAN_COLUMNS, F.coalesce("component", "node"), F.lit("paragraph")
    )
    labelled = labelled.union(
        excerpts.select(*_SPAN_COLUMNS, "node", F.lit("excerpt"))
    ).toDF(*_SPAN_COLUMNS, "class_id", "kind")
    duplicates = materialise(
        find_duplicates_by_key(labelled, "class_id").drop("count"), "shared-passages"
    )
    canonical_docs = duplicates.groupBy("class_id").agg(F.min("doc").alias("keeper"))
    return join_skewed_aggregate(duplicates, canonical_docs, "class_id").filter(
        F.col("doc") != F.col("keeper")
    )


def find_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the passages to remove: ``doc``, byte offsets ``start`` and ``end``, ``kind``, ``class_id`` and ``keeper``.

    Paragraphs that share an LSH bucket are linked if their exact similarity meets the threshold, and each connected
    component forms a cluster (``class_id``). A cluster's passages are retained in the document with the lowest id
    (``keeper``) and marked for removal in all others.
    """
    if (
        config.shingle_words < 1
        or (config.passage_words or np.inf) < 2 * config.shingle_words
    ):
        raise ValueError(
            "A shingle needs a word, and a passage the words of two shingles"
        )
    return materialise_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_occurrences(docs, config),
        "repeated-passages",
    )


def remove_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without the spans from ``find_repeated_passages``.

    Spans align with word boundaries. For a passage inside a paragraph, fewer than half of ``passage_words`` words may
    remain at each end. Null, empty and short texts are unchanged, as are texts with only internal repetition.
    Duplicate rows count as one document and get the same result. Null ids sort first.
    """
    return remove_byte_ranges(
        docs, find_repeated_passages(docs, config).select(*_SPAN_COLUMNS).distinct()
    )
