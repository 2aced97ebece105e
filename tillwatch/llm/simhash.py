"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002), joined on Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import golay
from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import (
    doc_key,
    join_skewed_aggregate,
    find_duplicates_by_key,
    materialise,
    materialise_with_cleanup,
)
from tillwatch.llm.kernels import map_texts
from tillwatch.operators.skew import reset_partitioning

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
HOT_BUCKET_THRESHOLD = 16
_SHINGLES_PER_BATCH = 2**16
_FINGERPRINTS_PER_BATCH = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair may appear more than once. Fingerprints are compared when they share a Golay key. A hot key with more than
    ``hot_bucket_threshold`` fingerprints, as in a dense cluster of near duplicates, is split by the exact probe values
    that decoded to it. Only 65 fingerprints are within one bit of a probe value, so this bounds the bucket size
    without missing any pair.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                values = batch.slice(offset, _FINGERPRINTS_PER_BATCH)[
                    "fingerprint"
                ].to_numpy()
                yield pa.record_batch(
                    list(golay.fuzzy_keys(values, max_distance)), ["key", "fingerprint"]
                )

    keyed = materialise(
        fingerprints.select("fingerprint").mapInArrow(
            generate_keys, "key long, fingerprint long"
        ),
        "golay-keys",
    )
    collisions = materialise(find_duplicates_by_key(keyed, "key"), "shared-keys")

    masks = F.lit(golay.bit_flip_masks(range(64), golay.probe_radius(max_distance)))
    probes = F.explode(
        F.transform(masks, lambda mask: mask.bitwiseXOR(F.col("fingerprint")))
    )
    rekeyed = (
        collisions.filter(F.col("count") > hot_bucket_threshold)
        .select("fingerprint")
        .distinct()
        .select(probes, "fingerprint")
    )
    members = (
        collisions.filter(F.col("count") <= hot_bucket_threshold)
        .select("key", "fingerprint")
        .union(rekeyed)
    )

    pairs = (
        members.toDF("key", "a")
        .join(members.toDF("key", "b"), "key")
        .filter(F.col("a") < F.col("b"))
    )
    return pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    ).select("a", "b")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key (``doc``), its 64-bit ``fingerprint`` and the lowest key in its group (``first``).

    The fingerprint is the bitwise majority of the XXH64 hashes of the text's ASCII-lowercased shingles, including
    repeats; ties give 0. Fingerprints within ``max_distance`` bits are linked, and each connected component forms a
    group. Fingerprints are deduplicated before any join, so groups of exact duplicates can be arbitrarily large.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Duplicate rows each produce an output row, null ids sort first, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {golay.MAX_DISTANCE}"
        )
    simhash = map_texts(
        lambda texts: [(_compute_simhash(text, shingle_words),) for text in texts],
        "bits long",
    )
    fingerprints = materialise(
        docs.select(doc_key().alias("doc"), simhash["bits"].alias("fingerprint")),
        "fingerprints",
    )

    def find_canonical_docs() -> DataFrame:
        distinct = materialise(
            fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc")),
            "distinct-fingerprints",
        )
        components = connected_components(
            find_similar_fingerprint_pairs(distinct, max_distance)
        ).toDF("fingerprint", "component")
        clustered = distinct.join(components, "fingerprint", "left")
        clustered = clustered.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        canonical_docs = clustered.groupBy("component").agg(F.min("doc").alias("first"))
        return join_skewed_aggregate(clustered, canonical_docs, "component").select(
            "fingerprint", "first"
        )

    groups = materialise_with_cleanup(
        docs.sparkSession, find_canonical_docs, "fingerprint-groups"
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with all its columns.

    Among rows with the same id and text, keep the one whose other columns sort first when serialised as JSON.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    duplicates = materialise(
        doc_counts.filter(~F.col("stays") | (F.col("count") > 1)), "duplicates"
    )
    rows = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    deduplicated = rows.join(duplicates, "doc", "left_anti")
    tied_keys = duplicates.filter("stays")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
        deduplicated = deduplicated.union(
            reset_partitioning(rows.join(tied_keys, "doc", "left_semi"))
            .groupBy("doc")
            .agg(first_row)
        )
    return deduplicated.select("row.*")
